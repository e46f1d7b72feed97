"""Message-bus (Kafka) source.

Records come back with the same columns as the bus table used in tests:
``topic, partition, offset, key, value, timestamp``, key and value decoded
as UTF-8 strings, so every bus operator runs unchanged on either.  Needs
Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of string records.

    ``starting_offsets`` applies to a fresh query only; a restarted query
    resumes from the offsets in its checkpoint, so nothing is lost or read
    twice by the source itself.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )
