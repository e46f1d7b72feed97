"""Message-bus (Kafka) sink: publish string values to a topic.

The Kafka sink delivers at least once: after a restart from the checkpoint
a micro-batch may be published again, never skipped.  Needs Spark's Kafka
connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _messages(records: DataFrame, key: str | None) -> DataFrame:
    cols = [F.col("value").cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    return records.where(F.col("value").isNotNull()).select(*cols)


def publish_values(records: DataFrame, servers: str, topic: str, key: str | None = None) -> None:
    """Publish the ``value`` column of a table, or of one micro-batch, to ``topic``."""
    writer = _messages(records, key).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def relay_values(
    records: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    key: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish the ``value`` column unchanged (optionally keyed) to ``topic``."""
    writer = (
        _messages(records, key)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
