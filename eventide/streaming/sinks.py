"""Streaming sinks that survive restarts without losing or repeating rows.

* :func:`append_files` uses Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once.
* :func:`upsert_log` suits update-mode aggregations: every micro-batch's
  changed rows are written under a folder named by its batch id, replacing
  any earlier attempt of the same batch, and readers take each key's row
  from the newest batch.  Now and then a micro-batch writes the rows of all keys,
  so readers never need more than the latest few.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from eventide.session import numbered_names


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer


def append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every micro-batch to files under ``path``, exactly once."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start(path)


BATCH_COLUMN = "batch_id"
WHOLE_EVERY = 20


def upsert_log(
    df: DataFrame,
    path: str,
    checkpoint: str,
    keys: Sequence[str],
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write each update-mode micro-batch under ``path/batch_id=<id>``; every twentieth with all ``keys``."""
    spark = df.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % WHOLE_EVERY == 0:
            earlier = _recent(spark, path, batch.schema, batch_id - 1)
            batch = _newest(earlier.unionByName(batch.withColumn(BATCH_COLUMN, F.lit(batch_id))), keys)
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, processing_time).start()


def _recent(spark: SparkSession, path: str, schema: StructType | None, last: int) -> DataFrame:
    """The log up to batch ``last``, from the latest one that holds all keys."""
    whole = (last + 1) // WHOLE_EVERY * WHOLE_EVERY - 1
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema, StructField(BATCH_COLUMN, IntegerType())]))
    return reader.parquet(path).where(F.col(BATCH_COLUMN).between(whole, last))


def _newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return log.withColumn("__latest", latest).where(F.col(BATCH_COLUMN) == F.col("__latest")).drop("__latest", BATCH_COLUMN)


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: its row from the newest batch."""
    last = max(numbered_names(spark, path, f"{BATCH_COLUMN}="), default=-1)
    return _newest(_recent(spark, path, None, last), keys)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
