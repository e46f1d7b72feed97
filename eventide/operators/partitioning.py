"""Explicit data placement: by key, round robin, or into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, key: str = "sensor_id", partitions: int | None = None) -> DataFrame:
    """Hash-partition so every row of a key is in one partition.

    Partitions are streamed, not held in memory, so a hot key only makes its
    partition long.
    """
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def shuffle(df: DataFrame, partitions: int = 4) -> DataFrame:
    """Round-robin over ``partitions`` regardless of key: near-equal sizes.

    Spark sorts rows locally before a round-robin exchange, so a retried task
    sends every row to the same place again.
    """
    return df.repartition(partitions)


def gather(df: DataFrame) -> DataFrame:
    """One partition, for writing a reduced result as a single file."""
    return df.repartition(1)


def with_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the id of the partition each row is in."""
    return df.withColumn(name, F.spark_partition_id())
