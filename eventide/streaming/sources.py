"""Streaming readers for tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files landing in ``path`` (a folder or a glob), oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def table_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table stored as ``base/name.parquet``.

    The file source wants a folder or a glob, so the table's file is matched
    by a one-file glob; a folder of part files works the same way.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    return folder_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, "parquet", max_files_per_trigger)
