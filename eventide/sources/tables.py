"""Typed readers for the project's Parquet tables.

Each reader takes the folder holding the tables and returns a lazy
DataFrame; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "readings",
    "sensor_lines",
    "text_lines",
    "order_events",
    "season_lines",
    "topic_messages",
    "sensor_temp",
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed sensor readings: seq, sensor_id, event_s, temperature, arrived_at."""
    return table(spark, base, "readings")


def sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "sensor_lines")


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "text_lines")


def order_events(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "order_events")


def season_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "season_lines")


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "topic_messages")


def sensor_temp(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "sensor_temp")
