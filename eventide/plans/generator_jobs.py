"""Named jobs over generated input: random-walk telemetry and synthetic orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, running
from eventide.sources import generators, tables


def generate_random_walk(
    spark: SparkSession, base: str, ticks: int = 100, start_ms: int = 1_709_510_400_000, seed: int = 42
) -> DataFrame:
    """Random-walk telemetry for every sensor found in the readings table."""
    return generators.random_walk(tables.readings(spark, base).select("sensor_id"), ticks, start_ms, seed)


def generate_orders_running_totals(
    spark: SparkSession, base: str, count: int | None = None, seed: int = 42
) -> DataFrame:
    """Synthetic single-unit orders (as many as the order table holds) with
    the running total per category."""
    n = count if count is not None else tables.order_events(spark, base).count()
    generated = generators.orders(spark, n, seed)
    totals = running(generated, "category", "seq", [Agg("total", F.col("quantity").cast("long"), "sum")])
    return totals.select("seq", "category", "quantity", "total")
