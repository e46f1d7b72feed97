"""Synthetic sources: random-walk telemetry and single-unit orders.

Every random draw is a hash of (seed, salt, identifying columns), turned
into a uniform and, where needed, into a standard normal by Box-Muller.  A
row's values therefore depend only on the seed and its own ids, never on
partitioning or task order, so any cluster layout gives the same rows.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running

# Order categories of the synthetic order stream.
ORDER_CATEGORIES = ("plum", "fig", "kiwi", "pear", "lime")

TWO_POW_53 = float(2**53)


def uniform(seed: int, salt: int, *ids: Column) -> Column:
    """A uniform draw in (0, 1) from 53 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *ids)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_53)


def normal(seed: int, salt: int, *ids: Column) -> Column:
    """A standard normal draw (Box-Muller over two hashed uniforms)."""
    u1, u2 = uniform(seed, salt, *ids), uniform(seed, salt + 1, *ids)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def ticks(keys: DataFrame, key: str, count: int, block: int = 100_000) -> DataFrame:
    """One row per key and tick 0 .. count-1.

    Ticks are made in two explodes (blocks, then ticks within a block) so no
    single array holds all ticks of a key, and blocks are spread over tasks
    before they are expanded.
    """
    blocks = max(1, math.ceil(count / block))
    per_block = keys.select(key, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("__blk"))
    if blocks > 1:
        per_block = per_block.repartition(key, "__blk")
    first = F.col("__blk") * F.lit(block)
    last = F.least(first + F.lit(block - 1), F.lit(count - 1))
    spans = F.sequence(first.cast("long"), last.cast("long"))
    return per_block.select(key, F.explode(spans).alias("tick"))


def random_walk(
    keys: DataFrame,
    count: int = 100,
    start_ms: int = 1_709_510_400_000,
    seed: int = 42,
    key: str = "sensor_id",
    start_mean: float = 60.0,
    start_sd: float = 20.0,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per key: tick 0 at ``start_mean + start_sd * z``, then a standard normal step per tick."""
    grid = ticks(keys.select(key).distinct(), key, count)
    z = normal(seed, 0, F.col(key), F.col("tick"))
    step = F.when(F.col("tick") == 0, F.lit(start_mean) + F.lit(start_sd) * z).otherwise(z)
    walked = running(grid, key, "tick", [Agg("temperature", step, "sum")], rows_per_bucket=rows_per_bucket)
    return walked.select(
        key, "tick", (F.lit(start_ms) + F.col("tick") * 1000).alias("event_ms"), "temperature"
    )


def orders(
    spark: SparkSession,
    count: int,
    seed: int = 42,
    categories: Sequence[str] = ORDER_CATEGORIES,
) -> DataFrame:
    """``count`` single-unit orders, seq 0 .. count-1, uniform over ``categories``."""
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(len(categories))) + 1
    return spark.range(count).select(
        F.col("id").alias("seq"),
        F.element_at(F.array(*[F.lit(c) for c in categories]), pick.cast("int")).alias("category"),
        F.lit(1).alias("quantity"),
    )
