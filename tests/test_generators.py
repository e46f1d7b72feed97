import math

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import generator_jobs as jobs
from eventide.sources import generators


def test_orders_laws(spark, medium):
    df = jobs.generate_orders_running_totals(spark, medium, count=20_000).cache()
    assert df.count() == 20_000
    assert df.select("seq").distinct().count() == 20_000
    rank = F.row_number().over(Window.partitionBy("category").orderBy("seq"))
    assert df.withColumn("r", rank).where(F.col("total") != F.col("r")).count() == 0
    shares = {r["category"]: r["count"] / 20_000 for r in df.groupBy("category").count().collect()}
    assert set(shares) == set(generators.ORDER_CATEGORIES)
    assert all(abs(s - 0.2) <= 0.02 for s in shares.values())


def test_orders_default_size_and_split_scan(spark, medium):
    df = jobs.generate_orders_running_totals(spark, medium)
    assert df.count() == spark.read.parquet(f"{medium}/order_events.parquet").count()
    split = generators.orders(spark, 5_000)
    from eventide.operators.running import running_total
    got = running_total(split, rows_per_bucket=300)
    rank = F.row_number().over(Window.partitionBy("category").orderBy("seq"))
    assert got.join(split.select("seq", rank.alias("r")), "seq").where("total != r").count() == 0


def test_orders_do_not_depend_on_layout(spark):
    a = generators.orders(spark, 3_000).collect()
    b = generators.orders(spark, 3_000).repartition(7).orderBy("seq").collect()
    assert sorted(a) == sorted(b)


def test_random_walk_laws(spark):
    keys = spark.createDataFrame([(f"sensor_{i}",) for i in range(150)], "sensor_id string")
    walk = generators.random_walk(keys, count=120, rows_per_bucket=2_000).cache()
    assert walk.count() == 150 * 120
    assert walk.select("sensor_id", "tick").distinct().count() == 150 * 120
    pdf = walk.toPandas().sort_values(["sensor_id", "tick"])
    steps = pdf.groupby("sensor_id")["temperature"].diff().dropna().to_numpy()
    assert len(steps) >= 10_000
    assert abs(steps.mean()) < 0.05 and abs(steps.std() - 1) < 0.05
    starts = pdf[pdf["tick"] == 0]["temperature"].to_numpy()
    assert abs(starts.mean() - 60) < 6
    first = pdf[pdf["sensor_id"] == "sensor_3"]
    assert list(first["event_ms"]) == [1_709_510_400_000 + 1000 * t for t in range(120)]


def test_random_walk_matches_sequential_sum(spark, medium):
    """Brute force: the walk equals a plain cumulative sum of the same draws."""
    walk = jobs.generate_random_walk(spark, medium, ticks=30).toPandas()
    keys = walk[["sensor_id"]].drop_duplicates()
    draws = (
        spark.createDataFrame(keys).select("sensor_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(29).cast("long"))).alias("tick"))
        .select("sensor_id", "tick", generators.normal(42, 0, F.col("sensor_id"), F.col("tick")).alias("z"))
        .toPandas().sort_values(["sensor_id", "tick"])
    )
    draws["v"] = np.where(draws["tick"] == 0, 60 + 20 * draws["z"], draws["z"])
    draws["expect"] = draws.groupby("sensor_id")["v"].cumsum()
    merged = walk.merge(draws, on=["sensor_id", "tick"])
    assert len(merged) == len(walk) == len(keys) * 30
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(merged["temperature"], merged["expect"]))
