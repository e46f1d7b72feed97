"""Reports that sum up a whole table of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import LATE, classify
from eventide.operators.running import jumped
from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_plan, numeric, running
from eventide.sources import tables


def sensor_daily_report(
    spark: SparkSession, base: str, threshold: float = 10.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per sensor and UTC day: readings, temperatures, jumps, and rows too late for live windows."""
    readings = tables.readings(spark, base).select("seq", "sensor_id", "event_s", "temperature")
    plan = bucket_plan(readings, "seq", rows_per_bucket)
    previous = Agg("previous", F.col("temperature"), "last", exclusive=True)
    rows = running(classify(readings, plan=plan), "sensor_id", "seq", [previous], plan=plan)
    number = numeric(F.col("temperature"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("event_s") / 86_400).cast("int"))
    return rows.groupBy("sensor_id", day.alias("day")).agg(
        F.count("*").alias("readings"),
        F.min(number).alias("min_temperature"),
        F.max(number).alias("max_temperature"),
        F.avg(number).alias("avg_temperature"),
        F.count_if(jumped(F.col("temperature"), F.col("previous"), threshold)).alias("jumps"),
        F.count_if(F.col("class") == LATE).alias("late"),
    )


SENSOR_DAILY_REPORT_SQL = """
WITH r AS (
  SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS p,
         max(event_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings)
SELECT sensor_id, CAST(make_timestamp(event_s * 1000000) AS DATE) AS day, count(*) AS readings,
       min(t) AS min_temperature, max(t) AS max_temperature, avg(t) AS avg_temperature,
       count(*) FILTER (WHERE NOT isnan(p) AND abs(t - p) >= 10) AS jumps,
       count(*) FILTER (WHERE wm >= event_s * 1000 - (event_s * 1000) % 15000 + 14999 + 60000) AS late
FROM r GROUP BY 1, 2
"""
