"""Named running-aggregate jobs over the readings and order tables.

Each job takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results as plain
SQL over tables registered under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import running as ops
from eventide.sources import tables


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and reading: the sum of its temperatures so far."""
    return ops.running_sum(tables.readings(spark, base))


def history_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum of each sensor's whole temperature history, at every reading.

    Keeping the list and re-summing it per row is quadratic; the sum of the
    list is the running sum, so this is the running sum under another name.
    """
    return ops.running_sum(tables.readings(spark, base))


def rolling_max_record(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: the record that first reached the sensor's maximum so far."""
    return ops.rolling_max_record(tables.readings(spark, base))


def rolling_max_first_fields(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: running maximum with event_s of the sensor's first reading."""
    return ops.rolling_max_first_fields(tables.readings(spark, base))


def rolling_max_latest(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: running maximum with the reading's own event_s."""
    return ops.rolling_max_latest(tables.readings(spark, base))


def running_avg_every_third(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Every third reading of a sensor: the mean of all its temperatures so far."""
    return ops.running_avg_every_n(tables.readings(spark, base), n=n)


def count_window_avg(spark: SparkSession, base: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Every second reading of a sensor: the mean of its last ten readings."""
    return ops.count_window_avg(tables.readings(spark, base), size=size, slide=slide)


def jump_alerts(spark: SparkSession, base: str, threshold: float = 10.0) -> DataFrame:
    """Readings that moved at least ``threshold`` degrees from the previous one."""
    return ops.jump_alerts(tables.readings(spark, base), threshold=threshold)


def running_record_count(spark: SparkSession, base: str) -> DataFrame:
    """Number every reading 1, 2, 3 ... over all sensors in seq order."""
    return ops.running_record_count(tables.readings(spark, base).select("seq"))


def running_category_total(spark: SparkSession, base: str) -> DataFrame:
    """Running ordered quantity per category, one row per order."""
    return ops.running_total(tables.order_events(spark, base))


_NUM = "CASE WHEN isnan(temperature) THEN NULL ELSE temperature END"
_RUN = "PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_SUM_SQL = f"""
SELECT seq, sensor_id, sum({_NUM}) OVER ({_RUN}) AS total FROM readings
"""

ROLLING_MAX_RECORD_SQL = f"""
WITH best AS (
  SELECT seq, sensor_id,
         max(CASE WHEN {_NUM} IS NOT NULL
                  THEN struct_pack(t := temperature, ns := -seq, s := seq, e := event_s) END)
           OVER ({_RUN}) AS b
  FROM readings)
SELECT seq, sensor_id, b.s AS max_seq, b.e AS max_event_s, b.t AS max_temperature FROM best
"""

ROLLING_MAX_FIRST_FIELDS_SQL = f"""
SELECT seq, sensor_id,
       first_value(event_s) OVER ({_RUN}) AS event_s,
       max({_NUM}) OVER ({_RUN}) AS temperature
FROM readings
"""

ROLLING_MAX_LATEST_SQL = f"""
SELECT seq, sensor_id, event_s, max({_NUM}) OVER ({_RUN}) AS temperature FROM readings
"""

RUNNING_AVG_EVERY_THIRD_SQL = f"""
SELECT seq, sensor_id, avg FROM (
  SELECT seq, sensor_id, row_number() OVER ({_RUN}) AS rn, avg({_NUM}) OVER ({_RUN}) AS avg
  FROM readings)
WHERE rn % 3 = 0
"""

COUNT_WINDOW_AVG_SQL = f"""
SELECT seq, sensor_id, avg FROM (
  SELECT seq, sensor_id, row_number() OVER ({_RUN}) AS rn,
         avg({_NUM}) OVER (PARTITION BY sensor_id ORDER BY seq
                           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg
  FROM readings)
WHERE rn % 2 = 0
"""

JUMP_ALERTS_SQL = """
SELECT seq, sensor_id, temperature, previous FROM (
  SELECT seq, sensor_id, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous
  FROM readings)
WHERE NOT isnan(temperature) AND NOT isnan(previous) AND abs(temperature - previous) >= 10
"""

RUNNING_RECORD_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM readings
"""

RUNNING_CATEGORY_TOTAL_SQL = """
SELECT seq, category,
       CAST(sum(quantity) OVER (PARTITION BY category ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM order_events
"""
