"""Named window, watermark and lateness jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import lateness, windows
from eventide.session import write_branches
from eventide.sources import tables


def tumbling_min_by(spark: SparkSession, base: str, size_s: int = 15) -> DataFrame:
    """Coldest whole reading per sensor per 15-second event-time window."""
    return windows.tumbling_min_by(tables.readings(spark, base), size_s)


def tumbling_count(spark: SparkSession, base: str, size_s: int = 10) -> DataFrame:
    """Readings per sensor per 10 seconds of arrival time."""
    return windows.tumbling_count(tables.readings(spark, base), size_s)


def tumbling_window_end_count(spark: SparkSession, base: str, size_s: int = 10) -> DataFrame:
    """Per sensor and 10-second arrival window: window end in ms and count."""
    return windows.tumbling_window_end_count(tables.readings(spark, base), size_s)


def sliding_window_count(spark: SparkSession, base: str, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Readings per sensor in one-minute arrival windows starting every ten seconds."""
    return windows.sliding_count(tables.readings(spark, base), size_s, slide_s)


def session_window_count(spark: SparkSession, base: str, gap_s: int = 30) -> DataFrame:
    """Event-time sessions per sensor separated by more than 30 seconds, counted."""
    return windows.session_count(tables.readings(spark, base), gap_s)


def watermark_bounded(spark: SparkSession, base: str, delay_s: int = 0) -> DataFrame:
    """Each reading's event time and the watermark trailing the highest earlier one."""
    return lateness.watermark(tables.readings(spark, base), delay_s * 1000).select(
        "seq", "event_ms", "watermark_ms"
    )


def lateness_classes(spark: SparkSession, base: str) -> DataFrame:
    """on_time, refire or late for every reading (15 s windows, 60 s lateness)."""
    return lateness.lateness_classes(tables.readings(spark, base))


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrive after their window's allowed lateness."""
    return lateness.late_rows(tables.readings(spark, base))


def coldest_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Coldest reading per sensor and 15 s window with one minute of lateness.

    Window results (fire and refire) and late rows are written as separate
    outputs in one job; the union of both is returned.  At the end of the
    input every open window is flushed.
    """
    result = lateness.coldest_window(tables.readings(spark, base))
    output = F.when(F.col("kind") == "late", "late_rows").otherwise("window_results")
    return write_branches(result.withColumn("output", output), "coldest-window", "output").select(
        "kind", "sensor_id", "window_start", "window_end", "trigger_seq", "seq", "event_s", "temperature"
    )


_NUM = "temperature IS NOT NULL AND NOT isnan(temperature)"

TUMBLING_MIN_BY_SQL = f"""
WITH w AS (
  SELECT sensor_id, to_timestamp(event_s - (event_s % 15)) AS window_start,
         min({{'v': temperature, 'o': seq, 't': event_s}}) FILTER (WHERE {_NUM}) AS m
  FROM readings GROUP BY 1, 2)
SELECT sensor_id, window_start, window_start + INTERVAL 15 SECOND AS window_end,
       m.o AS seq, m.t AS event_s, m.v AS temperature
FROM w WHERE m IS NOT NULL
"""

_ARR_US = "epoch_us(arrived_at)"

TUMBLING_COUNT_SQL = f"""
SELECT sensor_id, make_timestamp({_ARR_US} - ({_ARR_US} % 10000000)) AS window_start,
       make_timestamp({_ARR_US} - ({_ARR_US} % 10000000) + 10000000) AS window_end, count(*) AS count
FROM readings GROUP BY 1, 2, 3
"""

TUMBLING_WINDOW_END_COUNT_SQL = f"""
SELECT sensor_id, ({_ARR_US} - ({_ARR_US} % 10000000) + 10000000) // 1000 AS window_end_ms, count(*) AS count
FROM readings GROUP BY 1, 2
"""

SLIDING_WINDOW_COUNT_SQL = f"""
WITH s AS (
  SELECT sensor_id, {_ARR_US} - ({_ARR_US} % 10000000) - k * 10000000 AS ws
  FROM readings, range(0, 6) r(k))
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS count
FROM s GROUP BY 1, 2, 3
"""

SESSION_WINDOW_COUNT_SQL = """
WITH p AS (
  SELECT sensor_id, event_s, seq,
         lag(event_s) OVER (PARTITION BY sensor_id ORDER BY event_s, seq) AS prev
  FROM readings),
s AS (
  SELECT sensor_id, event_s, seq,
         sum(CASE WHEN prev IS NULL OR event_s - prev > 30 THEN 1 ELSE 0 END)
           OVER (PARTITION BY sensor_id ORDER BY event_s, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT sensor_id, to_timestamp(min(event_s)) AS session_start, to_timestamp(max(event_s) + 30) AS session_end,
       count(*) AS count
FROM s GROUP BY sensor_id, sid
"""

WATERMARK_BOUNDED_SQL = """
SELECT seq, event_s * 1000 AS event_ms,
       max(event_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
FROM readings
"""

_CLASSES = """
WITH w AS (
  SELECT *, event_s * 1000 AS t,
         max(event_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings),
c AS (
  SELECT *, t - (t % 15000) AS ws,
         CASE WHEN wm IS NULL OR wm < t - (t % 15000) + 14999 THEN 'on_time'
              WHEN wm < t - (t % 15000) + 14999 + 60000 THEN 'refire'
              ELSE 'late' END AS class
  FROM w)
"""

LATENESS_CLASSES_SQL = _CLASSES + """
SELECT seq, sensor_id, make_timestamp(ws * 1000) AS window_start, class FROM c
"""

LATE_ROWS_SQL = _CLASSES + """
SELECT seq, sensor_id, event_s, temperature, make_timestamp(ws * 1000) AS window_start
FROM c WHERE class = 'late'
"""

COLDEST_WINDOW_JOB_SQL = _CLASSES + f""",
cand AS (
  SELECT *, CASE WHEN {_NUM} THEN {{'v': temperature, 'o': seq, 't': event_s}} END AS k FROM c),
fire AS (
  SELECT sensor_id, ws, min(k) AS m FROM cand WHERE class = 'on_time' GROUP BY 1, 2),
refire AS (
  SELECT * FROM (
    SELECT sensor_id, ws, seq AS trigger_seq, class,
           min(k) OVER (PARTITION BY sensor_id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m
    FROM cand WHERE class IN ('on_time', 'refire'))
  WHERE class = 'refire')
SELECT 'fire' AS kind, sensor_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 15000) * 1000) AS window_end, CAST(NULL AS BIGINT) AS trigger_seq,
       m.o AS seq, m.t AS event_s, m.v AS temperature
FROM fire WHERE m IS NOT NULL
UNION ALL
SELECT 'refire', sensor_id, make_timestamp(ws * 1000), make_timestamp((ws + 15000) * 1000), trigger_seq,
       m.o, m.t, m.v
FROM refire WHERE m IS NOT NULL
UNION ALL
SELECT 'late', sensor_id, make_timestamp(ws * 1000), make_timestamp((ws + 15000) * 1000), seq,
       seq, event_s, temperature
FROM c WHERE class = 'late'
"""
