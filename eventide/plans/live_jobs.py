"""Named jobs that watch the reading stream: silences, repeated deliveries, and when windows close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import fresh_folder
from eventide.streaming import history, live
from eventide.streaming.sources import table_stream


def silent_sensor_alerts(
    spark: SparkSession, base: str, limit_s: float = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sensors that sent nothing for more than 30 seconds, told without waiting for their next reading."""
    root = fresh_folder(spark, "silences")
    live.run_silences(table_stream(spark, base, "readings", max_files_per_trigger), f"{root}/out", f"{root}/checkpoint", limit_s)
    return history.read_batches(spark, f"{root}/out")


def drop_redelivered_readings(
    spark: SparkSession, base: str, limit_s: float = 600, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Readings without those that arrived again within ten minutes; the copies go to their own output."""
    root = fresh_folder(spark, "copies")
    live.run_drop_copies(table_stream(spark, base, "readings", max_files_per_trigger), f"{root}/out", f"{root}/checkpoint", limit_s)
    return history.read_batches(spark, f"{root}/out/kept")


def live_window_completeness(
    spark: SparkSession, base: str, size_s: int = 15, delay_s: int = 0, lateness_s: int = 60, max_files_per_trigger: int | None = None
) -> DataFrame:
    """When each sensor's windows close, and how many readings they hold, gain and lose after that."""
    root = fresh_folder(spark, "completeness")
    readings = table_stream(spark, base, "readings", max_files_per_trigger)
    return live.run_window_completeness(readings, f"{root}/out", f"{root}/checkpoint", size_s, delay_s, lateness_s)


def live_leaderboard_changes(spark: SparkSession, base: str, k: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Entries added to and withdrawn from the list of the three players with the most recorded seasons."""
    root = fresh_folder(spark, "leaders")
    live.run_leaders(table_stream(spark, base, "season_lines", max_files_per_trigger), f"{root}/out", f"{root}/checkpoint", k)
    return history.read_batches(spark, f"{root}/out")


SILENT_SENSOR_ALERTS_SQL = """
WITH r AS (SELECT sensor_id, arrived_at AS last_seen, lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) AS back,
                  max(arrived_at) OVER () AS latest FROM readings),
s AS (SELECT * FROM r WHERE coalesce(back, latest) - last_seen > INTERVAL 30 SECONDS)
SELECT sensor_id, 'silent' AS kind, last_seen, last_seen + INTERVAL 30 SECONDS AS at FROM s
UNION ALL SELECT sensor_id, 'back', last_seen, back FROM s WHERE back IS NOT NULL
"""

DROP_REDELIVERED_READINGS_SQL = """
WITH r AS (SELECT *, lag(arrived_at) OVER (PARTITION BY sensor_id, event_s, temperature + 0.0 ORDER BY seq) AS before FROM readings)
SELECT seq, sensor_id, event_s, temperature, arrived_at FROM r
WHERE before IS NULL OR arrived_at - before > INTERVAL 10 MINUTES
"""

LIVE_WINDOW_COMPLETENESS_SQL = """
WITH r AS (SELECT seq, sensor_id, arrived_at, event_s * 1000 AS t,
                  max(event_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM readings),
highs AS (SELECT t AS high, seq AS closed_seq, arrived_at AS closed_at FROM r WHERE mark IS NULL OR t > mark),
w AS (SELECT sensor_id, t - t % 15000 AS start,
             count(*) FILTER (mark IS NULL OR mark < t - t % 15000 + 14999) AS on_time,
             count(*) FILTER (mark >= t - t % 15000 + 14999 AND mark < t - t % 15000 + 74999) AS refire,
             count(*) FILTER (mark >= t - t % 15000 + 74999) AS late
      FROM r GROUP BY ALL)
SELECT sensor_id, make_timestamptz(start * 1000) AS window_start, make_timestamptz((start + 15000) * 1000) AS window_end,
       on_time, refire, late, closed_seq, closed_at
FROM w ASOF LEFT JOIN highs ON w.start + 14999 <= highs.high
"""
