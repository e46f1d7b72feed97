"""Named jobs that compute a user aggregate over windows and sessions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import parse, user_windows
from eventide.operators.custom import Aggregate
from eventide.plans.ingest_jobs import INGEST_SENSOR_LINES_SQL
from eventide.session import fresh_folder
from eventide.sources import tables
from eventide.streaming import history
from eventide.streaming.sources import table_stream


def is_number(value: float | None) -> bool:
    return value is not None and not math.isnan(value)


class Mean:
    """The mean of all numbers; None for none."""

    state, output = "total double, numbers long", "result double"

    def create(self) -> tuple:
        return 0.0, 0

    def add(self, acc: tuple, row: tuple) -> tuple:
        return (acc[0] + row[0], acc[1] + 1) if is_number(row[0]) else acc

    def merge(self, a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    def result(self, acc: tuple) -> tuple:
        return (acc[0] / acc[1] if acc[1] else None,)


class Spread:
    """The highest number minus the lowest; None for none."""

    state, output = "low double, high double", "result double"

    def create(self) -> tuple:
        return math.inf, -math.inf

    def add(self, acc: tuple, row: tuple) -> tuple:
        return self.merge(acc, (row[0], row[0])) if is_number(row[0]) else acc

    def merge(self, a: tuple, b: tuple) -> tuple:
        return min(a[0], b[0]), max(a[1], b[1])

    def result(self, acc: tuple) -> tuple:
        return (acc[1] - acc[0] if acc[0] <= acc[1] else None,)


def sliding_aggregate(spark: SparkSession, base: str, agg: Aggregate = Mean(), size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """A user aggregate of each sensor's temperatures in the last minute, every ten seconds."""
    return user_windows.sliding_aggregate(
        tables.readings(spark, base), ["temperature"], agg, agg.state, agg.output, size_s, slide_s
    )


def count_window_aggregate(spark: SparkSession, base: str, agg: Aggregate = Spread(), size: int = 10, slide: int = 2) -> DataFrame:
    """At every second reading of a sensor, a user aggregate of its last ten temperatures."""
    return user_windows.count_window_aggregate(tables.readings(spark, base), ["temperature"], agg, agg.output, size, slide)


def run_landed_sessions(lines: DataFrame, out: str, checkpoint: str, agg: Aggregate = Mean(), gap_s: int = 30) -> DataFrame:
    """A user aggregate over each sensor's sessions in landed lines; failing lines go to ``out/quarantine``.

    Each session is kept with the checkpoint as its span and accumulator.  Lines may be
    late by any time, so sessions are never closed; a late one can join two of them.
    """
    spark = lines.sparkSession
    known = f"id string, {user_windows.Spanned.schema}, {agg.state}"

    def process(batch: DataFrame, memory: history.Memory) -> None:
        tagged = parse.classify_sensor_lines(batch)
        history.write_batch(tagged.where("not ok").select("line_id", "value"), f"{out}/quarantine", memory)
        typed = tagged.where("ok").select("id", "timestamp", "temperature")
        new = user_windows.session_spans(typed, ["temperature"], agg, agg.state, "id", "timestamp")
        spans = memory.read("sessions", known).unionByName(new)
        memory.write("sessions", user_windows.merge_sessions(spans, gap_s, "id", agg, agg.state))

    memory = history.run_batches(lines, process, checkpoint)
    return user_windows.session_results(memory.read("sessions", known), agg, agg.state, agg.output, "id")


def landed_session_aggregate(
    spark: SparkSession, base: str, agg: Aggregate = Mean(), gap_s: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A user aggregate over each sensor's event-time sessions in landed sensor lines."""
    root = fresh_folder(spark, "landed-sessions")
    lines = table_stream(spark, base, "sensor_lines", max_files_per_trigger)
    return run_landed_sessions(lines, f"{root}/out", f"{root}/checkpoint", agg, gap_s)


_NUMBER = "CASE WHEN NOT isnan(temperature) THEN temperature END"

SLIDING_AGGREGATE_SQL = f"""
WITH w AS (SELECT sensor_id, {_NUMBER} AS x,
                  time_bucket(INTERVAL 10 SECONDS, arrived_at) - to_seconds(10 * unnest(range(6))) AS window_start FROM readings)
SELECT sensor_id, window_start, window_start + INTERVAL 60 SECONDS AS window_end, avg(x) AS result
FROM w GROUP BY ALL
"""

COUNT_WINDOW_AGGREGATE_SQL = f"""
SELECT seq, sensor_id, result FROM (
  SELECT seq, sensor_id, row_number() OVER o AS n, max({_NUMBER}) OVER w - min({_NUMBER}) OVER w AS result FROM readings
  WINDOW o AS (PARTITION BY sensor_id ORDER BY seq), w AS (PARTITION BY sensor_id ORDER BY seq ROWS 9 PRECEDING))
WHERE n % 2 = 0
"""

LANDED_SESSION_AGGREGATE_SQL = f"""
WITH r AS (SELECT id, timestamp AS t, {_NUMBER} AS x, row_number() OVER (ORDER BY id, timestamp, line_id) AS n
           FROM ({INGEST_SENSOR_LINES_SQL})),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY n) <= 30 THEN 0 ELSE 1 END AS opens FROM r),
s AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY n) AS session FROM g)
SELECT id, min(t) AS first_s, max(t) AS last_s, avg(x) AS result FROM s GROUP BY id, session
"""
