"""Time and session windows over keyed readings.

Tumbling and sliding windows are epoch-aligned ``[start, end)`` intervals
computed by Spark's ``window``; the aggregates are combined map-side before
the shuffle, so a hot key costs one partial row per task, not its raw rows.
Sessions are built from two split prefix scans, so no key is ever sorted by
one task alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_plan, numeric, running
from eventide.session import stage


def event_time(seconds: str = "event_s") -> Column:
    """Event time as a timestamp from epoch seconds."""
    return F.timestamp_seconds(F.col(seconds))


def _interval(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def tumbling_min_by(
    df: DataFrame,
    size_s: int = 15,
    key: str = "sensor_id",
    order: str = "seq",
    time_s: str = "event_s",
    value: str = "temperature",
) -> DataFrame:
    """Coldest whole row per key and event-time window; ties go to the smaller ``order``.

    Null and NaN values are never chosen; windows without a number give no row.
    """
    v = numeric(F.col(value))
    cand = F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(order).alias("o"), F.col(time_s).alias("t")))
    agg = df.groupBy(key, F.window(event_time(time_s), _interval(size_s)).alias("w")).agg(
        F.min(cand).alias("m")
    )
    return agg.where(F.col("m").isNotNull()).select(
        key,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("m.o").alias(order),
        F.col("m.t").alias(time_s),
        F.col("m.v").alias(value),
    )


def tumbling_count(df: DataFrame, size_s: int = 10, key: str = "sensor_id", ts: str = "arrived_at") -> DataFrame:
    """Rows per key per tumbling window of ``ts``."""
    return (
        df.groupBy(key, F.window(ts, _interval(size_s)).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def tumbling_window_end_count(
    df: DataFrame, size_s: int = 10, key: str = "sensor_id", ts: str = "arrived_at"
) -> DataFrame:
    """Per key and window: the window end in epoch milliseconds and the row count."""
    return tumbling_count(df, size_s, key, ts).select(
        key, F.unix_millis("window_end").alias("window_end_ms"), "count"
    )


def sliding_count(
    df: DataFrame, size_s: int = 60, slide_s: int = 10, key: str = "sensor_id", ts: str = "arrived_at"
) -> DataFrame:
    """Rows per key in windows of ``size_s`` starting every ``slide_s``.

    Rows are counted once per stretch that no window's edge cuts; only these counts are
    copied into the windows they belong to.
    """
    pane = F.window(ts, _interval(math.gcd(size_s, slide_s))).start
    panes = df.groupBy(key, pane.alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    return (
        panes.groupBy(key, F.window("pane", _interval(size_s), _interval(slide_s)).alias("w"))
        .agg(F.sum("n").alias("count"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def session_count(
    df: DataFrame,
    gap_s: int = 30,
    key: str = "sensor_id",
    time_s: str = "event_s",
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Event-time sessions per key: a step of more than ``gap_s`` starts a new one.

    First scan: each row's previous event time within its key.  Second scan:
    each row's session start, the latest start at or before it.  The final
    count is an ordinary (map-side combined) aggregation.  On large input the
    first scan's output is staged once, since the second scan reads it twice.
    """
    base = df.select(key, time_s, order)
    ordering = [time_s, order]
    plan = bucket_plan(base, time_s, rows_per_bucket)
    with_prev = running(
        base, key, ordering, [Agg("__prev", F.col(time_s), "last", exclusive=True)],
        rows_per_bucket=rows_per_bucket, plan=plan,
    )
    starts = with_prev.withColumn(
        "__start",
        F.when(F.col("__prev").isNull() | ((F.col(time_s) - F.col("__prev")) > gap_s), F.col(time_s)),
    ).drop("__prev")
    if plan.buckets > 1:
        starts = stage(starts, "session-starts")
    sessions = running(
        starts, key, ordering, [Agg("__session", F.col("__start"), "max")],
        rows_per_bucket=rows_per_bucket, plan=plan,
    )
    return (
        sessions.groupBy(key, "__session")
        .agg(F.max(time_s).alias("__last"), F.count(F.lit(1)).alias("count"))
        .select(
            key,
            F.timestamp_seconds("__session").alias("session_start"),
            F.timestamp_seconds(F.col("__last") + gap_s).alias("session_end"),
            "count",
        )
    )
