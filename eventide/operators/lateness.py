"""Watermarks, lateness classes and late-row capture on bounded input.

The watermark is shared by all keys: for each row it is the highest event
time among earlier rows (in arrival order ``seq``) minus a delay, as if it
advanced after every row.  That is a prefix maximum over the whole input,
computed with the split scan so no single task sees every row.

With a window ``[start, end)`` and ``last = end - 1`` (milliseconds):

* ``on_time``: no watermark yet, or ``wm < last``;
* ``refire``: ``last <= wm < last + lateness`` (joins the closed window and
  re-emits it);
* ``late``: ``wm >= last + lateness`` (goes only to the late output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, Ranges, bucket_plan, numeric, running
from eventide.session import stage

ON_TIME, REFIRE, LATE = "on_time", "refire", "late"


def watermark(
    df: DataFrame,
    delay_ms: int = 0,
    order: str = "seq",
    time_s: str = "event_s",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    plan: Ranges | None = None,
) -> DataFrame:
    """Add ``event_ms`` and ``watermark_ms`` (null for the first row)."""
    staged = df.withColumn("event_ms", F.col(time_s) * 1000)
    res = running(
        staged, [], order, [Agg("__wm", F.col("event_ms"), "max", exclusive=True)],
        rows_per_bucket=rows_per_bucket, plan=plan,
    )
    return res.withColumn("watermark_ms", F.col("__wm") - F.lit(delay_ms)).drop("__wm")


def classify(
    df: DataFrame,
    size_ms: int = 15_000,
    delay_ms: int = 0,
    lateness_ms: int = 60_000,
    order: str = "seq",
    time_s: str = "event_s",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    plan: Ranges | None = None,
) -> DataFrame:
    """Add ``window_start_ms`` and ``class`` to every row."""
    wm = watermark(df, delay_ms, order, time_s, rows_per_bucket, plan)
    t, w = F.col("event_ms"), F.col("watermark_ms")
    start = t - F.pmod(t, F.lit(size_ms))
    last = start + F.lit(size_ms - 1)
    cls = (
        F.when(w.isNull() | (w < last), F.lit(ON_TIME))
        .when(w < last + F.lit(lateness_ms), F.lit(REFIRE))
        .otherwise(F.lit(LATE))
    )
    return wm.withColumn("window_start_ms", start).withColumn("class", cls)


def _ts(ms_col: str):
    return F.timestamp_millis(F.col(ms_col))


def lateness_classes(df: DataFrame, size_s: int = 15, delay_s: int = 0, lateness_s: int = 60) -> DataFrame:
    """seq, sensor_id, window_start and class of every reading."""
    c = classify(df, size_s * 1000, delay_s * 1000, lateness_s * 1000)
    return c.select("seq", "sensor_id", _ts("window_start_ms").alias("window_start"), "class")


def late_rows(df: DataFrame, size_s: int = 15, delay_s: int = 0, lateness_s: int = 60) -> DataFrame:
    """Readings past their window's allowed lateness, as stored, with their window start."""
    c = classify(df, size_s * 1000, delay_s * 1000, lateness_s * 1000)
    return c.where(F.col("class") == LATE).select(
        "seq", "sensor_id", "event_s", "temperature", _ts("window_start_ms").alias("window_start")
    )


def coldest_window(
    df: DataFrame,
    size_s: int = 15,
    delay_s: int = 0,
    lateness_s: int = 60,
    key: str = "sensor_id",
    value: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Window results and late rows of a min-by window with allowed lateness.

    ``fire``: one row per (key, window) with on-time rows, holding their
    coldest row.  ``refire``: one row per refire row r, holding the coldest of
    the window's on-time and refire rows up to r.  ``late``: each late row.
    Ties go to the smaller seq; null and NaN are never chosen.  All three
    outputs read the classified rows, so those are staged once instead of
    recomputing the watermark scan per output.
    """
    size_ms = size_s * 1000
    plan = bucket_plan(df, "seq", rows_per_bucket)
    c = classify(df, size_ms, delay_s * 1000, lateness_s * 1000, rows_per_bucket=rows_per_bucket, plan=plan)
    c = stage(c.select(key, "seq", "event_s", value, "window_start_ms", "class"), "window-classes")
    v = numeric(F.col(value))
    cand = F.when(
        v.isNotNull(), F.struct(v.alias("v"), F.col("seq").alias("o"), F.col("event_s").alias("t"))
    )
    cols = ["kind", key, "window_start", "window_end", "trigger_seq", "seq", "event_s", value]

    def bounds():
        return [
            _ts("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"),
        ]

    coldest = (
        c.where(F.col("class") == ON_TIME)
        .groupBy(key, "window_start_ms")
        .agg(F.min(cand).alias("m"))
        .where(F.col("m").isNotNull())
    )
    fire = coldest.select(
        F.lit("fire").alias("kind"), key, *bounds(), F.lit(None).cast("bigint").alias("trigger_seq"),
        F.col("m.o").alias("seq"), F.col("m.t").alias("event_s"), F.col("m.v").alias(value),
    )
    # The watermark never falls, so a window's on-time rows all precede its refire
    # rows, and the coldest of them stands for them all.
    on_time = coldest.select(
        key, "window_start_ms", F.col("m.o").alias("seq"), F.lit(ON_TIME).alias("class"), F.col("m").alias("__cand")
    )
    refiring = c.where(F.col("class") == REFIRE).select(key, "window_start_ms", "seq", "class", cand.alias("__cand"))
    running_min = running(
        refiring.unionByName(on_time), [key, "window_start_ms"], "seq", [Agg("m", F.col("__cand"), "min")],
        rows_per_bucket=rows_per_bucket, plan=plan,
    )
    refire = running_min.where((F.col("class") == REFIRE) & F.col("m").isNotNull()).select(
        F.lit("refire").alias("kind"), key, *bounds(), F.col("seq").alias("trigger_seq"),
        F.col("m.o").alias("seq"), F.col("m.t").alias("event_s"), F.col("m.v").alias(value),
    )
    late = c.where(F.col("class") == LATE).select(
        F.lit("late").alias("kind"), key, *bounds(), F.col("seq").alias("trigger_seq"),
        "seq", "event_s", value,
    )
    return fire.select(cols).unionByName(refire.select(cols)).unionByName(late.select(cols))
