"""Running (per-row) aggregates over keyed readings.

Each function emits one row per input row, in the spirit of a keyed stream
operator, using :func:`eventide.operators.scan.running` so that hot keys are
split across tasks.  Null and NaN temperatures are never numbers: they are
skipped by sums, means and maxima, and they block alerts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_plan, numeric, running
from eventide.session import stage


def running_sum(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    out: str = "total",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Sum of the key's numeric values at or before each row; null before any."""
    res = running(
        df, key, order, [Agg(out, numeric(F.col(value)), "sum")],
        rows_per_bucket=rows_per_bucket,
    )
    return res.select(order, key, out)


def running_total(
    df: DataFrame,
    key: str = "category",
    order: str = "seq",
    value: str = "quantity",
    out: str = "total",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Integer running total per key, widened to bigint; null before any value."""
    res = running(
        df, key, order, [Agg(out, F.col(value).cast("long"), "sum")],
        rows_per_bucket=rows_per_bucket,
    )
    return res.select(order, key, out)


def rolling_max_record(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    carry: Sequence[str] = ("event_s",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """For every row, the whole record that first reached the key's maximum.

    The maximum is taken over ``struct(value, -order)`` so that among equal
    values the earliest row wins and a later tie never replaces it.
    """
    v = numeric(F.col(value))
    best = F.when(
        v.isNotNull(),
        F.struct(
            v.alias("v"),
            (-F.col(order)).alias("neg_order"),
            F.col(order).alias("order"),
            *[F.col(c).alias(c) for c in carry],
        ),
    )
    res = running(df, key, order, [Agg("__best", best, "max")], rows_per_bucket=rows_per_bucket)
    return res.select(
        order,
        key,
        F.col("__best.order").alias(f"max_{order}"),
        *[F.col(f"__best.{c}").alias(f"max_{c}") for c in carry],
        F.col("__best.v").alias(f"max_{value}"),
    )


def rolling_max_first_fields(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    first: Sequence[str] = ("event_s",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Running maximum with the other fields taken from the key's first row."""
    aggs = [Agg("__max", numeric(F.col(value)), "max")]
    aggs += [Agg(f"__first_{c}", F.col(c), "first") for c in first]
    res = running(df, key, order, aggs, rows_per_bucket=rows_per_bucket)
    return res.select(
        order,
        key,
        *[F.col(f"__first_{c}").alias(c) for c in first],
        F.col("__max").alias(value),
    )


def rolling_max_latest(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    keep: Sequence[str] = ("event_s",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Running maximum paired with the current row's own other fields."""
    res = running(
        df, key, order, [Agg("__max", numeric(F.col(value)), "max")],
        rows_per_bucket=rows_per_bucket,
    )
    return res.select(order, key, *keep, F.col("__max").alias(value))


def running_avg_every_n(
    df: DataFrame,
    n: int = 3,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """On every n-th row of a key, the mean of all its numeric values so far."""
    return mean_every_n(tally(df, key, order, value), n, key, order, rows_per_bucket)


def tally(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """What each row adds to its key's mean: ``rows``, ``numbers`` and ``total``."""
    v = numeric(F.col(value))
    one = F.lit(1).cast("long")
    return df.select(order, key, one.alias("rows"), F.when(v.isNotNull(), one).alias("numbers"), v.alias("total"))


def mean_every_n(
    tallied: DataFrame,
    n: int = 3,
    key: str = "sensor_id",
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """:func:`running_avg_every_n` over rows of :func:`tally`, of which one may stand for many."""
    sums = [Agg(f"__{c}", F.col(c), "sum") for c in ("rows", "numbers", "total")]
    res = running(tallied, key, order, sums, rows_per_bucket=rows_per_bucket)
    return res.where(F.col("__rows") % n == 0).select(order, key, (F.col("__total") / F.col("__numbers")).alias("avg"))


def jumped(value: Column, previous: Column, threshold: float) -> Column:
    """True where two numbers differ by at least ``threshold``; false next to a null or NaN."""
    return F.coalesce(F.abs(numeric(value) - numeric(previous)) >= F.lit(threshold), F.lit(False))


def jump_alerts(
    df: DataFrame,
    threshold: float = 10.0,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows whose value moved by at least ``threshold`` from the key's previous row.

    ``previous`` is the previous row's value whatever it holds, so a null or
    NaN blocks both its own alert and the next row's.
    """
    res = running(
        df, key, order, [Agg("previous", F.col(value), "last", exclusive=True)],
        rows_per_bucket=rows_per_bucket,
    )
    return res.where(jumped(F.col(value), F.col("previous"), threshold)).select(order, key, value, "previous")


def running_record_count(
    df: DataFrame, order: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Number every row 1, 2, 3 ... over the whole input in ``order``.

    The scan has no key, so the order ranges alone spread it over tasks.
    """
    res = running(
        df, [], order, [Agg("n", F.lit(1).cast("long"), "sum")],
        rows_per_bucket=rows_per_bucket,
    )
    return res.select(order, "n")


def row_numbers(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[str] | str,
    out: str = "rn",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """1-based position of each row within its key, split like any scan."""
    return running(
        df, keys, order, [Agg(out, F.lit(1).cast("long"), "sum")],
        rows_per_bucket=rows_per_bucket,
    )


def count_window_avg(
    df: DataFrame,
    size: int = 10,
    slide: int = 2,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Every ``slide``-th row of a key, the mean over its last ``size`` rows.

    Rows are numbered per key (split scan), then cut into blocks of
    ``rows_per_bucket`` consecutive numbers.  The last ``size - 1`` rows of
    each block are copied into the next block as a halo, so a bounded window
    per (key, block) sees all the rows it needs and no block is larger than
    ``rows_per_bucket + size - 1`` rows, however hot the key.  On large
    input the numbered rows are staged once, as both copies read them; input
    that fits one bucket takes a single window per key instead.
    """
    v = numeric(F.col(value))
    base = df.select(order, key, v.alias("__v"))
    plan = bucket_plan(base, order, rows_per_bucket)
    if plan.buckets <= 1:
        by_key = Window.partitionBy(key).orderBy(order)
        last_rows = by_key.rowsBetween(-(size - 1), 0)
        res = base.select(
            order, key, F.row_number().over(by_key).alias("rn"),
            (F.sum("__v").over(last_rows) / F.count("__v").over(last_rows)).alias("avg"),
        )
        return res.where(F.col("rn") % slide == 0).select(order, key, "avg")
    numbered = stage(
        running(base, key, order, [Agg("rn", F.lit(1).cast("long"), "sum")], plan=plan), "row-numbers"
    )
    block = max(rows_per_bucket, size)
    halo = size - 1
    blk = F.floor((F.col("rn") - 1) / block).cast("long")
    own = numbered.withColumn("__blk", blk).withColumn("__halo", F.lit(False))
    copied = (
        numbered.where(((F.col("rn") - 1) % block) >= block - halo)
        .withColumn("__blk", blk + 1)
        .withColumn("__halo", F.lit(True))
    )
    both = own.unionByName(copied) if halo > 0 else own
    w = Window.partitionBy(key, "__blk").orderBy("rn").rowsBetween(-(size - 1), 0)
    res = both.select(
        order, key, "rn", "__halo",
        (F.sum("__v").over(w) / F.count("__v").over(w)).alias("avg"),
    )
    return res.where(~F.col("__halo") & (F.col("rn") % slide == 0)).select(order, key, "avg")
