"""Keyed prefix scans that stay parallel when one key holds most of the rows.

A running aggregate "per key, in order" is naturally a window
``partitionBy(key).orderBy(order)``.  That puts every row of a key in one
task, so a key holding a third of a 100 TB table would be sorted by a single
task.  :func:`running` computes the same result in two levels instead:

1. The order column is cut into ranges (buckets) of about
   ``rows_per_bucket`` rows, chosen from approximate quantiles of one cheap
   pass over that column.
2. Every (key, bucket) is reduced to one partial aggregate (map-side
   combined, so the shuffle carries one row per group and task).
3. A window over that small table gives, for each (key, bucket), the
   aggregate of all earlier buckets of the key: the carry.
4. Each carry becomes one marker row that sorts before the bucket's own rows.
   The markers are unioned with the data and one window partitioned by
   (key, bucket) finishes the scan.  No join is needed, so null keys are
   ordinary groups, and the full data is shuffled exactly once.

When the whole input fits one bucket the scan is a plain window.

Every aggregate is associative: ``sum``, ``max``, ``min``, ``first`` (the
value of the key's first row) and ``last`` (the value of the key's latest
row).  ``exclusive=True`` covers the rows strictly before the current one, so
``last`` with ``exclusive=True`` is ``lag``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from eventide.session import stage

DEFAULT_ROWS_PER_BUCKET = 2_000_000
QUANTILES = 64

_CARRY_FLAG = "__carry"
_BUCKET = "__bucket"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name`` of ``how`` over ``value``."""

    name: str
    value: Column
    how: str
    exclusive: bool = False

    def __post_init__(self):
        if self.how not in ("sum", "max", "min", "first", "last"):
            raise ValueError(f"unsupported running aggregate: {self.how}")


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


@dataclass(frozen=True)
class Ranges:
    """How the order column is cut: ``buckets`` ranges of about equal row counts.

    ``pieces`` lists (first value, width of a range, first range's number,
    ranges), by first value.  It is empty where the column holds no number;
    then the rows themselves are sorted into ranges.
    """

    buckets: int
    pieces: tuple[tuple[int, int, int, int], ...] = ()

    def number(self, column: str) -> Column:
        """The number of the range that a value lies in; null for a null."""
        value = F.col(column)

        def inside(at: int) -> Column:
            low, width, first, ranges = self.pieces[at]
            if ranges == 1:
                return F.lit(first).cast("long")
            step = F.floor((value - F.lit(low)) / F.lit(width)).cast("long")
            # Values beyond the last piece get further ranges of their own.
            return F.lit(first) + (step if at == len(self.pieces) - 1 else F.least(step, F.lit(ranges - 1)))

        def search(start: int, end: int) -> Column:
            if end - start == 1:
                return inside(start)
            middle = (start + end) // 2
            return F.when(value < F.lit(self.pieces[middle][0]), search(start, middle)).otherwise(search(middle, end))

        return F.when(value.isNotNull(), search(0, len(self.pieces)))


def bucket_stats(column: str) -> list[Column]:
    """The aggregates :func:`plan_from_stats` needs, to run in any ``agg``."""
    shares = [0.001, *[i / QUANTILES for i in range(1, QUANTILES)], 0.999]
    return [F.count(F.col(column)).alias("__n"), F.percentile_approx(F.col(column), shares, 1000).alias("__q")]


def plan_from_stats(row, rows_per_bucket: int) -> Ranges:
    """The ranges for a row holding :func:`bucket_stats`."""
    n = row["__n"] or 0
    if n <= rows_per_bucket:
        return Ranges(1)
    edges = [int(q) for q in row["__q"]]
    starts = [i for i, edge in enumerate(edges[:-1]) if i == 0 or edge > edges[i - 1]]
    pieces, buckets, filled = [], 0, 0.0
    for start, end in zip(starts, [*starts[1:], QUANTILES]):
        wanted = (end - start) / QUANTILES * n / rows_per_bucket
        if pieces and filled + wanted <= 1:
            filled += wanted
            continue
        ranges = math.ceil(wanted)
        width = max(1, math.ceil((edges[end] - edges[start] + 1) / ranges))
        pieces.append((edges[start], width, buckets, ranges))
        buckets += ranges
        filled = max(wanted, 1.0) if ranges > 1 else wanted
    return Ranges(max(2, buckets), tuple(pieces))


def bucket_plan(df: DataFrame, column: str, rows_per_bucket: int) -> Ranges:
    """Cut ``column`` into ranges that hold about ``rows_per_bucket`` rows each.

    Edges come from 64 approximate quantiles, so bursts and gaps do not make
    ranges uneven; on larger input, each stretch between two quantiles is cut
    into equal widths.  Input that fits one range, and a column that holds no
    number, are only counted.
    """
    count = df.count()
    if count <= rows_per_bucket:
        return Ranges(1)
    if isinstance(df.schema[column].dataType, NumericType):
        return plan_from_stats(df.agg(*bucket_stats(column)).first(), rows_per_bucket)
    return Ranges(math.ceil(count / rows_per_bucket))


def with_ranges(df: DataFrame, plan: Ranges, column: str, name: str) -> DataFrame:
    """Add the number of each row's range as the column ``name``."""
    if plan.pieces:
        return df.withColumn(name, plan.number(column))
    by_range = df.repartitionByRange(plan.buckets, column)
    return stage(by_range.withColumn(name, F.spark_partition_id().cast("long")), "ranges")


def _window_expr(a: Agg, v: str, ordered: Window) -> Column:
    frame = ordered.rowsBetween(Window.unboundedPreceding, -1 if a.exclusive else 0)
    c = F.col(v)
    if a.how == "sum":
        return F.sum(c).over(frame)
    if a.how == "max":
        return F.max(c).over(frame)
    if a.how == "min":
        return F.min(c).over(frame)
    if a.how == "first":
        return F.first(c, ignorenulls=False).over(frame)
    # last
    return F.lag(c, 1).over(ordered) if a.exclusive else c


def _partial_expr(a: Agg, v: str, order_struct: Column) -> Column:
    c = F.col(v)
    if a.how == "sum":
        return F.sum(c).alias(v)
    if a.how == "max":
        return F.max(c).alias(v)
    if a.how == "min":
        return F.min(c).alias(v)
    if a.how == "first":
        return F.min_by(c, order_struct).alias(v)
    return F.max_by(c, order_struct).alias(v)


def _carry_expr(a: Agg, v: str, by_bucket: Window) -> Column:
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    c = F.col(v)
    if a.how == "sum":
        return F.sum(c).over(before).alias(v)
    if a.how == "max":
        return F.max(c).over(before).alias(v)
    if a.how == "min":
        return F.min(c).over(before).alias(v)
    if a.how == "first":
        return F.first(c, ignorenulls=False).over(before).alias(v)
    return F.lag(c, 1).over(by_bucket).alias(v)


def running(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[str] | str,
    aggs: Sequence[Agg],
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bucket_on: str | None = None,
    plan: Ranges | None = None,
) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows in ``order``.

    ``keys`` may be empty for a scan over the whole input.  ``order`` must be
    unique within a key; its first column (or ``bucket_on``) is what the input
    is cut into ranges by.  Where that column is not a number, such as the
    place of a line in a set of files, the rows are sorted into ranges and
    written once.  ``plan`` reuses the ranges of an earlier :func:`bucket_plan`
    over the same column, which saves a pass when the input is itself an
    expensive result.
    """
    keys, order = _cols(keys), _cols(order)
    bucket_on = bucket_on or order[0]
    names = [f"__v{i}" for i in range(len(aggs))]
    staged = df.select("*", *[a.value.alias(v) for a, v in zip(aggs, names)])

    plan = plan or bucket_plan(df, bucket_on, rows_per_bucket)
    if plan.buckets <= 1:
        w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
        out = staged.select(
            "*", *[_window_expr(a, v, w).alias(a.name) for a, v in zip(aggs, names)]
        )
        return out.drop(*names)

    staged = with_ranges(staged, plan, bucket_on, _BUCKET)
    order_struct = F.struct(*[F.col(o) for o in order])
    partial = staged.groupBy(*keys, _BUCKET).agg(
        *[_partial_expr(a, v, order_struct) for a, v in zip(aggs, names)]
    )
    by_bucket = (
        Window.partitionBy(*keys).orderBy(_BUCKET) if keys else Window.orderBy(_BUCKET)
    )
    carry = (
        partial.select(
            *keys,
            _BUCKET,
            F.lag(F.col(_BUCKET), 1).over(by_bucket).alias("__prev_bucket"),
            *[_carry_expr(a, v, by_bucket) for a, v in zip(aggs, names)],
        )
        .where(F.col("__prev_bucket").isNotNull())
        .drop("__prev_bucket")
        .withColumn(_CARRY_FLAG, F.lit(0))
    )
    rows = staged.withColumn(_CARRY_FLAG, F.lit(1))
    merged = rows.unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(_CARRY_FLAG, *order)
    out = merged.select(
        "*", *[_window_expr(a, v, w).alias(a.name) for a, v in zip(aggs, names)]
    )
    return out.where(F.col(_CARRY_FLAG) == 1).drop(*names, _BUCKET, _CARRY_FLAG)


def numeric(c: Column) -> Column:
    """``c`` when it holds a number; null for null and NaN."""
    return F.when(~F.isnan(c), c)
