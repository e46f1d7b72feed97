"""User aggregates over windows that share rows, and over sessions.

The aggregate is any :class:`eventide.operators.custom.Aggregate`; it need not be
reversible.  Every row is added once.  What windows have in common is kept as
an accumulator and merged into each of them.
"""

from __future__ import annotations

import math
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.custom import Aggregate, merge_states, partial_states
from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, running
from eventide.session import stage


def sliding_aggregate(
    df: DataFrame,
    inputs: Sequence[str],
    agg: Aggregate,
    state_schema: str,
    result_schema: str,
    size_s: int = 60,
    slide_s: int = 10,
    key: str = "sensor_id",
    ts: str = "arrived_at",
) -> DataFrame:
    """The aggregate per key in windows of ``size_s`` that start every ``slide_s``.

    Rows are folded per stretch that no window's edge cuts; only these
    accumulators are copied into the windows that they belong to.
    """
    pane = F.window(ts, f"{math.gcd(size_s, slide_s)} seconds").start
    keyed = df.select(key, pane.alias("pane"), *[c for c in inputs if c != key])
    panes = merge_states(partial_states(keyed, [key, "pane"], inputs, agg, state_schema), [key, "pane"], agg, state_schema)
    window = F.window("pane", f"{size_s} seconds", f"{slide_s} seconds")
    copied = panes.withColumn("w", window).withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))
    return merge_states(copied, [key, "window_start", "window_end"], agg, state_schema, result_schema)


class LastPanes:
    """The merged accumulator of the last ``size`` panes, for aggregates that can't take a value back.

    New panes go onto one stack with a single total.  When the other stack, which
    holds the totals from each pane to its end, runs empty, all panes move over.
    So each pane is merged about three times, however many a window holds.
    """

    def __init__(self, agg: Aggregate, size: int):
        self.agg, self.size = agg, size
        self.older: list[tuple] = []
        self.newer: list[tuple] = []
        self.total = None

    def push(self, pane: tuple) -> None:
        if len(self.older) + len(self.newer) == self.size:
            if not self.older:
                while self.newer:
                    last = self.newer.pop()
                    self.older.append(self.agg.merge(last, self.older[-1]) if self.older else last)
                self.total = None
            self.older.pop()
        self.newer.append(pane)
        self.total = pane if self.total is None else self.agg.merge(self.total, pane)

    def merged(self) -> tuple:
        return self.agg.merge(self.older[-1], self.total) if self.older else self.total


def count_window_aggregate(
    df: DataFrame,
    inputs: Sequence[str],
    agg: Aggregate,
    result_schema: str,
    size: int = 10,
    slide: int = 2,
    key: str = "sensor_id",
    order: str = "seq",
    rows_per_block: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Every ``slide``-th row of a key: the aggregate over its last ``size`` rows, in their order.

    Rows are numbered per key and cut into blocks, which also get the last rows of
    the block before, so no task needs all rows of a hot key.
    """
    step = math.gcd(size, slide)
    before = size - step
    block = max(-(-max(rows_per_block, size) // step), 1) * step
    inputs = list(inputs)
    numbered = running(
        df.select(*dict.fromkeys([key, order, *inputs])), key, order,
        [Agg("rn", F.lit(1).cast("long"), "sum")], rows_per_bucket=rows_per_block,
    )
    own = F.floor((F.col("rn") - 1) / block).cast("long")
    is_tail = (F.col("rn") - 1) % block >= block - before
    blocks = F.when(is_tail, F.array(own, own + 1)).otherwise(F.array(own))
    placed = numbered.withColumn("block", F.explode(blocks)).repartition(key, "block").sortWithinPartitions(key, "block", "rn")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = f"`{order}` {types[order]}, `{key}` {types[key]}, {result_schema}"
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, panes, pane = None, None, None
        for batch in batches:
            out = []
            columns = [batch[c] for c in (key, "block", "rn", order, *inputs)]
            for k, b, rn, at, *row in zip(*columns):
                if group != (k, b):
                    group, panes, pane = (k, b), LastPanes(agg, size // step), None
                pane = agg.add(agg.create() if pane is None else pane, tuple(row))
                if rn % step == 0:
                    panes.push(pane)
                    pane = None
                    if rn % slide == 0 and rn > b * block:
                        out.append((at, k, *agg.result(panes.merged())))
            yield pd.DataFrame(out, columns=names)

    return placed.mapInPandas(run, schema)


def name_sessions(spans: DataFrame, gap_s: int, key: str) -> DataFrame:
    """Add ``session``, the start of the session that each span (``start``, ``last``) belongs to.

    A new session starts where a span begins more than ``gap_s`` after all earlier ones ended.
    """
    spans = stage(spans.withColumn("row", F.monotonically_increasing_id()), "spans")
    order = ["start", "row"]
    reach = running(spans, key, order, [Agg("before", F.col("last"), "max", exclusive=True)])
    opens = F.col("before").isNull() | (F.col("start") - F.col("before") > gap_s)
    marked = stage(reach.withColumn("opening", F.when(opens, F.col("start"))), "spans")
    return running(marked, key, order, [Agg("session", F.col("opening"), "max")]).drop("row", "before", "opening")


class Spanned:
    """An aggregate that also keeps the first and last time of its rows, which come first in each row."""

    schema = "start long, last long"

    def __init__(self, agg: Aggregate):
        self.agg = agg

    def create(self) -> tuple:
        return (None, None, *self.agg.create())

    def add(self, acc: tuple, row: tuple) -> tuple:
        return self.merge(acc[:2] + self.agg.add(acc[2:], row[1:]), (row[0], row[0]), inner=False)

    def merge(self, a: tuple, b: tuple, inner: bool = True) -> tuple:
        first = b[0] if a[0] is None else min(a[0], b[0])
        last = b[1] if a[1] is None else max(a[1], b[1])
        return (first, last, *(self.agg.merge(a[2:], b[2:]) if inner else a[2:]))

    def result(self, acc: tuple) -> tuple:
        return (*acc[:2], *self.agg.result(acc[2:]))


def merge_sessions(spans: DataFrame, gap_s: int, key: str, agg: Aggregate, state_schema: str) -> DataFrame:
    """Unite the accumulators of spans that lie at most ``gap_s`` apart.

    ``spans`` has ``key``, ``start``, ``last`` and the accumulator, and so has the result.
    """
    both = f"{Spanned.schema}, {state_schema}"
    named = name_sessions(spans, gap_s, key)
    return merge_states(named, [key, "session"], Spanned(agg), both).drop("session")


def session_spans(df: DataFrame, inputs: Sequence[str], agg: Aggregate, state_schema: str, key: str, time_s: str) -> DataFrame:
    """Rows of one key and second as one span, ready for :func:`merge_sessions`."""
    timed = df.withColumn("__second", F.col(time_s))
    spans = partial_states(timed, [key, "__second"], [time_s, *inputs], Spanned(agg), f"{Spanned.schema}, {state_schema}")
    return spans.drop("__second")


def session_aggregate(
    df: DataFrame, inputs: Sequence[str], agg: Aggregate, state_schema: str, result_schema: str,
    gap_s: int = 30, key: str = "sensor_id", time_s: str = "event_s",
) -> DataFrame:
    """The aggregate over each key's event-time sessions, with their first and last second."""
    merged = merge_sessions(session_spans(df, inputs, agg, state_schema, key, time_s), gap_s, key, agg, state_schema)
    return session_results(merged, agg, state_schema, result_schema, key)


def session_results(sessions: DataFrame, agg: Aggregate, state_schema: str, result_schema: str, key: str) -> DataFrame:
    """The results of merged sessions: ``key``, ``first_s``, ``last_s`` and the aggregate's own columns."""
    names = StructType.fromDDL(state_schema).names
    types = {f.name: f.dataType.simpleString() for f in sessions.schema.fields}
    schema = f"`{key}` {types[key]}, first_s long, last_s long, {result_schema}"
    columns = StructType.fromDDL(schema).names

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            states = batch[[key, "start", "last", *names]].itertuples(index=False, name=None)
            yield pd.DataFrame([(*row[:3], *agg.result(row[3:])) for row in states], columns=columns)

    return sessions.mapInPandas(finish, schema)
