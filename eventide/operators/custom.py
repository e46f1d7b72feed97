"""Operators that run user-supplied Python functions.

These are the slow path: Python runs per row inside Arrow-batched pandas
functions.  Each one is laid out so Spark still spreads the work:

* :func:`map_rows` / :func:`filter_rows` are vectorised pandas UDFs.
* :func:`flat_map` is a Python table function joined laterally.
* :func:`map_with_context` runs per partition with set-up and tear-down.
* :func:`keyed_reduce` folds an associative function per key in two levels
  (per key range, then a carry), so a hot key is split across tasks.
* :func:`keyed_process` feeds a key's rows in order, batch by batch, to a
  stateful per-row function; memory stays bounded by the user's state.
* :func:`window_aggregate` combines accumulators map-side per partition and
  merges the partials after the shuffle.
* :func:`window_apply` hands each (key, window) group to a function.

Functions called per group run over key-clustered, sorted partitions many
groups per Arrow batch, since a grouped-map UDF pays a fixed cost per group.
"""

from __future__ import annotations

from typing import Any, Callable, Iterable, Iterator, Protocol, Sequence, Tuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import StructType

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, bucket_plan, with_ranges

OUTPUT_ROWS = 10_000


def map_rows(df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str], name: str, dtype: str) -> DataFrame:
    """Add column ``name`` = ``fn(*input series)``, a vectorised pandas function."""
    udf = pandas_udf(fn, dtype)
    return df.withColumn(name, udf(*[F.col(c) for c in inputs]))


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], inputs: Sequence[str]) -> DataFrame:
    """Keep rows where the vectorised ``predicate`` is true."""
    udf = pandas_udf(predicate, "boolean")
    return df.where(udf(*[F.col(c) for c in inputs]))


def flat_map(
    df: DataFrame, fn: Callable[..., Iterable[tuple]], inputs: Sequence[str], schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Zero or more output rows per input row from ``fn(*inputs)``.

    ``fn`` is wrapped as a Python table function and joined laterally, so the
    kept input columns sit beside every row it yields.
    """

    class Rows:
        def eval(self, *args: Any) -> Iterator[tuple]:
            yield from fn(*args)

    table_fn = udtf(Rows, returnType=schema, useArrow=True)
    out = df.lateralJoin(table_fn(*[F.col(c).outer() for c in inputs]))
    names = [f.name for f in StructType.fromDDL(schema).fields]
    return out.select(*keep, *names)


def map_with_context(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: str,
    open_task: Callable[[TaskContext], Any] = lambda ctx: None,
    close_task: Callable[[Any], None] = lambda resource: None,
) -> DataFrame:
    """Map every batch with ``fn(batch, resource)``.

    ``open_task`` runs once per task before the first batch (it gets the
    TaskContext, so it can read the partition id) and ``close_task`` once
    after the last, even when the task fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_task(TaskContext.get())
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            close_task(resource)

    return df.mapInPandas(run, schema)


def _fold(rows: pd.DataFrame, values: Sequence[str], fn, start: tuple | None) -> tuple[list, tuple | None]:
    acc = start
    out = []
    for rec in rows[list(values)].itertuples(index=False, name=None):
        acc = rec if acc is None else tuple(fn(acc, rec))
        out.append(acc)
    return out, acc


def keyed_reduce(
    df: DataFrame,
    key: str,
    order: str,
    fn: Callable[[tuple, tuple], tuple],
    values: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    associative: bool = False,
) -> DataFrame:
    """Fold each key's rows in ``order`` with ``fn(acc, row)``, emitting the fold at every row.

    ``fn`` takes and returns tuples of ``values``; the first row of a key
    passes unchanged.  Missing numbers arrive as NaN, as in pandas.

    Each key's rows stream through one task, in order.  Say ``associative``
    when ``fn(fn(a, b), c)`` equals ``fn(a, fn(b, c))``: then rows are folded
    per (key, order range) in parallel, each range's total is folded into the
    carry of the next, and each range is folded again from its carry.
    """
    values = list(values)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = [key, order, *values]
    if not associative:

        def fold(k: Any, row: tuple, state: dict) -> list[tuple]:
            new = tuple(row[2:])
            state["acc"] = tuple(fn(state["acc"], new)) if "acc" in state else new
            return [(row[0], row[1], *state["acc"])]

        return keyed_process(df, key, order, fold, ", ".join(f"`{c}` {types[c]}" for c in cols), cols)
    plan = bucket_plan(df, order, rows_per_bucket)
    staged = df.select(*cols)
    value_ddl = ", ".join(f"`{v}` {types[v]}" for v in values)
    row_ddl = f"`{key}` {types[key]}, `{order}` {types[order]}, {value_ddl}"
    group_ddl = f"`{key}` {types[key]}, __bucket long, {value_ddl}"

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, ignore_index=True)
        _, acc = _fold(pdf, values, fn, None)
        return pd.DataFrame([(pdf[key].iloc[0], pdf["__bucket"].iloc[0], *acc)], columns=[key, "__bucket", *values])

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__bucket", ignore_index=True)
        out, acc = [], None
        for rec in pdf[[key, "__bucket", *values]].itertuples(index=False, name=None):
            if acc is not None:
                out.append((rec[0], rec[1], *acc))
            cur = tuple(rec[2:])
            acc = cur if acc is None else tuple(fn(acc, cur))
        return pd.DataFrame(out, columns=[key, "__bucket", *values])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["__carry", order], ignore_index=True)
        marker = pdf[pdf["__carry"] == 0]
        start = tuple(marker[values].iloc[0]) if len(marker) else None
        rows = pdf[pdf["__carry"] == 1]
        folded, _ = _fold(rows, values, fn, start)
        res = pd.DataFrame(folded, columns=values)
        res.insert(0, order, rows[order].to_numpy())
        res.insert(0, key, rows[key].to_numpy())
        return res

    if plan.buckets <= 1:
        return staged.groupBy(key).applyInPandas(
            lambda pdf: finish(pdf.assign(__carry=1)), row_ddl
        )
    staged = with_ranges(staged, plan, order, "__bucket")
    totals = staged.groupBy(key, "__bucket").applyInPandas(total, group_ddl)
    carries = (
        totals.groupBy(key).applyInPandas(carry, group_ddl)
        .withColumn("__carry", F.lit(0))
        .withColumn(order, F.lit(0).cast(types[order]))
    )
    merged = staged.withColumn("__carry", F.lit(1)).unionByName(carries, allowMissingColumns=True)
    return merged.groupBy(key, "__bucket").applyInPandas(finish, row_ddl)


def keyed_process(
    df: DataFrame,
    key: str,
    order: str,
    process: Callable[[Any, tuple, dict], Iterable[tuple]],
    schema: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``process(key, row, state)`` over each key's rows in ``order``.

    ``state`` is a dict kept per key (value or list state alike);
    ``process`` returns zero or more output tuples per row.  Rows reach the
    function sorted by (key, order) and streamed in Arrow batches, so a large
    key never has to fit in memory at once.
    """
    columns = list(columns or df.columns)
    names = [f.name for f in StructType.fromDDL(schema).fields]
    ordered = df.select(*columns).repartition(key).sortWithinPartitions(key, order)

    def run(k: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for batch in batches:
            out = []
            for rec in batch.itertuples(index=False, name="Row"):
                out.extend(process(k[0], rec, state))
            yield pd.DataFrame(out, columns=names)

    return ordered.groupBy(key).applyInPandas(run, schema)


class Aggregate(Protocol):
    """An incremental aggregate: accumulators are tuples of the state schema."""

    def create(self) -> tuple: ...

    def add(self, acc: tuple, row: tuple) -> tuple: ...

    def merge(self, a: tuple, b: tuple) -> tuple: ...

    def result(self, acc: tuple) -> tuple: ...


def _boundaries(batch: pd.DataFrame, keys: Sequence[str]) -> list[int]:
    """Row positions where a new group starts in a frame sorted by ``keys``."""
    change = pd.Series(False, index=batch.index)
    for k in keys:
        col = batch[k]
        prev = col.shift()
        both_missing = col.isna() & prev.isna()
        change |= (col != prev) & ~both_missing
    change.iloc[0] = True
    return list(change.to_numpy().nonzero()[0])


def _sorted_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Consecutive groups of rows sorted by ``keys``, across Arrow batches.

    Group boundaries are found with vectorised comparisons, the keys of a
    batch's groups are read column by column, and groups are positional
    slices.  The last group of a batch may continue in the next ones; its
    pieces are collected and joined once, when it ends.
    """
    keys = list(keys)
    current, pieces = None, []
    for batch in batches:
        if batch.empty:
            continue
        batch = batch.reset_index(drop=True)
        starts = _boundaries(batch, keys)
        ends = [*starts[1:], len(batch)]
        firsts = batch[keys].iloc[starts].itertuples(index=False, name=None)
        if pieces:
            seam = pd.concat([pieces[-1][keys].tail(1), batch[keys].head(1)], ignore_index=True)
            if len(_boundaries(seam, keys)) == 1:
                next(firsts)
                pieces.append(batch.iloc[:ends[0]])
                starts, ends = starts[1:], ends[1:]
        for key, s, e in zip(firsts, starts, ends):
            if pieces:
                yield current, _joined(pieces)
            current, pieces = key, [batch.iloc[s:e]]
    if pieces:
        yield current, _joined(pieces)


def _joined(pieces: list[pd.DataFrame]) -> pd.DataFrame:
    return pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)


def _clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys)


def _plain_keys(frame: pd.DataFrame, keys: Sequence[str]) -> tuple[pd.DataFrame, list[str]]:
    """Timestamp keys as int64 nanoseconds: far cheaper to build and hash per row."""
    stamps = [k for k in keys if pd.api.types.is_datetime64_any_dtype(frame[k])]
    if not stamps:
        return frame, stamps
    return frame.assign(**{k: frame[k].astype("int64") for k in stamps}), stamps


def _restore_keys(frame: pd.DataFrame, stamps: Sequence[str]) -> pd.DataFrame:
    for k in stamps:
        frame[k] = pd.to_datetime(frame[k].astype("int64"), unit="ns")
    return frame


def partial_states(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], agg: Aggregate, state_schema: str) -> DataFrame:
    """Fold the rows of each group of ``keys`` into accumulators, at most one per group and task.

    Every task first sorts its own rows by key (Spark's spillable sort, no
    shuffle) and folds each run of a key into one accumulator, emitted as
    soon as the run ends, so memory holds one group at a time.
    """
    keys, inputs = list(keys), list(inputs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    key_ddl = ", ".join(f"`{k}` {types[k]}" for k in keys)
    state_names = StructType.fromDDL(state_schema).names
    n = len(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for batch in batches:
            plain, stamps = _plain_keys(batch, keys)
            done = []
            for rec in plain[keys + inputs].itertuples(index=False, name=None):
                k, row = rec[:n], rec[n:]
                if acc is not None and k != current:
                    done.append((*current, *acc))
                    acc = None
                current = k
                acc = agg.add(agg.create() if acc is None else acc, row)
            yield _restore_keys(pd.DataFrame(done, columns=keys + state_names), stamps)
        if acc is not None:
            yield _restore_keys(pd.DataFrame([(*current, *acc)], columns=keys + state_names), stamps)

    needed = list(dict.fromkeys(keys + inputs))
    return df.select(*needed).sortWithinPartitions(*keys).mapInPandas(partial, f"{key_ddl}, {state_schema}")


def merge_states(
    partials: DataFrame, keys: Sequence[str], agg: Aggregate, state_schema: str, result_schema: str | None = None
) -> DataFrame:
    """Merge the accumulators of each group of ``keys``; with a ``result_schema``, return results instead.

    The accumulators are shuffled by key and merged many groups per Arrow batch.
    """
    keys = list(keys)
    types = {f.name: f.dataType.simpleString() for f in partials.schema.fields}
    key_ddl = ", ".join(f"`{k}` {types[k]}" for k in keys)
    state_names = StructType.fromDDL(state_schema).names
    out_schema = result_schema or state_schema
    names = keys + StructType.fromDDL(out_schema).names
    finish = agg.result if result_schema else (lambda acc: acc)
    n = len(keys)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, current, acc = [], None, None
        stamps: list[str] = []
        for batch in batches:
            plain, stamps = _plain_keys(batch, keys)
            for rec in plain[keys + state_names].itertuples(index=False, name=None):
                key, partial_acc = rec[:n], rec[n:]
                if acc is not None and key == current:
                    acc = agg.merge(acc, partial_acc)
                    continue
                if acc is not None:
                    out.append((*current, *finish(acc)))
                current, acc = key, agg.merge(agg.create(), partial_acc)
            if out:
                yield _restore_keys(pd.DataFrame(out, columns=names), stamps)
                out = []
        if acc is not None:
            out.append((*current, *finish(acc)))
        yield _restore_keys(pd.DataFrame(out, columns=names), stamps)

    return _clustered(partials.select(*keys, *state_names), keys).mapInPandas(final, f"{key_ddl}, {out_schema}")


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    agg: Aggregate,
    state_schema: str,
    result_schema: str,
) -> DataFrame:
    """Aggregate each group of ``keys`` with an incremental user aggregate.

    Rows are folded where they lie, and only those partial results are shuffled.
    """
    partials = partial_states(df, keys, inputs, agg, state_schema)
    return merge_states(partials, keys, agg, state_schema, result_schema)


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``fn(group key, rows)`` once per group of ``keys`` (key and window bounds).

    ``fn`` returns output rows as tuples.  Groups are clustered by key and
    handed over many per Arrow batch, so small windows stay cheap.
    """
    keys = list(keys)
    names = [f.name for f in StructType.fromDDL(schema).fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for key, rows in _sorted_groups(batches, keys):
            out.extend(fn(key, rows))
            if len(out) >= OUTPUT_ROWS:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    return _clustered(df, keys).mapInPandas(run, schema)


def window_bounds_ms(ts: Column | str, size: str) -> list[Column]:
    """Epoch-millisecond bounds of the tumbling window holding ``ts``."""
    w = F.window(ts, size)
    return [F.unix_millis(w.start).alias("window_start_ms"), F.unix_millis(w.end).alias("window_end_ms")]


def window_bounds(ts: Column | str, size: str) -> list[Column]:
    """``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    w = F.window(ts, size)
    return [w.start.alias("window_start"), w.end.alias("window_end")]
