"""User functions with state per key, over streams.

Each micro-batch sends a key's rows, in order, through one task in Arrow
batches, so a hot key never has to fit in memory.  The key's state comes first
and leaves last: it is pickled into one row per key and kept with the
checkpoint, so it survives restarts, and a batch that is repeated after a failure
starts from the same state.  Batches must arrive in the order of the order column.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from typing import Any, Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.session import stage
from eventide.streaming.history import Memory, run_batches, write_batch

STATE = "__state"


def run_keyed_process(
    stream: DataFrame,
    key: str,
    order: str,
    process: Callable[[Any, tuple, dict], Iterable[tuple]],
    schema: str,
    out: str,
    checkpoint: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Run ``process(key, row, state)`` for every streamed row; its rows land under ``out``.

    ``row`` is a named tuple of ``columns``, with None for nulls.  ``state``
    is the key's own dict of anything that pickles.
    """
    columns = list(columns or stream.columns)
    key_type = stream.schema[key].dataType.simpleString()
    results = StructType.fromDDL(schema)
    names = results.names
    both = StructType.fromDDL(f"{schema}, __key {key_type}, {STATE} binary")
    arrow = to_arrow_schema(both)
    Row = namedtuple("Row", columns, rename=True)

    def run(k: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = k[0].as_py(), {}
        for batch in batches:
            found = []
            *values, saved = [batch.column(c).to_pylist() for c in [*columns, STATE]]
            for blob, *row in zip(saved, *values):
                if blob is None:
                    found.extend(process(name, Row(*row), state))
                else:
                    state = pickle.loads(blob)
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema=arrow)
        yield pa.RecordBatch.from_pylist([{"__key": name, STATE: pickle.dumps(state)}], schema=arrow)

    def step(batch: DataFrame, memory: Memory) -> None:
        states = memory.read("states", f"`{key}` {key_type}, {STATE} binary")
        rows = batch.select(*columns).unionByName(states, allowMissingColumns=True)
        ordered = rows.repartition(key).sortWithinPartitions(key, F.col(STATE).isNull(), order)
        done = stage(ordered.groupBy(key).applyInArrow(run, both), "processed")
        write_batch(done.where(F.col(STATE).isNull()).select(*names), out, memory)
        memory.write("states", done.where(F.col(STATE).isNotNull()).select(F.col("__key").alias(key), STATE))

    run_batches(stream, step, checkpoint)


def run_keyed_reduce(
    stream: DataFrame,
    key: str,
    order: str,
    fn: Callable[[tuple, tuple], tuple],
    values: Sequence[str],
    out: str,
    checkpoint: str,
) -> None:
    """Fold each key's rows one after another with ``fn(fold, row)``; every row gets the fold so far.

    ``fn`` takes and returns tuples of ``values``.  A key's first row is its
    first fold, unchanged.
    """
    columns = [order, key, *values]

    def fold(k: Any, row: tuple, state: dict) -> list[tuple]:
        new = tuple(row[2:])
        state["fold"] = tuple(fn(state["fold"], new)) if "fold" in state else new
        return [(row[0], k, *state["fold"])]

    schema = ", ".join(f"`{c}` {stream.schema[c].dataType.simpleString()}" for c in columns)
    run_keyed_process(stream, key, order, fold, schema, out, checkpoint, columns)
