"""What each of several text filters removes, in every order they can be applied in.

Every document becomes one word of 32 bits, one for each subset of the filters: the
bit is set if the document survives that subset.  Summed up by bit position,
these words say how many documents survive each subset, and any order of
filters is a walk through subsets.  So all orders are answered by one pass over the
documents.

The bits are summed with carry-save adders: three words of equal weight become a
word of sums and a word of carries, which weighs twice as much.  Only the few
words that are left at the end are taken apart into bits.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import hashing
from eventide.session import stage

MOST_FILTERS = 5
BLANKS = hashing.spaced_classes()
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
CHARACTERS = (np.arange(256) & 0xC0) != 0x80


def positional_counts(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bit positions, how many ``words`` have it set."""
    total = np.zeros(32, np.int64)
    weight, same = 1, words.astype(np.uint32)
    while len(same):
        carries = []
        while len(same) > 2:
            whole = len(same) // 3
            a, b, c = same[: 3 * whole].reshape(3, whole)
            half = a ^ b
            carries.append((a & b) | (half & c))
            same = np.concatenate([half ^ c, same[3 * whole :]])
        total += weight * ((same[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        weight, same = 2 * weight, np.concatenate([*carries, np.zeros(0, np.uint32)])
    return total


def surviving_subsets(filters: int) -> np.ndarray:
    """For each combination of failed filters, the word of subsets that let such a document pass."""
    subsets = np.arange(1 << filters)
    passes = (subsets[:, None] & subsets[None, :]) == 0
    return (passes.astype(np.uint64) << subsets.astype(np.uint64)).sum(1).astype(np.uint32)


def count_survivors(documents: DataFrame, part: str, failures: list[Column], labels: dict[str, Column]) -> DataFrame:
    """Rows (``part``, ``label``, ``subset``, ``survivors``).

    ``failures`` are true where a document fails a filter, ``labels`` where it
    belongs to a group that is counted apart; null counts as false.  The label
    "" counts all documents.  Subsets are numbered by their bits, the first
    filter being the lowest.
    """
    if len(failures) > MOST_FILTERS:
        raise ValueError(f"a word of 32 bits holds the subsets of {MOST_FILTERS} filters")
    words, names = surviving_subsets(len(failures)), ["", *labels]
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    bits = lambda columns: sum((flag(c) * (1 << i) for i, c in enumerate(columns)), F.lit(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            of, failed, marks = parts.indices.to_numpy(), batch.column("failed").to_numpy(), batch.column("marks").to_numpy()
            order = np.argsort(of, kind="stable")
            edges = np.searchsorted(of[order], np.arange(len(parts.dictionary) + 1))
            for i, name in enumerate(parts.dictionary):
                rows = order[edges[i] : edges[i + 1]]
                for label, text in enumerate(names):
                    chosen = rows if label == 0 else rows[marks[rows] >> (label - 1) & 1 == 1]
                    found = positional_counts(words[failed[chosen]])[: len(words)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(words)), pa.array([text] * len(words)),
                         pa.array(np.arange(len(words), dtype=np.int32)), pa.array(found)],
                        ["part", "label", "subset", "survivors"],
                    )

    rows = documents.select(F.col(part).alias("part"), bits(failures).alias("failed"), bits(labels.values()).alias("marks"))
    counted = rows.mapInArrow(count, "part string, label string, subset int, survivors long")
    return counted.groupBy("part", "label", "subset").agg(F.sum("survivors").alias("survivors"))


def audit_orders(survivors: DataFrame, filters: str, labels: list[str]) -> DataFrame:
    """For every part, order of filters and step, what happens to the documents.

    ``filters`` names each filter by one letter.  Columns: ``part``, ``filter_order``,
    ``step`` (from 1), and document counts: ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing its filter only), ``<label>_lost`` for each label, and ``shapley``, what
    its filter removes summed over all orders.
    """
    every = (1 << len(filters)) - 1
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{label}_lost" for label in labels], "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns)

    def walk(part: pa.Table) -> pa.Table:
        left = {label: np.zeros(every + 1, np.int64) for label in ["", *labels]}
        for row in part.to_pylist():
            left[row["label"]][row["subset"]] = row["survivors"]
        rest = left[""]
        shapley = []
        for i in range(len(filters)):
            before = [s for s in range(every + 1) if not s >> i & 1]
            orders = [factorial(s.bit_count()) * factorial(len(filters) - 1 - s.bit_count()) for s in before]
            shapley.append(sum(n * int(rest[s] - rest[s | 1 << i]) for n, s in zip(orders, before)))
        rows = []
        for order in permutations(range(len(filters))):
            done = 0
            for step, i in enumerate(order, 1):
                after = done | 1 << i
                removed = rest[done] - rest[after]
                lost = [left[label][done] - left[label][after] for label in labels]
                rows.append((part.column("part")[0].as_py(), "".join(filters[k] for k in order), step, rest[after], removed,
                             rest[0] - rest[1 << i] - removed, rest[every ^ 1 << i] - rest[every], *lost, shapley[i]))
                done = after
        names = ["part", "filter_order", "step", *columns]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(columns)]
        return pa.table([pa.array(values, t) for values, t in zip(zip(*rows), types)], names=names)

    return survivors.groupBy("part").applyInArrow(walk, schema)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text column replaced by its counts of words, distinct words, capitals, characters and symbols."""
    for batch in batches:
        for first, last, data, offsets in hashing.chunks(batch.column("text")):
            words, starts = hashing.words(data, offsets, BLANKS, False)
            distinct = [len(np.unique(words[a:b])) for a, b in zip(starts[:-1], starts[1:])]

            def count(classes: np.ndarray) -> np.ndarray:
                total = np.zeros(len(offsets), np.int64)
                for low in range(0, len(data), hashing.SLICE_BYTES):
                    at = np.flatnonzero(classes[data[low : low + hashing.SLICE_BYTES]]) + low
                    total += np.searchsorted(at, offsets)
                return np.diff(total)

            others = [batch.column(c).slice(first, last - first) for c in batch.schema.names if c != "text"]
            counts = [np.diff(starts), np.array(distinct, np.int64), count(CAPITALS), count(CHARACTERS), count(SYMBOLS)]
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*others, *map(pa.array, counts)], [*names, "words", "distinct", "capitals", "characters", "symbols"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: what the usual text filters look at.

    Returns ``doc_id``, ``lang``, ``words`` and ``distinct`` words (between
    blanks), ``capitals`` (A-Z), ``characters``, ``symbols`` (``#$%&*|``) and ``copy``:
    whether a row with a smaller doc_id has the same text.  A null text counts as
    empty; a row without a doc_id counts as the last one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    last = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text.alias("text"),
        last.alias("place"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
    )
    counts = "words long, distinct long, capitals long, characters long, symbols long"
    measured = stage(rows.mapInArrow(_measure, f"doc_id long, lang string, place long, text_a long, text_b long, {counts}"), "measured")
    # The first row of each text is joined by its own id, so the copies of a text spread over tasks.
    same = ["text_a", "text_b", "place"]
    firsts = measured.groupBy("text_a", "text_b").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    return measured.join(firsts, same, "left").withColumn("copy", F.col("first").isNull()).drop(*same, "first")
