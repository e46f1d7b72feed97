"""Benchmark text inside training documents, found by winnowing.

Every window of ten words is represented by its fingerprint, the smallest hash
of its five-word runs.  Neighbouring windows mostly share that smallest run, so
a benchmark has few fingerprints, and a passage that a document shares with it
has the same ones on both sides.  Documents keep only windows whose
fingerprint is among the benchmark's.  These are joined by fingerprint, and each
hit is extended to its whole window, which has to be equal as well.  So every
shared span of ten words or more is found, and nothing shorter.

An item of fewer than ten words is one window, and stands for itself as a whole.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import hashing
from eventide.session import stage

WINDOW = 10
GRAM = 5
# The benchmark's fingerprints reach every task as a bitmap of 8 MB at most.
FILTER_BITS = 26
WORDS = hashing.alphanumeric_classes()

CANDIDATES = "array<struct<fingerprint:long,window:long,start:int,length:int>>"


def _windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The positions at which a run of ``length`` words of one text begins."""
    ends = np.repeat(starts[1:], np.diff(starts))
    return np.flatnonzero(np.arange(length, len(words) + length) <= ends)


def _fingerprints(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The smallest hash of the five-word runs of each full window."""
    if not len(at):
        return np.zeros(0, np.uint64)
    grams = hashing.runs(words, np.arange(len(words) - GRAM + 1), GRAM)
    least = grams[at]
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[at + i], out=least)
    return least


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the items, with their fingerprints."""
    for batch in batches:
        for first, last, data, offsets in hashing.chunks(batch.column("text")):
            words, starts = hashing.words(data, offsets, WORDS, True)
            at = _windows(words, starts, WINDOW)
            counts = np.diff(starts)
            short = np.flatnonzero((counts > 0) & (counts < WINDOW))
            whole = hashing.runs(words, starts[short], counts[short])
            rows = np.concatenate([np.searchsorted(starts, at, "right") - 1, short]) + first
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows)),
                 pa.array(np.concatenate([_fingerprints(words, at), whole]).view(np.int64)),
                 pa.array(np.concatenate([hashing.runs(words, at, WINDOW), whole]).view(np.int64)),
                 pa.array(np.concatenate([np.full(len(at), WINDOW), counts[short]]).astype(np.int32))],
                ["item_id", "fingerprint", "window", "length"],
            )


def _bitmap(fingerprints: DataFrame) -> np.ndarray:
    """One bit for each value that the low bits of a fingerprint can take."""
    bit = F.col("fingerprint").bitwiseAND((1 << FILTER_BITS) - 1)
    words = fingerprints.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(fingerprint & 63 as int))")).alias("bits")
    )
    found = words.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _document_windows(bits, short_lengths: list[int]):
    """Each document's words, and its windows whose fingerprint the benchmark may have."""

    def known(values: np.ndarray) -> np.ndarray:
        low = values & np.uint64((1 << FILTER_BITS) - 1)
        return (bits.value[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in hashing.chunks(batch.column("text")):
                words, starts = hashing.words(data, offsets, WORDS, True)
                found = []
                for low in range(0, len(words), hashing.SLICE_SHINGLES):
                    # A slice reaches into the next one by as much as its last window needs.
                    part = words[low : low + hashing.SLICE_SHINGLES + WINDOW - 1]
                    inner = np.clip(starts - low, 0, len(part))
                    for length in [WINDOW, *short_lengths]:
                        at = _windows(part, inner, length)
                        at = at[at < hashing.SLICE_SHINGLES]
                        marks = _fingerprints(part, at) if length == WINDOW else hashing.runs(part, at, length)
                        chosen = known(marks)
                        at, marks = at[chosen], marks[chosen]
                        window = hashing.runs(part, at, length) if length == WINDOW else marks
                        found.append((at + low, marks, window, np.full(len(at), length, np.int32)))
                at, marks, window, length = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
                order = np.argsort(at, kind="stable")
                row = np.searchsorted(starts, at[order], "right") - 1
                candidates = pa.StructArray.from_arrays(
                    [pa.array(marks[order].view(np.int64)), pa.array(window[order].view(np.int64)),
                     pa.array((at[order] - starts[row]).astype(np.int32)), pa.array(length[order].astype(np.int32))],
                    ["fingerprint", "window", "start", "length"],
                )
                ends = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), batch.column("text_hash").slice(first, last - first),
                     pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(ends), candidates)],
                    ["doc_id", "text_hash", "n_words", "candidates"],
                )

    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how much of its text stands in ``benchmark``, and in which items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  Words are runs of ASCII letters and digits and of characters
    beyond ASCII; A-Z counts as a-z.  Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a shared window) and ``items``, the ids of the items
    with such windows as strings in ascending order.

    A null or empty text has no words; an item without words is in no
    document.  Windows of an item without an id count, but ``items`` leaves it
    out.  Rows that repeat a doc_id are judged by their own texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = items.mapInArrow(_item_windows, "item_id string, fingerprint long, window long, length int")
    windows = stage(windows.distinct(), "benchmark")
    short_lengths = [r["length"] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    bits = spark.sparkContext.broadcast(_bitmap(windows))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    rows = stage(
        docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(
            _document_windows(bits, sorted(short_lengths)),
            f"doc_id {id_type}, text_hash long, n_words long, candidates {CANDIDATES}",
        ),
        "windows",
    )
    key = ["doc_id", "text_hash"]
    candidates = rows.where(F.size("candidates") > 0).select(*key, F.inline("candidates"))
    same = ["fingerprint", "window", "length"]
    hits = stage(candidates.join(windows.select(*same).distinct(), same, "left_semi").distinct(), "hits")
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    covered = hits.select(*key, F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)).alias("new"))
    found = hits.select(*key, *same).distinct().join(windows, same).select(*key, "item_id").distinct()
    both = covered.unionByName(found, allowMissingColumns=True)
    hit = both.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_list("item_id")).alias("items")
    )
    joined = rows.join(hit, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
