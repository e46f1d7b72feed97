"""Spelling variants: words that differ by one letter, and the spelling that most texts use.

A word is a point whose coordinates count its letters.  One letter inserted or
deleted moves the point by one, one letter replaced by two at most.  So all
words within one edit lie within a small distance, and a k-d tree over the points
finds them without comparing all words: a range search skips every box that lies
too far away.  Letter order decides among the words that remain.

Words of one length share a tree.  Its upper part, fitted on a sample, deals the
words of the whole vocabulary to cells of a few thousand words, and a word is also
sent to each other cell that it can reach.  Within a cell, the tree goes on down to
a few hundred words, which are compared at once.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import stage

# Latin letters up to U+00FF in UTF-8.
LETTER = rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])"
RUN = re.compile(LETTER + rb"+")
# A long text is cut after a megabyte, but never inside a word.
PIECE = re.compile(rb"(?s).{1,1000000}[\x80-\xbf]*" + LETTER + rb"*")

DIMENSIONS = 32
WAITING_WORDS = 200_000
SAMPLE_WORDS = 200_000
CELL_WORDS = 4_000
MOST_CELLS = 4_096
LEAF_WORDS = 256
COMPARED = 1 << 20

WORD = pa.schema([("word", pa.string()), ("n", pa.int64())])
PLACED = pa.schema([("length", pa.int32()), ("cell", pa.int32()), ("resident", pa.bool_()), *WORD])
NEAR = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur, summed up over many texts."""
    total: Counter = Counter()

    def flush() -> pa.RecordBatch:
        words = pa.array(list(total), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], schema=WORD)

    for batch in batches:
        for text in batch.column("text"):
            for piece in PIECE.finditer(text.as_py() or b""):
                total.update(RUN.findall(piece.group().lower()))
            if len(total) > WAITING_WORDS:
                yield flush()
                total.clear()
    yield flush()


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """The words of all texts with their number of occurrences ``n``.

    A word is a longest run of Latin letters up to U+00FF, with A-Z as a-z.
    Only words of at least ``min_letters`` letters and ``min_count``
    occurrences are returned.  A null or empty text has no words.
    """
    texts = docs.select(F.col("text").cast("string").cast("binary").alias("text"))
    counted = texts.mapInArrow(_count, _ddl(WORD)).where(F.length("word") >= min_letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how many of its letters fall on each dimension.

    Rare letters share a dimension with a common one, which can only bring
    words closer.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * DIMENSIONS + letters % DIMENSIONS, minlength=len(words) * DIMENSIONS)
    return np.minimum(counts, 255).astype(np.int16).reshape(-1, DIMENSIONS)


@dataclass
class Box:
    """Part of the space of one word length; ``cell`` numbers the undivided ones."""

    cell: int = 0
    dimension: int = 0
    cut: int = 0
    low: "Box | None" = None
    high: "Box | None" = None


def fit_boxes(points: np.ndarray, cells: int, first: int = 0) -> tuple[Box, int]:
    """Halve the points at the median of their most varied dimension, until there are ``cells`` boxes."""
    dimension = int(points.var(0).argmax()) if len(points) else 0
    values = np.sort(points[:, dimension])
    if cells <= 1 or not len(values) or values[0] == values[-1]:
        return Box(first), first + 1
    cut = max(int(values[len(values) // 2]), int(values[0]) + 1)
    below = points[:, dimension] < cut
    low, after = fit_boxes(points[below], cells // 2, first)
    high, after = fit_boxes(points[~below], cells - cells // 2, after)
    return Box(0, dimension, cut, low, high), after


def reachable(box: Box, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the points that lie in it or at most ``reach`` away."""
    bounds = (np.full(DIMENSIONS, -1), np.full(DIMENSIONS, 255))
    waiting = [(box, np.arange(len(points)), *bounds)]
    while waiting:
        box, at, low, high = waiting.pop()
        here = points[at]
        away = np.maximum(low - here, 0).sum(1) + np.maximum(here - high, 0).sum(1)
        at = at[away <= reach]
        if not len(at):
            continue
        if box.low is None:
            yield box.cell, at
            continue
        below, above = high.copy(), low.copy()
        below[box.dimension], above[box.dimension] = box.cut - 1, box.cut
        waiting += [(box.low, at, low, below), (box.high, at, above, high)]


def range_search(points: np.ndarray, asking: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``asking``, row of ``points``) at most ``reach`` apart, some at a time.

    The words on either side must be of one length.  Then steps of one letter are
    the only ones within reach, and the distance can be taken from squares, which
    one matrix product gives for a whole leaf.
    """
    square = lambda rows: (rows * rows).sum(1, keepdims=True)
    one = lambda rows: np.ones((len(rows), 1), np.float32)
    points, asking = points.astype(np.float32), asking.astype(np.float32)
    right, left = np.hstack([points, square(points), one(points)]), np.hstack([2 * asking, -one(asking), reach - square(asking)])
    waiting = [(np.arange(len(points)), np.arange(len(asking)))]
    while waiting:
        at, who = waiting.pop()
        here, there = points[at], asking[who]
        away = np.abs(there - np.clip(there, here.min(0), here.max(0))).sum(1)
        who = who[away <= reach]
        if not len(who):
            continue
        if len(at) > LEAF_WORDS and (here != here[0]).any():
            order = at[np.argsort(here[:, here.var(0).argmax()], kind="stable")]
            middle = len(order) // 2
            waiting += [(order[:middle], who), (order[middle:], who)]
            continue
        some = max(1, COMPARED // len(at))
        for i in range(0, len(who), some):
            part = who[i : i + some]
            a, b = np.divmod(np.flatnonzero(left[part] @ right[at].T >= 0), len(at))
            yield part[a], at[b]


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    """A matrix with one letter per column."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced or, if the lengths differ, deleted letter."""
    if longer.shape[1] == shorter.shape[1]:
        return (longer != shorter).sum(1) == 1
    same_start = np.logical_and.accumulate(longer[:, :-1] == shorter, axis=1).sum(1)
    same_end = np.logical_and.accumulate((longer[:, 1:] == shorter)[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= shorter.shape[1]


def _place(trees: dict[int, Box]):
    """Deal words to the cell they lie in, and to those they reach with one edit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths = batch.column("word").to_pylist(), pc.utf8_length(batch.column("word")).to_numpy()
            points = letter_counts(words)
            # Of two lengths, the longer word asks among the shorter ones.
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                for among, reach, resident in ((length, 0, True), (length, 2, False), (length - 1, 1, False)):
                    for cell, at in reachable(trees.get(int(among), Box()), points[own], reach):
                        rows = batch.take(pa.array(own[at]))
                        fixed = [pa.array(np.full(len(at), among, np.int32)), pa.array(np.full(len(at), cell, np.int32)),
                                 pa.array(np.full(len(at), resident))]
                        yield pa.RecordBatch.from_arrays([*fixed, rows.column("word"), rows.column("n")], schema=PLACED)

    return run


def _search(cell: pa.Table) -> pa.Table:
    """All pairs of one cell's words and those that ask there, in both directions."""
    words = np.array(cell.column("word").to_pylist(), object)
    counts, lengths = cell.column("n").to_numpy(), pc.utf8_length(cell.column("word")).to_numpy()
    resident, length = cell.column("resident").to_numpy(), int(cell.column("length")[0].as_py())
    here = np.flatnonzero(resident)
    found = [np.zeros((2, 0), np.int64)]
    for among, reach in ((length, 2), (length + 1, 1)):
        asking = np.flatnonzero(~resident & (lengths == among))
        if not len(here) or not len(asking):
            continue
        for a, b in range_search(letter_counts(words[here].tolist()), letter_counts(words[asking].tolist()), reach):
            if len(a):
                a, b = asking[a], here[b]
                near = one_edit(_letters(words[a], among), _letters(words[b], length))
                found.append(np.stack([a[near], b[near]]))
                if among > length:
                    found.append(np.stack([b[near], a[near]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table([pa.array(words[a], pa.string()), pa.array(counts[a]), pa.array(words[b], pa.string()), pa.array(counts[b])], schema=NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """Rows (``word``, ``n``, ``near``, ``near_n``) for all words one edit apart, in both directions.

    ``words`` has distinct, non-null values of ``word`` and their ``n``.  The cells come from a sample of at
    most ``SAMPLE_WORDS`` words; every word is placed and searched.
    """
    sizes = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL_WORDS).collect()
    trees = {}
    if sizes:
        total = sum(r["count"] for r in sizes)
        common = words.where(F.length("word").isin([r["length"] for r in sizes]))
        sample = common.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).toArrow().column("word").to_pylist()
        for row in sizes:
            own = [w for w in sample if len(w) == row["length"]]
            cells = min(row["count"] // CELL_WORDS + 1, max(1, MOST_CELLS * row["count"] // total))
            trees[row["length"]] = fit_boxes(letter_counts(own), cells)[0]
    placed = words.select("word", "n").mapInArrow(_place(trees), _ddl(PLACED))
    return placed.groupBy("length", "cell").applyInArrow(_search, _ddl(NEAR))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """For every word, the more usual spelling that it is probably a variant of.

    ``words`` has ``word`` and ``n``, as from :func:`count_words`.  A word's
    ``form`` is its most frequent neighbour (of equals, the first in code-point
    order), if that occurs at least ``times`` as often; else null.  ``root``
    follows forms to the last one.  Also returned: ``n_near``, the number of
    neighbours, and ``form_n``, the form's ``n``.

    Repeated words are summed up first; null and empty ones are left out.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than the word itself")
    words = stage(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(best, "word", "left")
    usual = -F.col("best.n") >= times * F.col("n")
    named = stage(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # Each pass doubles the steps taken; counts grow with every step, so there are few.
    steps = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if steps.where("next is not null").isEmpty():
            break
        steps = steps.drop("next")
    rooted = named.join(steps.drop("next"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
