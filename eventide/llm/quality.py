"""Selecting good texts by importance resampling.

Two generative models over hashed word n-grams are counted: one of the whole
corpus and one of the texts known to be good.  A text's log-likelihood ratio
between them says how much more typical it is of good text than of the corpus.
Adding Gumbel noise to the ratios and taking the top k texts draws k texts
without replacement in proportion to their importance.

How many texts to take is learnt, too: the ratio that best separates good
from bad among the labelled texts decides, over the whole corpus, how many there
are to draw.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import hashing
from eventide.session import stage

BUCKETS = 1 << 14
LABELLED_ROWS = 40_000
SMOOTHING = 1.0
SLICE_WORDS = 1 << 17
STEPS = 1000
WORDS = hashing.punctuated_classes()


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some words and word pairs at a time: the row of each, and its bucket.

    A word that repeats the word before it counts as the pair "again",
    whatever the word is.
    """
    for first, last, data, offsets in hashing.chunks(texts):
        words, starts = hashing.words(data, offsets, WORDS, False)
        rows = np.repeat(np.arange(first, last, dtype=np.int32), np.diff(starts))
        opens = np.zeros(len(words) + 1, bool)
        opens[starts] = True
        for low in range(0, len(words), SLICE_WORDS):
            here = slice(low, low + SLICE_WORDS)
            part = words[here]
            before = np.empty_like(part)
            before[0], before[1:] = words[low - 1], part[:-1]
            before[opens[:-1][here]] = 0
            pairs = hashing.mix(before * np.uint64(3) + part)
            pairs[before == part] = 1
            both = np.stack([part, pairs], axis=1).ravel() % np.uint64(BUCKETS)
            yield np.repeat(rows[here], 2), both.astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket and task: n-grams in all texts and in good ones."""
    every, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for batch in batches:
        is_good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        for rows, grams in _ngrams(batch.column("text")):
            every += np.bincount(grams, minlength=BUCKETS)
            good += np.bincount(grams[is_good[rows]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(every), pa.array(good)], ["bucket", "every", "good"])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """For each bucket, how much likelier it is in good texts than in the corpus, as a logarithm.

    ``docs`` has ``text`` and the flag ``good``.  All texts are counted; the
    driver gets one sum per bucket.
    """
    counts = docs.select("text", "good").mapInArrow(_count, "bucket long, every double, good double")
    rows = counts.groupBy("bucket").agg(F.sum("every"), F.sum("good")).collect()
    every, good = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    for bucket, n, n_good in rows:
        every[bucket] += n
        good[bucket] += n_good
    return np.log(good / good.sum()) - np.log(every / every.sum())


def importance(spark, ratios: np.ndarray):
    """A column function: the log-likelihood ratio of a text, 0 for one without words."""
    shared = spark.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            total = np.zeros(len(texts))
            for rows, grams in _ngrams(texts):
                first = int(rows[0])
                sums = np.bincount(rows - first, weights=shared.value[grams])
                total[first : first + len(sums)] += sums
            yield pa.array(total)

    return F.arrow_udf(score, "double")


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column of finite numbers.

    Each pass counts the values in a thousand equal steps of the stretch that
    holds the k-th, and goes on within that one step.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = F.least(F.floor((value - low) / (high - low) * STEPS), F.lit(STEPS - 1))
        inside = rows.where((value >= low) & (value <= high))
        counts = inside.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for found in sorted(counts.collect(), key=lambda r: -r["step"]):
            if k <= found["n"]:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
    return low


def best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The score from which on texts count as good, with the best balanced accuracy."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    s, g = scores[order], good[order]
    bad_below = np.concatenate([[0], np.cumsum(~g)]) / (~g).sum()
    good_above = 1 - np.concatenate([[0], np.cumsum(g)]) / g.sum()
    allowed = np.concatenate([[True], s[1:] > s[:-1], [True]])
    at = int(np.argmax(np.where(allowed, bad_below + good_above, -1)))
    if at == 0:
        return -np.inf
    return float((s[at - 1] + s[at]) / 2) if at < len(s) else np.inf


def resample(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` drawn as good text, with their ``importance``.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 for good).  Of the labels, at most ``LABELLED_ROWS`` teach,
    chosen by a hash of the id; the corpus model counts every text.  ``keep``
    names the columns to return (default all); an existing column
    ``importance`` is replaced.

    A null or empty text has the importance 0.  Exactly as many rows are drawn as
    score like good text; repeated rows are drawn or left together.  Without labels of both kinds nothing is known to be bad,
    and all rows are returned.
    """
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c != "importance"]
    taught = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    taught = stage(taught, "labels")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*keep).alias("doc"), F.col("doc_id").alias("id"), text.alias("text"))
    labelled = rows.join(F.broadcast(taught), F.col("id") == F.col("doc_id"), "left").drop("doc_id")
    ratios = log_ratios(labelled.select("text", F.coalesce("good", F.lit(False)).alias("good")))
    score = importance(spark, ratios)
    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.lit(seed), "id", "text"), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    scored = stage(labelled.select("doc", "good", score("text").alias("importance"), noise.alias("noise")), "scored")
    known = scored.where("good is not null").select("importance", "good").toPandas()
    cut = best_cut(known["importance"].to_numpy(float), known["good"].to_numpy(bool))
    if np.isfinite(cut):
        scored = scored.withColumn("drawn", F.col("importance") + F.col("noise"))
        wanted = scored.where(F.col("importance") >= cut).count()
        scored = scored.where(F.col("drawn") >= kth_largest(scored, "drawn", wanted))
    return scored.select("doc.*", "importance")
