"""Exact counts and clashing names in the sampling operators, and texts far longer than a slice.

All texts are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm import hashing, quality
from eventide.llm.mixing import sample_mixture

DOCS = "doc_id long, text string, source string, lang string, mix_topic string, mix_tokens string, mix_probability string"


def test_kth_largest_for_any_layout(spark):
    rng = random.Random(8)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [1e9, -1e9, 0.5, 0.5, 0.5]
    for parts in (1, 7):
        rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
        for k in (1, 2, 900, len(values)):
            assert quality.kth_largest(rows, "x", k) == sorted(values, reverse=True)[k - 1]
    assert quality.kth_largest(spark.range(4).select(F.lit(2.0).alias("x")), "x", 3) == 2.0


def test_as_many_texts_as_score_well(spark):
    """The number drawn is that of the texts at or above the learnt cut, scored here one by one."""
    rng = random.Random(9)
    text = lambda good: " ".join(rng.choice(["calm", "reef", "tide"] if good else ["buy", "now", "win"]) for _ in range(rng.randrange(1, 9)))
    texts = [text(i % 2 == 0) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(100)], "doc_id long, quality long")

    ratios = quality.log_ratios(docs.withColumn("good", F.expr("doc_id < 100 and doc_id % 2 = 0")))
    scores = np.array([sum(ratios[grams].sum() for _, grams in quality._ngrams(pa.array([t]))) for t in texts])
    cut = quality.best_cut(scores[:100], np.arange(100) % 2 == 0)
    want = int((scores >= cut).sum())
    assert 0 < want < len(texts)
    drawn = {parts: {r["doc_id"] for r in quality.resample(docs.repartition(parts), labels).collect()} for parts in (1, 3, 8)}
    assert len(drawn[1]) == want and drawn[1] == drawn[3] == drawn[8]


def test_short_texts_hash_alike_beside_longer_ones():
    alone, beside = (hashing.shingles(*hashing.words(*next(hashing.chunks(pa.array(t)))[2:], hashing.spaced_classes(), True), 5)[0][0]
                     for t in (["two words"], ["two words", "a text of many more words than that"]))
    assert alone == beside


def test_mixture_replaces_clashing_columns(spark):
    docs = spark.createDataFrame([(i, f"harbour {i}", "a", "en", "own", "own", "own") for i in range(50)], DOCS)
    drawn = sample_mixture(docs)
    assert sorted(drawn.columns) == sorted(docs.columns)
    assert all(r["mix_topic"] != "own" and r["mix_tokens"] >= 1 for r in drawn.collect())


def test_words_cut_by_slices(monkeypatch):
    """Hashes are the same however short the slices are, also for words longer than a slice."""
    rng = random.Random(10)
    texts = [None, "", *["".join(rng.choice("aB. \né") for _ in range(rng.choice([1, 9, 90]))) for _ in range(40)]]

    def hashes():
        (_, _, data, offsets), = hashing.chunks(pa.array(texts, pa.string()))
        words = hashing.words(data, offsets, hashing.punctuated_classes(), True)
        return [*words, *hashing.shingles(*words, 3)]

    whole = hashes()
    for size in (1, 4, 33):
        monkeypatch.setattr(hashing, "SLICE_BYTES", size)
        monkeypatch.setattr(hashing, "SLICE_SHINGLES", size)
        assert all(np.array_equal(a, b) for a, b in zip(whole, hashes()))
