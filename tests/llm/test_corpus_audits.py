"""Benchmark overlap, spelling variants and filter interactions against plain versions.

All texts are made up for the tests or come from the given tables.
"""

import hashlib
import random

import numpy as np
import pytest

from eventide.llm import hashing, jobs, spelling
from eventide.llm.decontamination import find_benchmark_text
from eventide.llm.filter_audit import count_survivors, positional_counts
from tests.llm import plain

DOCS = "doc_id long, text string, n_words string, items string"
ITEMS = "item_id long, text string, length string"


def test_benchmark_text_of_all_lengths(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["naïve", "日本"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(1, text(30)), (2, text(10)), (3, text(9)), (4, "w1 W2"), (5, None), (6, "?!"), (None, text(12)), (7, text(40)), (7, text(11))]
    passage = items[0][1].split()
    texts = [None, "", "...", "w1", "w1-w2", items[1][1].upper().replace(" ", ", "), " ".join(passage[:9]), " ".join(passage[5:15])]
    texts += [text(rng.randrange(40)) + " x " + " ".join(passage[i : i + 14]) + " y " + items[i % 4][1] for i in range(20)]
    texts += [(text(7) + " ") * 30_000 + items[6][1]]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] + [(0, texts[9], "own", "own"), (None, texts[10], "own", "own")] * 2
    found = find_benchmark_text(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(*i, "own") for i in items], ITEMS)).collect()
    want = [(r[0], *plain.benchmark_hits(r[1], items)) for r in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=order) == sorted(want, key=order)


def test_benchmark_text_across_slices(spark, monkeypatch):
    from eventide.llm import decontamination as d
    import pyarrow as pa

    monkeypatch.setattr(hashing, "SLICE_SHINGLES", 7)
    monkeypatch.setattr(hashing, "SLICE_BYTES", 5)
    bits = type("Shared", (), {"value": np.full(1 << (d.FILTER_BITS - 6), 2**64 - 1, np.uint64)})
    texts = [" ".join(map(str, range(n))) for n in (0, 3, 9, 10, 11, 40)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(range(6)), pa.array(texts)], ["doc_id", "text_hash", "text"])
    (out,) = d._document_windows(bits, [2])(iter([batch]))
    for n, found in zip((0, 3, 9, 10, 11, 40), out.column("candidates").to_pylist()):
        assert sorted((c["length"], c["start"]) for c in found) == [(s, i) for s in (2, 10) for i in range(n - s + 1)]


def test_benchmark_overlap_of_tables(spark, odd):
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    want = {}
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        n_words, n_hit, found = plain.benchmark_hits(text, items)
        want[doc_id] = (n_words, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), n_hit > 0)
    assert {r[0]: tuple(r[1:]) for r in jobs.benchmark_overlap(spark, odd).collect()} == want
    assert any(v[4] for v in want.values())


def test_no_documents_and_no_items(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a b", "", "")], DOCS)
    assert find_benchmark_text(docs, items).collect() == []
    assert [tuple(r) for r in find_benchmark_text(some, items).collect()] == [(1, 2, 0, [])]
    assert spelling.group_variants(spelling.count_words(docs)).collect() == []


def made_up_words(seed, n):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("aeionrst") for _ in range(rng.choice([6, 7, 8, 11]))) for _ in range(n // 8)]
    counts = {}
    for stem in stems:
        counts[stem] = rng.choice([5, 5, 40, 900])
        for _ in range(7):
            at = rng.randrange(len(stem))
            changed = stem[:at] + rng.choice(["", "é", "x", stem[at] * 2, rng.choice("aeionrst")]) + stem[at + 1 :]
            counts.setdefault(changed, rng.choice([5, 6, 30, 300]))
    return counts


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 40])
def test_spelling_variants(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    counts = made_up_words(5, 2400) | {"a" * 300: 5, "a" * 301: 50, "b" * 299 + "c": 7, "z": 9, "zé": 45}
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "x") for w in counts] + [(None, 3, "x"), ("", 3, "x")]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n long, near string")).collect()
    assert len(found) == len(counts)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == plain.variants(counts)


def test_counted_words(spark, monkeypatch):
    texts = [None, "", "Straße STRASSE Ärger ärger×÷ don't e-mail", "ab" * 700_000, "x é" * 300_000, "naïveté 日本naïveté", "naïveté"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, 2, 1).collect()}
    assert found == {"straße": 1, "strasse": 1, "Ärger": 1, "ärger×÷": 1, "don": 1, "mail": 1, "ab" * 700_000: 1,
                     "éx": 299_999, "naïveté": 3}


def test_positional_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_counts(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]


def test_filter_interactions(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang", "text").collect()
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    mark = lambda doc_id, name: doc_id in labels and labels[doc_id][name] == 1
    want = plain.filter_orders([(*r, mark(r[0], "quality"), mark(r[0], "toxic")) for r in rows])
    found = jobs.filter_interactions(spark, odd)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == want


def test_too_many_filters(spark):
    with pytest.raises(ValueError):
        count_survivors(spark.range(1), "id", [spark.range(1)["id"] > 0] * 6, {})
