"""Fingerprints of texts against a plain version, and matching against all pairs."""

import os
import random
import re
from zlib import crc32

from pyspark.sql import functions as F

from eventide.llm.spot_signatures import ANCHORS, CHARACTERS_PER_SIGNATURE, FEWEST_SIGNATURES, fingerprint, similar_texts

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plain_set(text):
    lower = (text or "").lower()
    words = re.findall(r"[^\W\d_]+", lower)
    spots, following = set(), []
    for word in reversed(words):
        if word in ANCHORS and len(following) == 2:
            spots.add(crc32(" ".join(following).encode()))
        elif word not in ANCHORS and len(word) > 3:
            following = [word, *following[:1]]
    singles = {crc32(w.encode()) for w in re.split(r"[\s!-#%-*,-/:;?@\[-\]_{}]+", lower) if w}
    wanted = max(FEWEST_SIGNATURES, len(lower) // CHARACTERS_PER_SIGNATURE)
    return spots | set(sorted(singles)[: max(0, wanted - len(spots))])


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_spots_at_any_distance(spark):
    gap = "The " + "x1 -- of, a 22 " * 3000 + "harbour" + " \n" * 500 + "it is " * 2000 + "donau" + "dampf" * 30 + " end"
    rng = random.Random(1)
    letters = ["the", "of", "with", "that", "eine", "harbour", "captain", "vessel", "ox", "über", "naïveté", "7", "--"]
    mixed = [" ".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(200)]
    texts = [None, "", " ., \n", "the", "of the harbour", gap, "a " * 60_000, *mixed]
    got = rows(spark, texts).select("doc_id", fingerprint(F.col("text"))).collect()
    for doc_id, found in got:
        assert {int(x) for x in found.split()} == plain_set(texts[doc_id])
        assert found == " ".join(map(str, sorted(map(int, found.split()))))


def all_pairs(prints, at_least):
    classes = {}
    for doc_id, found in sorted(prints):
        classes.setdefault(found, doc_id)
    sets = [(i, frozenset(f.split())) for f, i in classes.items() if f]
    pairs = {}
    for i, a in sets:
        for j, b in sets:
            if i < j and min(len(a), len(b)) >= at_least * max(len(a), len(b)):
                share = len(a & b) / len(a | b)
                if share >= at_least:
                    pairs[i, j] = share
    return pairs, {i: classes[f] for i, f in prints}


def check_matches(docs, at_least):
    prints = [tuple(r) for r in docs.select("doc_id", fingerprint(F.col("text"))).collect()]
    pairs, members = similar_texts(docs, at_least)
    want, classes = all_pairs(prints, at_least)
    got = [tuple(r) for r in pairs.collect()]
    assert {(a, b): x for a, b, x in got} == want and len(got) == len(want)
    assert {r["doc_id"]: r["class_id"] for r in members.collect()} == classes
    return want


def test_matches_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", "", "one", "the same", "the same"]
    for i in range(25):
        words = [rng.choice(["the", "of", f"word{''.join(rng.choices('abcdefgh', k=3))}"]) for _ in range(rng.randrange(5, 200))]
        for _ in range(6):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1, 5)):
                words[rng.randrange(len(words))] = rng.choice(["the", f"changed{'abcdefgh'[rng.randrange(8)]}"])
            words = words[: len(words) - rng.randrange(4)]
    for at_least in (0.5, 0.8, 1.0):
        found = check_matches(rows(spark, texts), at_least)
        assert (len(found) > 50) == (at_least < 1)
    assert [t.count() for t in similar_texts(rows(spark, texts).limit(0))] == [0, 0]


def test_matches_in_documents(spark):
    check_matches(spark.read.parquet(f"{TABLES}/documents.parquet"), 0.8)
