"""Corpus jobs on whole tables, row by row against plain versions of their rules."""

import hashlib
import random
import string
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import jobs
from eventide.llm.mixing import DEFAULT_TARGETS, DIMENSIONS, leading_topic
from eventide.llm.secrets import find_secrets
from tests.llm import plain


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, tables):
    return {r["doc_id"]: r["text"] for r in jobs.documents(spark, tables).select("doc_id", "text").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_spans(spark, tables):
    texts = texts_of(spark, tables)
    rows = jobs.secret_spans(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        known = plain.spans(texts[r["doc_id"]], plain.CREDENTIALS)
        assert [r[f"n_{k}"] for k in plain.CREDENTIALS] == [sum(s[0] == k for s in known) for k in plain.CREDENTIALS]
        known.sort(key=lambda s: s[1])
        assert r["base_sha256"] == sha(plain.written(known))
        assert set(plain.written(known).split(",")) <= set(r["spans"].split(",")) | {""}


def test_personal_spans(spark, tables):
    texts = texts_of(spark, tables)
    rows = jobs.personal_spans(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        known = plain.spans(texts[r["doc_id"]], plain.PERSONAL)
        assert [r[f"n_{k}"] for k in plain.PERSONAL] == [sum(s[0] == k for s in known) for k in plain.PERSONAL]
        assert r["base_sha256"] == sha(plain.written(known))
        assert set(plain.written(known).split(",")) <= set(r["spans"].split(",")) | {""}


def test_url_verdicts(spark, tables):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()}
    rows = jobs.url_verdicts(spark, tables).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(urls)
    for r in rows:
        host, path, rule, verdict = plain.url_rule(urls[r["page_id"]], jobs.URL_RULES)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")


def test_document_shards(spark, tables):
    texts = texts_of(spark, tables)
    rows = jobs.document_shards(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots, sizes, homes = {}, Counter(), {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert r["size"] == len(data) + 16 and (r["text_crc32"] or 0) == zlib.crc32(data)
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] += r["size"]
        homes.setdefault(data, set()).add(r["shard"])
    assert set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # No shard is further from the mean than its largest text allows.
    mean, largest = sum(sizes.values()) / 40, max(r["size"] for r in rows)
    assert max(sizes.values()) <= mean + largest


def test_mixture_chances(spark, tables):
    columns = [F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit("")), leading_topic(F.coalesce("text", F.lit("")))]
    docs = {r[0]: (tuple(r[2:]), r[1]) for r in jobs.documents(spark, tables).select("doc_id", "text", *columns).collect()}
    cells = Counter()
    for cell, text in docs.values():
        cells[cell] += max(-(-len((text or "").encode()) // 4), 1)
    weights = plain.raked(cells, [DEFAULT_TARGETS[d] for d in DIMENSIONS], 5)
    rows = jobs.mixture_sample(spark, tables).collect()
    # Chances below one are in proportion to the weights, and those of one belong to the heaviest cells.
    ratios = [r["mix_probability"] / weights[docs[r["doc_id"]][0]] for r in rows if r["mix_probability"] < 1]
    assert ratios and max(ratios) < min(ratios) * 1.0001
    assert all(weights[docs[r["doc_id"]][0]] * ratios[0] > 0.999 for r in rows if r["mix_probability"] == 1)


def test_random_keys_among_names(spark, small):
    # Keys and names are made up for the test.
    rng = random.Random(11)
    keys = ["".join(rng.choices(string.ascii_uppercase + "234567", k=20)) for _ in range(50)]
    keys += ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=32)) for _ in range(50)]
    names = ["services/billing/internal/InvoiceController", "Release2021-Candidate-4-arm64-darwin", "weihnachtsbaumverkaufsstelle",
             "MAXIMUM_CONNECTION_ATTEMPTS", "renderNavigationSidebarItems"]
    planted = [f"look at {s} again" for s in keys + names * 10]
    rows = spark.createDataFrame(list(enumerate(planted, 10**6)), "doc_id long, text string")
    corpus = jobs.documents(spark, small).select("doc_id", "text").unionByName(rows)
    found = {r["doc_id"] - 10**6 for r in find_secrets(corpus).where("exists(secrets, s -> s.kind = 'random')").collect()}
    assert len(found & set(range(100))) >= 98 and not found & set(range(100, len(planted)))
