"""The corpus operators applied to whole tables.

Each function takes the session and the folder of the tables, and returns
one row per document, page or vector with a compact digest of the operator's
output, which is easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import personal_data, secrets, spans
from eventide.llm.byte_pair import Tokenizer, encode_texts
from eventide.llm.decontamination import find_benchmark_text
from eventide.llm.filter_audit import audit_orders, count_survivors, measure_texts
from eventide.llm.mixing import sample_mixture
from eventide.llm.near_duplicates import near_duplicate_groups
from eventide.llm.quality import resample
from eventide.llm.sharding import shard_by_size
from eventide.llm.url_filter import judge_pages
from eventide.llm.vector_duplicates import near_duplicate_vectors

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Host with its subdomains, beginning of the path, and what happens to the page.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials per document: counts by kind and the positions of all spans."""
    found = secrets.find_secrets(documents(spark, sf_dir), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(spans.written(known), 256).alias("base_sha256"),
        spans.written(F.col("secrets")).alias("spans"),
    )


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: counts of the known forms and all positions."""
    found = personal_data.find_personal_data(documents(spark, sf_dir), keep=["doc_id"])
    by_kind = lambda c: spans.written(spans.in_order(F.col(c), personal_data.KINDS, kind_first=True))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("known"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(by_kind("known"), 256).alias("base_sha256"),
        by_kind("personal").alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of nearly equal texts, compared by four-word shingles."""
    return near_duplicate_groups(documents(spark, sf_dir), shingle_words=4)


def mixture_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target shares."""
    return sample_mixture(documents(spark, sf_dir), keep=["doc_id", "source", "lang"])


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = shard_by_size(documents(spark, sf_dir), 40, keep=["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def byte_pair_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode_texts(documents(spark, sf_dir), tokenizer, keep=["doc_id"])
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def good_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn as good text by importance resampling."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return resample(documents(spark, sf_dir), labels, keep=["doc_id"])


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, and the rule that says so."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(r, ("host", "path", "verdict"))]) for r in URL_RULES]))
    )
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules, keep=["page_id"])


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every vector among those of its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which ones."""
    found = find_benchmark_text(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order.

    A document fails A with under 200 words, B if more than half of its words
    are repeats, C with over 3 % capitals, D with any symbol and E as a copy.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    measured = measure_texts(documents(spark, sf_dir)).withColumn("part", F.coalesce("lang", F.lit("")))
    failures = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 3 * F.col("characters"),
        "D": F.col("symbols") > 0,
        "E": F.col("copy"),
    }
    marks = {"good": F.col("good"), "toxic": F.col("toxic")}
    survivors = count_survivors(measured.join(labels, "doc_id", "left"), "part", list(failures.values()), marks)
    return audit_orders(survivors, "".join(failures), list(marks))
