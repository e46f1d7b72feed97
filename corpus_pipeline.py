"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  :func:`run` writes every stage's result to the
checkpoint folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.byte_pair import Tokenizer, encode_texts
from eventide.llm.jobs import VOCABULARY
from eventide.llm.mixing import sample_mixture
from eventide.llm.near_duplicates import drop_near_duplicates
from eventide.llm.personal_data import mask_personal_data
from eventide.llm.quality import resample
from eventide.session import stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that importance resampling does not draw."""
    return resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep as many documents as the target shares of sources, languages and topics allow."""
    return sample_mixture(docs, token_share=None).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encode_texts(docs, tokenizer, keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_copies),
    ("personal_data", hide_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
