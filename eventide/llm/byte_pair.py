"""Byte-level BPE: texts to token ids and back.

Ids are stored packed, four little-endian bytes each, as training code maps
them into memory; ``numpy.frombuffer(ids, "<u4")`` reads them.

Long texts are encoded in pieces by several tasks.  A piece may only begin
where the tokenizer's split pattern begins a new word.  Each chunk of a long text is
therefore split into words together with the beginning of the next chunk.
Both chunks see this overlap; the first word boundary on which they agree is
safe, since the pattern never looks back, and the pieces are cut there.  If two
chunks never agree (say, within one endless word), the text is encoded whole.
"""

from __future__ import annotations

import base64
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import stage

# How texts are split into words before byte pairs are merged; it belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 50_000
OVERLAP = 2_000
SLICE = 256


def _encoder(vocabulary: dict) -> tiktoken.Encoding:
    """The encoder for broadcast ranks, kept beside them so that a Python worker builds it once."""
    if "encoder" not in vocabulary:
        lines = (line.split() for line in vocabulary["ranks"].splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in lines}
        vocabulary["encoder"] = tiktoken.Encoding("byte_pairs", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return vocabulary["encoder"]


def _slices(batches: Iterator[pa.Array]) -> Iterator[list]:
    """A few values at a time as Python objects, which take more memory than the Arrow batch that holds them."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE).to_pylist()


class Tokenizer:
    """Column functions for one vocabulary of ranked byte strings.

    ``path`` is a rank file that the driver can read; tasks get its content
    by broadcast, so executors need no copy.
    """

    def __init__(self, spark, path: str):
        with open(path, "rb") as f:
            vocabulary = spark.sparkContext.broadcast({"ranks": f.read()})

        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(vocabulary.value)
            for some in _slices(texts):
                yield pa.array([np.array(encoder.encode_ordinary(t), "<u4").tobytes() for t in some], pa.binary())

        def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(vocabulary.value)
            for some in _slices(ids):
                yield pa.array([encoder.decode_bytes(np.frombuffer(b, "<u4").tolist()) for b in some], pa.binary())

        self._encode = F.arrow_udf(encode, "binary")
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: Column) -> Column:
        """Packed ids of ``text``; null gives none."""
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ``ids`` stand for."""
        return self._decode(F.coalesce(ids, F.lit(b"")))


def _boundaries(chunk: int, overlap: int):
    split = regex.compile(PATTERN)

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.array([m.start() for m in split.finditer(t)], np.int64) for t in batch["text"]]
            begin = batch["chunk"].to_numpy() * chunk
            yield pd.DataFrame(
                {
                    "row": batch["row"],
                    "chunk": batch["chunk"],
                    "head": [(s[s < overlap] + b) for s, b in zip(found, begin)],
                    "tail": [(s[s >= chunk] + b) for s, b in zip(found, begin)],
                }
            )

    return starts


def cut_long_texts(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Pieces of long texts that can be encoded on their own.

    ``texts`` has a unique ``row`` and ``text``.  Returns ``row``, ``at`` (the
    piece's first character, from 0) and ``piece``.
    """
    last = F.greatest(F.ceil(F.length("text") / chunk) - 1, F.lit(0))
    chunks = texts.select("row", "text", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk"))
    window = F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap))
    ends = chunks.select("row", "chunk", window.alias("text")).repartition("row", "chunk")
    ends = ends.mapInPandas(_boundaries(chunk, overlap), "row long, chunk long, head array<long>, tail array<long>")
    before = F.lag("tail").over(Window.partitionBy("row").orderBy("chunk"))
    agreed = F.when(F.col("chunk") == 0, 0).otherwise(F.array_min(F.array_intersect("head", before)))
    cuts = (
        ends.withColumn("cut", agreed)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("cut")).alias("cuts"), F.count("*").alias("n"))
        .select("row", F.when(F.size("cuts") == F.col("n"), F.col("cuts")).otherwise(F.array(F.lit(0).cast("long"))).alias("cuts"))
    )
    spans = F.arrays_zip(F.col("cuts").alias("at"), F.slice("cuts", 2, F.size("cuts")).alias("next"))
    pieces = texts.join(cuts, "row").select("row", "text", F.explode(spans).alias("s"))
    length = F.coalesce("s.next", F.length("text").cast("long")) - F.col("s.at")
    return pieces.select("row", "s.at", F.substring("text", F.col("s.at") + 1, length).alias("piece"))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer, keep: list[str] | None = None, chunk: int = CHUNK) -> DataFrame:
    """Add ``ids``: the packed token ids of each row's whole ``text``.

    ``keep`` names the columns to return (default all); an existing column
    ``ids`` is replaced.  A null or empty text has no ids.  Texts of more
    than ``chunk`` characters are cut into pieces, which are spread over tasks.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "ids"]
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~is_long).select(F.struct(*keep).alias("doc"), tokenizer.encode(F.col("text")).alias("ids"))
    long = docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("doc"), "text")
    long = stage(long, "long-texts")
    pieces = cut_long_texts(long.select("row", "text"), chunk).repartition("row", "at")
    encoded = pieces.select("row", "at", tokenizer.encode(F.col("piece")).alias("ids"))
    joined = encoded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"))
    # Hexadecimal text, as only texts can be joined in one step.
    whole = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    long = long.select("row", "doc").join(joined.select("row", whole.alias("ids")), "row").select("doc", "ids")
    return short.unionByName(long).select("doc.*", "ids")
