"""Sampling a corpus so that its token mix meets target shares.

Sources, languages and topics each have a target share of all tokens.
Iterative proportional fitting rakes a table with one row per combination of
the three: it scales the weights of each source to its target, then of each
language, then of each topic, and repeats until all three fit.  A document
is then kept with a probability in proportion to its combination's weight.

Only the table of combinations is raked; documents are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import stage

BYTES_PER_TOKEN = 4
TOPICS = 16
DIMENSIONS = ("source", "lang", "topic")

# A number tempers the observed shares (0: all equal, 1: unchanged); a dict
# gives the share of each value.
DEFAULT_TARGETS: dict[str, float | dict[str, float]] = {"source": 0.5, "lang": 0.7, "topic": 0.8}


def leading_topic(text: Column, topics: int = TOPICS) -> Column:
    """A topic from the long word that a text repeats most.

    Texts with the same leading word share a topic; ties go to the word that
    sorts last.  Texts without a word of seven letters have the topic
    ``none``.
    """
    words = F.sort_array(F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\p{L})\p{L}{7,}+"), F.lit(0)))
    start = F.struct(F.lit("").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("most"), F.lit("").alias("top"))

    def step(done: Column, word: Column) -> Column:
        run = F.when(word == done["last"], done["run"] + 1).otherwise(1)
        leads = run >= done["most"]
        return F.struct(
            word.alias("last"),
            run.alias("run"),
            F.when(leads, run).otherwise(done["most"]).alias("most"),
            F.when(leads, word).otherwise(done["top"]).alias("top"),
        )

    top = F.aggregate(words, start, step, lambda done: done["top"])
    return F.when(top == "", "none").otherwise(F.concat(F.lit("t"), F.pmod(F.xxhash64(top), F.lit(topics))))


def _wanted(dimension: str, target: float | dict[str, float]) -> Column:
    """What the tokens of each value should be, up to a factor common to all values."""
    if isinstance(target, dict):
        named = F.create_map(*[F.lit(x) for k, v in target.items() for x in (k, float(v))])
        return F.coalesce(named[F.col(dimension)], F.lit(0.0))
    return F.pow(F.sum("tokens"), F.lit(float(target)))


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]], sweeps: int = 5) -> DataFrame:
    """Add ``weight`` to ``cells`` so that weighted tokens meet the target shares of every dimension.

    ``cells`` has the target dimensions as string columns, and ``tokens``.
    Weights are exact up to a common factor.
    """
    weighted = cells.withColumn("weight", F.lit(1.0))
    for _ in range(sweeps):
        for dimension, target in targets.items():
            now = F.sum(F.col("tokens") * F.col("weight"))
            factor = weighted.groupBy(dimension).agg(
                F.when(now > 0, _wanted(dimension, target) / now).otherwise(0.0).alias("factor")
            )
            weighted = weighted.join(factor, dimension).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        weighted = stage(weighted, "weights")
    return weighted


def _scale(cells: DataFrame, token_share: float) -> float:
    """The factor on all weights with which ``min(1, factor * weight)`` keeps that share of all tokens."""
    tokens = F.col("tokens")
    total, weighted = cells.agg(F.sum(tokens), F.sum(tokens * F.col("weight"))).first()
    if not weighted:
        return 0.0
    factor = token_share * total / weighted
    for _ in range(20):
        capped = F.col("weight") * factor >= 1
        full, rest = cells.agg(
            F.sum(F.when(capped, tokens).otherwise(0)), F.sum(F.when(capped, 0.0).otherwise(tokens * F.col("weight")))
        ).first()
        if not rest:
            break
        before, factor = factor, max(token_share * total - full, 0) / rest
        if abs(factor - before) <= 1e-3 * before:
            break
    return factor


def largest_share(cells: DataFrame, slack: float = 0.01) -> float:
    """The largest share of all tokens at which a sample still meets the targets.

    The more is kept, the more combinations would need more than all their
    documents.  Every value's share of the kept tokens stays within ``slack``
    of its share of the weighted tokens.
    """
    tokens, weight = F.col("tokens"), F.col("weight")
    heaviest, lightest = cells.where("weight > 0").agg(F.max("weight"), F.min("weight")).first()
    if not heaviest:
        return 0.0
    total = cells.agg(F.sum("tokens")).first()[0]
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])).alias("of")
    low, high, share = 1 / heaviest, 1 / lightest, 0.0
    for _ in range(2):
        steps = [low * (high / low) ** (i / 32) for i in range(33)]
        factors = F.explode(F.array(*[F.lit(f) for f in steps])).alias("factor")
        tried = cells.select("tokens", "weight", *DIMENSIONS, factors).select("tokens", "weight", "factor", values)
        kept = tried.groupBy("factor", "of").agg(
            F.sum(tokens * F.least(F.lit(1.0), weight * F.col("factor"))).alias("kept"), F.sum(tokens * weight).alias("wanted")
        )
        sums = kept.groupBy("factor", "of.dimension").agg(F.sum("kept").alias("all_kept"), F.sum("wanted").alias("all_wanted"))
        missed = F.abs(F.col("kept") / F.col("all_kept") - F.col("wanted") / F.col("all_wanted"))
        rows = (
            kept.withColumn("dimension", F.col("of.dimension"))
            .join(sums, ["factor", "dimension"])
            .groupBy("factor")
            .agg(F.max(missed).alias("missed"), F.max("all_kept").alias("kept"))
            .orderBy("factor")
            .collect()
        )
        best = max((i for i, r in enumerate(rows) if r["missed"] <= slack), default=0)
        share = rows[best]["kept"] / total
        low, high = steps[best], steps[min(best + 1, 32)]
    return share


def sample_mixture(
    docs: DataFrame,
    targets: dict[str, float | dict[str, float]] | None = None,
    token_share: float | None = 0.5,
    seed: int = 1,
    keep: list[str] | None = None,
) -> DataFrame:
    """A sample of ``docs`` with about ``token_share`` of all tokens, in the target mix.

    Without a ``token_share``, as much is kept as the targets allow (:func:`largest_share`).

    ``docs`` needs ``text``, ``source`` and ``lang``; the topic comes from
    :func:`leading_topic`.  The columns named in ``keep`` (default all) come
    back with ``mix_topic``, ``mix_tokens`` and ``mix_probability``, the
    chance with which the document was kept; existing columns of these names
    are replaced.  No document is repeated, so a
    combination that would need more than all its documents gets just those.
    Nulls in source or language count as the value "".  Equal rows are kept or
    dropped together, as the draw depends on the row's id, text and ``seed`` alone.
    """
    targets = targets or DEFAULT_TARGETS
    new = ("mix_topic", "mix_tokens", "mix_probability")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    text = F.coalesce("text", F.lit(""))
    named = {"source": F.coalesce(F.col("source").cast("string"), F.lit("")), "lang": F.coalesce(F.col("lang").cast("string"), F.lit(""))}
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    tokens = F.greatest(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(1)).cast("long")
    rows = stage(
        docs.select(
            F.struct(*keep).alias("doc"),
            *[c.alias(d) for d, c in named.items()],
            leading_topic(text).alias("topic"),
            tokens.alias("tokens"),
            draw.alias("draw"),
        ),
        "mixture",
    )
    cells = stage(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    weighted = rake(cells, targets)
    factor = _scale(weighted, largest_share(weighted) if token_share is None else token_share)
    chances = weighted.select(*DIMENSIONS, F.least(F.lit(1.0), F.col("weight") * factor).alias("probability"))
    return (
        rows.join(chances, list(DIMENSIONS))
        .where(F.col("draw") < F.col("probability"))
        .select("doc.*", F.col("topic").alias("mix_topic"), F.col("tokens").alias("mix_tokens"), F.col("probability").alias("mix_probability"))
    )
