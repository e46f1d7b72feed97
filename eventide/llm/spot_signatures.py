"""Fingerprints of texts from the words that follow very common words.

Articles, conjunctions and prepositions are spread evenly over real prose
but are rare in menus, lists and boilerplate.  Each occurrence of such an
anchor marks a spot, and the next two content words after it are the spot's
signature, whatever stands between them.  A text's fingerprint is its set of
spot signatures; texts are alike as far as their sets overlap (Jaccard).

Texts with few spots for their length would be described badly or not at all,
so they are filled up with single words, chosen by their hash, one for each spot
that is missing.  One spot more or less thus changes little, and so does
some prose in a long list.

Sets of very different sizes can't be alike.  :func:`similar_texts` therefore
partitions fingerprints by size and compares neighbouring partitions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import stage

# Common function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to a in is it that for was on are with by be this as "
    "der die und den von das mit zu für ist ein eine im auf "
    "de la le les et des en un une du que est pour dans par "
    "el y los las por con para no se su al lo"
).split()

# Prose has about one spot in 25 characters.
FEWEST_SIGNATURES = 32
CHARACTERS_PER_SIGNATURE = 64


def _any_of(words: set[str]) -> str:
    """A pattern for ``words`` that looks at a text's first letter only once."""
    rests: dict[str, list[str]] = {}
    for w in sorted(words):
        rests.setdefault(w[0], []).append(w[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items()) + ")"


def _spots(lower: Column) -> Column:
    """The two content words after each anchor, as an array with repeats.

    Anchors become zeros and other words under four letters go, which leaves
    content words and zeros.  The last content word begins no spot.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(lower, r"\P{L}++", " "), F.lit(" "))
    marked = F.regexp_replace(words, rf" {_any_of(set(ANCHORS))}(?= )", " 0")
    content = F.regexp_replace(marked, r" \p{L}{1,3}+(?= )", "")
    chains = F.regexp_extract_all(content, F.lit(r"0 (?=(\p{L}++(?: 0)*+ \p{L}++))"), F.lit(1))
    return F.transform(chains, lambda c: F.replace(c, F.lit(" 0"), F.lit("")))


def fingerprint(text: Column) -> Column:
    """The text's set of signatures as numbers in order, separated by spaces.

    A null text counts as empty and has an empty fingerprint, as has a text
    of punctuation only.  Equal texts have equal fingerprints.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    numbers = lambda strings: F.array_distinct(F.transform(strings, lambda s: F.crc32(s.cast("binary"))))
    words = F.filter(F.split(lower, r"[\s\p{Z}\p{P}]+"), lambda w: w != "")

    def filled(spots: Column) -> Column:
        wanted = F.greatest(F.lit(FEWEST_SIGNATURES), F.floor(F.length(lower) / CHARACTERS_PER_SIGNATURE).cast("int"))
        missing = wanted - F.size(spots)
        few = F.array_union(spots, F.slice(F.sort_array(numbers(words)), F.lit(1), F.greatest(missing, F.lit(0))))
        return F.array_join(F.sort_array(F.when(missing > 0, few).otherwise(spots)), " ")

    # Bound by a transform, so that the spots are found once.
    return F.transform(F.array(numbers(_spots(lower))), filled)[0]


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """The share of signatures that two fingerprints have in common, 0 to 1.

    Pairs whose sizes rule out a likeness of ``at_least`` get 0 without a
    comparison of their signatures.  Two empty fingerprints are alike.
    """
    left, right = F.split(a, " "), F.split(b, " ")
    fewer, more = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    overlap = shared / (F.size(left) + F.size(right) - shared)
    return (
        F.when(a == b, 1.0)
        .when((a == "") | (b == "") | (fewer < at_least * more), 0.0)
        .otherwise(F.when(overlap >= at_least, overlap).otherwise(0.0))
    )


def similar_texts(docs: DataFrame, at_least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All pairs of different fingerprints with a likeness of ``at_least``, and who has which fingerprint.

    The first table holds ``first_id`` < ``second_id`` and ``likeness``, the second
    ``doc_id`` and ``class_id``, the smallest doc_id with the same fingerprint.
    Pairs are between such classes, so copies are not paired with each other.
    Texts with an empty fingerprint form one class without pairs.

    Sizes are cut into partitions so wide that a set can only be alike to sets
    of its own partition and the next ones on either side.  Within them, sets
    meet if they share one of their rarest signatures: a set that shares none
    of its rarest ``size - needed + 1`` has fewer than the needed ones in common.
    """
    if not 0 < at_least <= 1:
        raise ValueError("at_least must be above 0 and at most 1")
    prints = stage(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")), "fingerprint-classes")
    members = prints.join(classes, "fingerprint").select("doc_id", "class_id")

    signatures = F.split("fingerprint", " ")
    sets = classes.where("fingerprint != ''").withColumn("size", F.size(signatures))
    spread = sets.select("class_id", "size", F.explode(signatures).alias("signature"))
    counts = spread.groupBy("signature").agg(F.count("*").alias("n"))
    ranked = spread.join(counts, "signature").groupBy("class_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("ranked")
    )
    # Rounding must not make the needed number too large.
    needed = F.ceil(F.col("size") * at_least - 1e-9)
    width = 1e-9 - math.log(at_least)
    rare = stage(
        ranked.select(
            "class_id",
            "size",
            F.floor(F.log("size") / width).alias("part"),
            F.explode(F.slice("ranked", F.lit(1), (F.col("size") - needed + 1).cast("int"))["signature"]).alias("signature"),
        ),
        "rare-signatures",
    )
    near = rare.withColumn("part", F.explode(F.array(*[F.col("part") + i for i in (-1, 0, 1)])))
    a, b = near.alias("a"), rare.alias("b")
    alike_sizes = F.least("a.size", "b.size") >= at_least * F.greatest("a.size", "b.size") - 1e-9
    met = a.join(b, ["signature", "part"]).where((F.col("a.class_id") < F.col("b.class_id")) & alike_sizes)
    met = met.select(F.col("a.class_id").alias("first_id"), F.col("b.class_id").alias("second_id")).distinct()
    prints_of = lambda name: classes.select(F.col("class_id").alias(f"{name}_id"), F.col("fingerprint").alias(name))
    pairs = met.join(prints_of("first"), "first_id").join(prints_of("second"), "second_id")
    pairs = pairs.select("first_id", "second_id", likeness(F.col("first"), F.col("second"), at_least).alias("likeness"))
    return pairs.where("likeness > 0"), members
