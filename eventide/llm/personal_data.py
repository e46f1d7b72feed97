"""Personal data in texts: known forms, and identifiers learnt from context.

Four forms are found by pattern: e-mail addresses, IP addresses, payment
card numbers and phone numbers.  They are the seeds of a bootstrap that finds
identifiers of other forms:

1. Each seed, and each other string that looks like an identifier, has a
   lexical pattern: the two words before it.
2. Patterns and strings form a graph.  A pattern's confidence for a kind is the
   share of its distinct strings believed to be of that kind.  Strings under a
   confident pattern are believed as much as that pattern, and so can make
   further patterns confident, until no more are found.
3. Strings under a confident pattern are reported with the pattern's kind.

Spark keeps the graph as one row per pattern and string, so a phrase that
precedes a third of all identifiers is summed up before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import spans
from eventide.session import stage

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and a look behind keep long runs of one kind of
# character from being tried again at each of their positions.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# An unbroken run of identifier characters with a digit or an at sign.
CANDIDATE = r"(?<![\w@.+-])[A-Za-z_.+-]*+[0-9@][\w@.+-]*+"
IP_PARTS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
CONTEXT = 80
LAST_WORDS = r"([\p{L}\p{N}]+)[^\p{L}\p{N}]+([\p{L}\p{N}]+)[^\p{L}\p{N}]*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of payment card numbers holds."""
    backwards = F.split(F.reverse(digits), "")

    def weigh(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(backwards, weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _valid_only(kind: str) -> Column:
    """The matches of the column named ``kind`` that pass its check."""
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _context(before: Column) -> Column:
    """The last two words before a string, lower-cased; empty without two words."""
    words = F.lower(before)
    return F.concat_ws(" ", F.regexp_extract(words, LAST_WORDS, 1), F.regexp_extract(words, LAST_WORDS, 2))


def _strings(found: str | Column, kind: str | None) -> Column:
    """Spans with their pattern and a hash of their text."""
    return F.transform(
        found,
        lambda s: F.struct(
            F.lit(kind).cast("string").alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            _context(s["before"]).alias("context"),
            F.xxhash64(F.lower(s["value"])).alias("string"),
        ),
    )


def learn_patterns(strings: DataFrame, min_strings: int = 5, min_confidence: float = 0.8) -> DataFrame:
    """Confident patterns, one row per ``context``: its ``kind`` and ``confidence``.

    ``strings`` has one row per occurrence: ``context``, ``string`` and
    ``kind`` (null unless the string is a seed).  Occurrences without a
    context teach nothing.  A pattern needs ``min_strings`` distinct strings that
    are seeds or stand under other confident patterns; with fewer, one chance
    neighbour would decide.  A pattern's own strings never vouch for it.
    """
    edges = stage(
        strings.where(F.trim("context") != "").groupBy("context", "string").agg(F.max("kind").alias("kind")), "patterns"
    )
    totals = edges.groupBy("context").agg(F.count("*").alias("n"))
    seeds = edges.where("kind is not null").select("context", "string", "kind", F.lit(1.0).alias("belief"))
    unknown = edges.where("kind is null").select("context", "string")
    best = F.max_by(F.struct("kind", "confidence"), F.struct("confidence", "kind")).alias("best")
    believed, learnt = seeds, None
    while True:
        support = believed.groupBy("context", "kind").agg(F.sum("belief").alias("support"), F.count("*").alias("strings"))
        confident = (
            support.where(F.col("strings") >= min_strings)
            .join(totals, "context")
            .withColumn("confidence", F.col("support") / F.col("n"))
            .where(F.col("confidence") >= min_confidence)
            .groupBy("context")
            .agg(best)
            .select("context", "best.kind", "best.confidence")
        )
        if learnt is not None:
            confident = confident.join(learnt, "context", "left_anti")
        new = stage(confident, "patterns")
        if learnt is not None and new.isEmpty():
            return learnt
        learnt = new if learnt is None else stage(learnt.unionByName(new), "patterns")
        beliefs = (
            unknown.join(learnt, "context")
            .groupBy("string", "kind")
            .agg(F.least(F.max("confidence"), F.lit(0.99)).alias("belief"))
        )
        believed = seeds.unionByName(unknown.join(beliefs, "string").select("context", "string", "kind", "belief"))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None, **learning) -> DataFrame:
    """Add ``personal``: spans of personal data in ``text``, in order of position,
    and ``known``: those of them found by pattern.

    Both are arrays of (kind, start, end); kinds are ``email``, ``ip``,
    ``card`` and ``phone``.  ``keep`` names the columns of ``docs`` to return
    (default all); existing columns of these two names are replaced.
    ``learning`` goes to :func:`learn_patterns`.  A null or empty text has no
    personal data; repeated rows get equal results, and an empty table gives an
    empty result.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("personal", "known")]
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = PATTERNS | {"other": CANDIDATE}
    found = docs.select(
        F.struct(*keep).alias("doc"), text.alias("text"), *[spans.hits(text, p).alias(k) for k, p in patterns.items()]
    )
    located = found.select(
        "doc", *[spans.locate(F.col("text"), p, F.col(k), CONTEXT).alias(k) for k, p in patterns.items()]
    )
    seeds = located.select(
        "doc",
        "other",
        spans.all_of(
            [_strings(_valid_only(k), k) for k in KINDS]
        ).alias("seeds"),
    )
    looks_like = lambda s: (F.length(_digits(s["value"])) >= 4) | s["value"].contains("@")
    other = F.filter("other", lambda s: looks_like(s) & ~spans.overlaps(s, F.col("seeds")))
    rows = stage(
        seeds.select(F.monotonically_increasing_id().alias("row"), "doc", "seeds", _strings(other, None).alias("other")),
        "personal",
    )
    strings = rows.select(F.explode(F.concat("seeds", "other")).alias("s")).select("s.context", "s.string", "s.kind")
    patterns = learn_patterns(strings, **learning)
    discovered = (
        rows.select("row", F.explode("other").alias("s"))
        .select("row", "s.context", "s.start", "s.end")
        .join(patterns, "context")
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("new"))
    )
    known = spans.in_order(
        F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
        KINDS,
    )
    new = F.coalesce("new", F.array().cast(spans.SPANS))
    joined = rows.join(discovered, "row", "left").select("doc", known.alias("known"), new.alias("new"))
    return joined.select("doc.*", spans.in_order(F.concat("known", "new"), KINDS).alias("personal"), "known")


def mask_personal_data(docs: DataFrame, **learning) -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind, like ``[email]``.

    The columns stay; ``n_chars``, where there is one, is counted again.  A
    null text stays null.
    """
    found = find_personal_data(docs, **learning)
    masked = F.when(F.col("text").isNotNull(), spans.mask(F.col("text"), F.col("personal")))
    out = found.withColumn("text", masked)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
