"""Positions of pattern matches in texts, with built-in functions only.

Spark returns the text of every match of a pattern but not its position.
The pieces between the matches come from ``split`` with the same pattern, so
adding up the lengths of pieces and matches gives each match's position.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def hits(text: Column, pattern: str) -> Column:
    """The text of every leftmost, non-overlapping match."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def locate(text: Column, pattern: str, found: Column, context: int = 0) -> Column:
    """Positions of the matches that :func:`hits` found, as ``FOUND``.

    ``before`` holds up to ``context`` characters of the piece of text
    between the previous match and this one.  ``pattern`` must not match the
    empty string.  Pass ``found`` as a column of an earlier ``select``, so
    that the pattern runs once.
    """
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        before = F.right(pair["gap"], F.lit(context)) if context else F.lit("")
        one = F.struct(
            begin.alias("start"), end.alias("end"), pair["hit"].alias("value"), before.alias("before")
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    located = F.aggregate(pairs, start, step, lambda done: done["found"])
    return F.when(F.size(found) > 0, located).otherwise(F.array().cast(FOUND))


def labelled(found: Column, kind: str) -> Column:
    """``FOUND`` without its texts, each span named ``kind``."""
    return F.transform(
        found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with any of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def in_order(spans: Column, kinds: tuple[str, ...], kind_first: bool = False) -> Column:
    """Spans by start and then kind as listed, or the other way round."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])

    def keyed(s: Column) -> Column:
        keys = [rank[s["kind"]].alias("rank"), s["start"].alias("at")]
        return F.struct(*(keys if kind_first else keys[::-1]), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda x: x["span"])


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets.

    Spans must be in order of their start; of overlapping spans the first
    one names the replaced piece.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.concat(done["parts"], F.array(kept, F.concat(F.lit("["), s["kind"], F.lit("]"))))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], new).otherwise(done["parts"]).alias("parts"),
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def all_of(arrays: list[Column]) -> Column:
    return reduce(lambda a, b: F.concat(a, b), arrays)
