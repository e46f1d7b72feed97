"""Shards of equal bytes that keep similar documents together.

A k-d tree over the documents' metadata splits the corpus: each node is
cut along the dimension in which its documents spread most, at the point that
divides its bytes as its two sides need, until every leaf is one shard.
Cuts come from histograms that Spark sums up for all nodes of a level at once and
that are refined only where the cut falls, so the tree is exact to a small
share of a shard without sorting the corpus.  Only the histogram bin of each
cut reaches the driver, at most one per shard.

Copies of a text share a shard.  Groups of copies too large to be balanced by
cuts get their shards before the tree grows, and the tree fills the room
that they leave.  Only a group that fits into no shard is dealt over several.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import stage

ROW_BYTES = 16
COORDINATE_BITS = 12
KEY_BITS = 30
BIN_BITS = 15
SLOT_GROUPS = 64

SPREAD = {"source": "source", "lang": "lang", "length": "size"}


@dataclass
class Node:
    """A part of the corpus that ends up in ``shards`` shards from ``first`` on."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    low: "Node | None" = None
    high: "Node | None" = None

    def assign(self) -> Column:
        """The first shard of the leaf that a unit belongs to."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.low.assign()).otherwise(self.high.assign())


def _coordinate(c: Column, kind: str) -> Column:
    """A position between 0 and ``2**COORDINATE_BITS - 1``; equal values share one."""
    top = 1 << COORDINATE_BITS
    if kind == "string":
        return F.pmod(F.xxhash64(c), F.lit(top))
    return F.least(F.floor(F.log2(c + 1) / 40 * top), F.lit(top - 1))


def _sort_key(coordinate: Column, unit: Column) -> Column:
    """Units by coordinate, ties in the order of a hash of the unit."""
    rest = KEY_BITS - COORDINATE_BITS
    return F.shiftleft(coordinate.cast("long"), rest) + F.pmod(unit, F.lit(1 << rest))


def seat_groups(groups: Iterable[tuple[int, int]], room: list[float]) -> dict[int, int]:
    """A shard for each of the ``groups`` (name, bytes), largest first, always the one with most room.

    ``room`` holds the free bytes of each shard and is reduced.  Groups larger than any room get no shard.
    """
    emptiest = [(-free, shard) for shard, free in enumerate(room)]
    heapq.heapify(emptiest)
    seats = {}
    for name, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        shard = emptiest[0][1]
        if size <= room[shard]:
            room[shard] -= size
            heapq.heapreplace(emptiest, (-room[shard], shard))
            seats[name] = shard
    return seats


def _cut_nodes(
    units: DataFrame, nodes: list[Node], tree: Node, spread: list[str], tolerance: float, room: list[float]
) -> None:
    """Choose dimension and cut of every node of one level."""
    at = units.withColumn("node", tree.assign())
    rest = KEY_BITS - COORDINATE_BITS
    widths = [(F.shiftright(F.max(d), rest) - F.shiftright(F.min(d), rest)).alias(d) for d in spread]
    stats = {r["node"]: r for r in at.groupBy("node").agg(F.sum("size").alias("size"), *widths).collect()}
    state = {}
    for node in nodes:
        row = stats.get(node.first)
        node.dimension = max(spread, key=lambda d: row[d]) if row else spread[0]
        low, free = (sum(room[node.first : node.first + n]) for n in (node.shards // 2, node.shards))
        wanted = (row["size"] if row else 0) * (low / free if free else 0.5)
        state[node.first] = {"node": node, "from": 0, "bits": KEY_BITS, "wanted": wanted}
    going = dict(state) if stats else {}
    while going:
        numbers = lambda f: F.create_map(*[F.lit(x) for k, s in going.items() for x in (k, f(s))])[F.col("node")]
        key = F.coalesce(*[F.when(numbers(lambda s, d=d: s["node"].dimension == d), F.col(d)) for d in spread])
        offset = key - numbers(lambda s: s["from"])
        width = numbers(lambda s: 1 << max(s["bits"] - BIN_BITS, 0))
        span = numbers(lambda s: 1 << s["bits"])
        bins = (
            at.where(F.col("node").isin(list(going)))
            .where((offset >= 0) & (offset < span))
            .groupBy("node", F.floor(offset / width).alias("bin"))
            .agg(F.sum("size").alias("size"))
        )
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        hit = (
            bins.withColumn("upto", upto)
            .where(F.col("upto") >= numbers(lambda s: float(s["wanted"])))
            .groupBy("node")
            .agg(F.min_by(F.struct("bin", "size", "upto"), "bin").alias("hit"))
        )
        found = {r["node"]: r["hit"] for r in hit.collect()}
        for first, s in list(going.items()):
            bits = max(s["bits"] - BIN_BITS, 0)
            row = found.get(first)
            if row is None:
                s["node"].cut = s["from"] + (1 << s["bits"])
                del going[first]
                continue
            before = row["upto"] - row["size"]
            start = s["from"] + (int(row["bin"]) << bits)
            if row["size"] <= tolerance or bits == 0:
                nearer = s["wanted"] - before < row["upto"] - s["wanted"]
                s["node"].cut = start if nearer else start + (1 << bits)
                del going[first]
            else:
                s.update({"from": start, "bits": bits, "wanted": s["wanted"] - before})


def grow_tree(units: DataFrame, room: list[float], spread: list[str], tolerance: float) -> Node:
    """The k-d tree over ``units``: ``size`` in bytes and one sort key per dimension.

    It has a leaf for each shard, which gets bytes in proportion to its ``room``.
    """
    tree = Node(0, len(room))
    level = [tree] if len(room) > 1 else []
    while level:
        _cut_nodes(units, level, tree, spread, tolerance, room)
        children = []
        for node in level:
            left = node.shards // 2
            node.low, node.high = Node(node.first, left), Node(node.first + left, node.shards - left)
            children += [n for n in (node.low, node.high) if n.shards > 1]
        level = children
    return tree


def shard_by_size(
    docs: DataFrame, shards: int = 40, keep: list[str] | None = None, balance: float = 0.03, slot_rows: int = 1_000_000
) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; shards get nearly
    equal sums of it.  ``slot`` numbers the rows of a shard from 0 without
    gaps.  ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``, any of
    them may be null; ``keep`` names the columns to return (default all),
    of which those with the names of new columns are replaced.  Equal texts
    share a shard, unless no shard has room for all of them.  ``balance`` is
    the share of a shard above which copies are placed before all other
    texts; a shard can miss the mean by a few times that, or by its largest text.
    """
    new = ("size", "text_crc32", "shard", "slot")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    rows = stage(
        docs.select(
            F.struct(*keep).alias("doc"),
            F.xxhash64("doc_id", "text").alias("row"),
            F.xxhash64(text).alias("copy"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            size.alias("size"),
            F.col("source").cast("string").alias("source"),
            F.col("lang").cast("string").alias("lang"),
        ),
        "rows",
    )
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    most = balance * (total or 0) / shards
    # Fewer than shards / balance texts can have that many bytes in copies.
    large = rows.groupBy("copy").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = large.where((F.col("bytes") > most) & (F.col("n") > 1)).select("copy", "bytes").collect()
    room = [(total or 0) / shards] * shards
    seats = seat_groups([tuple(g) for g in large], room)
    # Copies are joined to their shard in several parts, so that no task gets a large group alone.
    parted = [{"copy": copy, "parts": -(-size // max(int(most), 1)), "seat": seats.get(copy)} for copy, size in large]
    parted = F.from_json(F.lit(json.dumps(parted)), "array<struct<copy:long,parts:long,seat:int>>")
    parted = docs.sparkSession.range(1).select(F.inline(parted))
    part = F.pmod(F.xxhash64("row", F.lit(1)), F.coalesce("parts", F.lit(1)))
    dealt = rows.join(F.broadcast(parted), "copy", "left").withColumn("unit", F.xxhash64("copy", part)).drop("parts")
    merged = dealt.groupBy("unit").agg(
        F.sum("size").alias("bytes"), F.min("seat").alias("seat"), *[F.min(c).alias(c) for c in set(SPREAD.values())]
    )
    keys = [
        _sort_key(_coordinate(F.col(c), "number" if c == "size" else "string"), F.col("unit")).alias(f"by_{d}")
        for d, c in SPREAD.items()
    ]
    units = stage(merged.select("unit", "seat", *keys, F.col("bytes").alias("size")), "units")
    tree = grow_tree(units.where("seat is null"), room, [f"by_{d}" for d in SPREAD], most / 4)
    placed = dealt.join(units.select("unit", F.coalesce("seat", tree.assign()).alias("shard")), "unit")
    # Rows of a shard are numbered in groups, each of which starts where the one before it ends.
    groups = max(SLOT_GROUPS, -(-(count or 0) // (shards * slot_rows)))
    placed = stage(
        placed.select("doc", "size", "text_crc32", "shard", "row", F.pmod("row", F.lit(groups)).alias("group")), "placed"
    )
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("shard", "group").agg(F.count("*").alias("n")).select(
        "shard", "group", F.coalesce(before, F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "group").orderBy("row")) - 1
    slots = placed.withColumn("within", within).join(starts, ["shard", "group"])
    return slots.select("doc.*", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``, which must not exist."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
