"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import stage


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The smallest node that each node of ``links`` can reach.

    ``links`` has the integer columns ``a`` and ``b``, in any order and with
    repeats; loops and nulls are dropped.  Returns ``node`` and
    ``component``, one row per linked node.

    Each round hangs every node's larger neighbours on its smallest
    neighbour, then every node's smaller neighbours too, until each component
    is a star.  The number of rounds grows with the logarithm of the longest
    path.  Only smallest neighbours are summed up per node, so a node with very many
    links stays spread over tasks.  Each round is written to the checkpoint
    folder, so a lost executor costs one round at most.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stage(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
