"""Groups of vectors that point nearly the same way.

Spherical k-means divides the vectors of each label into cells.  Two vectors
with a cosine of at least ``c`` lie at most ``d = sqrt(2 - 2c)`` apart.  A
vector therefore also visits every cell whose border is less than ``d`` away, and
each pair meets in the home cell of either vector: no pair is lost at a border.
The border between two cells is the plane halfway between their centres.

Within cells, cosines are matrix products of blocks of bounded size, in double
precision.  A block reports how many vectors each vector is linked to, and
the group it belongs to within the block, never the single pairs.  Equal vectors are
merged before all this and counted with their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.session import stage

CELL_ROWS = 5_000
MOST_CELLS = 512
TRAINING_ROWS = 20_000
BLOCK_ROWS = 1_500
VISITS_AT_ONCE = 50_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit ``vectors``."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _visits(centres, reach: float):
    """Each vector's home cell and the cells it visits."""
    apart = np.linalg.norm(centres.value[:, None] - centres.value[None], axis=2)

    def run(batches):
        # A vector can visit every cell, so few vectors are placed at a time.
        step = max(1, VISITS_AT_ONCE // len(apart))
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.iloc[first : first + step]
                near = _unit(np.stack(part["vector"]).astype(float)) @ centres.value.T
                home = np.argmax(near, axis=1)
                behind = near[np.arange(len(near)), home][:, None] - near
                row, cell = np.nonzero(behind <= reach * apart[home] + 1e-9)
                out = part.iloc[row].reset_index(drop=True)
                out["cell"], out["home"] = cell, home[row] == cell
                yield out

    return run


def _compare(cosine: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        home = block[block["left"]]
        other = block[~block["left"]]
        if home.empty or other.empty:
            return pd.DataFrame({"vec": [], "links": [], "root": []}).astype("int64")
        close = _unit(np.stack(home["vector"]).astype(float)) @ _unit(np.stack(other["vector"]).astype(float)).T >= cosine
        ids, others = home["vec"].to_numpy(), other["vec"].to_numpy()
        close &= ids[:, None] != others[None, :]
        links = close @ other["copies"].to_numpy()
        # Spread the smallest id to and fro between the two sides until it rests.
        most = np.iinfo(np.int64).max
        root, far = ids.copy(), others.copy()
        while True:
            new_far = np.minimum(far, np.where(close, root[:, None], most).min(axis=0))
            new_root = np.minimum(root, np.where(close, new_far[None, :], most).min(axis=1))
            if (new_far == far).all() and (new_root == root).all():
                break
            root, far = new_root, new_far
        linked = close.any(axis=0)
        return pd.DataFrame(
            {
                "vec": np.concatenate([ids, others[linked]]),
                "links": np.concatenate([links, np.zeros(linked.sum(), np.int64)]),
                "root": np.concatenate([root, far[linked]]),
            }
        )

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: its links and its group.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors of
    equal label are linked when their cosine is at least ``cosine``.  Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id reached over links) and ``kept`` (true for that one).

    A vector is linked with nothing when it or its label is null, when all its
    components are 0, or when one of them is null or not finite.  Such a row is its
    own group.  Vectors of different lengths are never linked.  The centres are
    fitted on at most ``TRAINING_ROWS`` vectors; all vectors are compared.
    """
    spark = vectors.sparkSession
    wide = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & wide.isNotNull() & F.forall(wide, finite) & F.exists(wide, lambda x: x != 0)
    rows = stage(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"),
            F.xxhash64("label", F.size("embedding")).alias("within"),
            F.transform(wide, lambda x: x + 0.0).alias("vector"),
        ).withColumns({"key_a": F.xxhash64("within", "vector"), "key_b": F.hash("vector", "within")}),
        "vectors",
    )
    key = ["key_a", "key_b"]
    distinct = rows.where("usable").groupBy(*key).agg(
        F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("within").alias("within"), F.first("vector").alias("vector")
    )
    distinct = stage(distinct, "distinct")
    parts = []
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).collect()
    for length, n in sorted(map(tuple, lengths)):
        own = distinct.where(F.size("vector") == length)
        sample = own.orderBy(F.xxhash64("vec")).limit(TRAINING_ROWS).select("vector").toPandas()["vector"]
        cells = int(min(MOST_CELLS, max(1, n // CELL_ROWS)))
        centres = spark.sparkContext.broadcast(spherical_kmeans(_unit(np.stack(sample).astype(float)), cells))
        schema = "vec long, copies long, within long, vector array<double>, cell long, home boolean"
        reach = float(np.sqrt(2 - 2 * cosine))
        parts.append(own.select("vec", "copies", "within", "vector").mapInPandas(_visits(centres, reach), schema))
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = parts[0]
    for part in parts[1:]:
        placed = placed.unionByName(part)
    placed = stage(placed, "cells")
    sizes = placed.groupBy("within", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("homes"), F.ceil(F.count("*") / BLOCK_ROWS).alias("all")
    )
    dealt = placed.join(sizes, ["within", "cell"])
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own_part = lambda n: F.pmod(F.xxhash64("vec"), F.col(n))
    columns = ["within", "cell", "vec", "copies", "vector"]
    left = dealt.where("home").select(*columns, F.lit(True).alias("left"), own_part("homes").alias("i"), upto("all").alias("j"))
    right = dealt.where("homes > 0").select(*columns, F.lit(False).alias("left"), upto("homes").alias("i"), own_part("all").alias("j"))
    blocks = left.unionByName(right).groupBy("within", "cell", "i", "j")
    found = stage(blocks.applyInPandas(_compare(cosine), "vec long, links long, root long"), "found")
    counted = found.groupBy("vec").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    named = distinct.join(counted, "vec", "left").join(groups, F.col("vec") == F.col("node"), "left").select(
        *key,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"),
    )
    linked = rows.where("usable").select("vec_id", *key).join(named, key).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
