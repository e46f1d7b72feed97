"""Groups of nearly equal texts, found with an LSH forest.

Texts are compared by their sets of word shingles.  The MinHash signature of
a set is read in several orders, one per tree.  Sorted in such an order,
similar texts share a long common prefix and meet in one region of the tree.
A region starts at a prefix of three hashes; where more than
``region_rows`` texts share it, the region is split by the next hashes, so
depth adapts to how crowded each part of the corpus is.  A crowd that shares
even the deepest prefix is dealt into parts at random, differently in each
tree.

Splitting parts some similar texts, so all texts of crowded regions are then
joined exactly.  Two sets can only be alike enough if they share one of their
rarest shingles, a fifth of each set at 80 per cent.  Texts that share one are
compared, unless the regions have already put them into one group.

Within a region, links are confirmed on the full sets of shingles.  A text that
already belongs to a group is not compared again with that group's texts,
because one link is enough to join it.  Thus a region costs about as much as
its texts, not as the square of their number, and only each text's group
leaves the task.  Equal sets are merged before all this and count as one text.

The chance that two texts of similarity 0.8 share the first three hashes in no
tree is below 1e-9.  All other pairs are found, in crowded regions too.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import hashing
from eventide.llm.components import connected_components
from eventide.session import stage

TREES = 32
DEPTH = 3
SIGNATURE = TREES * DEPTH
DEEPEST = 4 * DEPTH
REGION_ROWS = 1000
BUCKET_BITS = 18
LANGUAGE_BLANKS = hashing.spaced_classes()

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of ``texts``: the distinct shingles of each text, end to end, and how many each has."""
    for first, last, data, offsets in hashing.chunks(texts):
        found, starts = hashing.shingles(*hashing.words(data, offsets, LANGUAGE_BLANKS, True), size)
        each = [np.unique(found[starts[i] : starts[i + 1]]) for i in range(last - first)]
        yield np.concatenate(each), np.array([len(s) for s in each])


def _signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The smallest hash of each set under each of the signature's hash functions."""
    out = np.zeros((len(counts), SIGNATURE), np.int32)
    full = counts > 0
    starts = (np.cumsum(counts) - counts)[full]
    if len(starts):
        for k, seed in enumerate(_SEEDS):
            out[full, k] = np.minimum.reduceat(((values * seed) >> np.uint64(32)).astype(np.uint32), starts).view(np.int32)
    return out


def _totals(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each set's values, which names the set."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return (total[ends] - total[ends - counts]).view(np.int64)


def _features(size: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
         ("signature", pa.list_(pa.int32()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values, counts in _sets(batch.column("text"), size):
                n = len(counts)
                signatures = pa.ListArray.from_arrays(
                    np.arange(0, (n + 1) * SIGNATURE, SIGNATURE, dtype=np.int32), pa.array(_signatures(values, counts).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, n), pa.array(counts.astype(np.int64)),
                     pa.array(_totals(values, counts)), pa.array(_totals(hashing.mix(values), counts)), signatures],
                    schema=schema,
                )
                done += n

    return run


def _region_key(level: int):
    """Names the part of each tree that shares the first ``DEPTH * (level + 1)`` hashes of its order."""
    first = F.col("tree") * DEPTH + DEPTH * level
    parts = [F.get("signature", (first + i) % SIGNATURE) for i in range(DEPTH)]
    return F.xxhash64(F.col("region"), F.col("tree"), *parts)


def _regions(texts: DataFrame, region_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows (``region``, ``doc_id``): the texts that each region of the forest compares.

    Also returns the ``doc_id`` of all texts whose region had to be split, or
    None if no region had to.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    level_rows = texts.select("doc_id", "signature", trees).withColumn("region", F.lit(0).cast("long"))
    done, crowd = [], None
    for level in range(DEEPEST // DEPTH):
        keyed = level_rows.withColumn("region", _region_key(level))
        members = keyed.groupBy("region").agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("doc_id")).alias("who"),
            F.sum(F.xxhash64("doc_id", F.lit(1)) % 1_000_003).alias("whom"),
        )
        members = stage(members.where("n > 1"), "regions")
        # Regions of one level with the same texts need to be compared once.
        small = members.where(F.col("n") <= region_rows).groupBy("n", "who", "whom").agg(F.min("region").alias("region"))
        narrow = keyed.select("region", "doc_id")
        done.append(narrow.join(small.select("region"), "region"))
        crowded = members.where(F.col("n") > region_rows).select("region", "n")
        if crowded.isEmpty():
            break
        level_rows = stage(keyed.join(crowded, "region"), "regions")
        if crowd is None:
            crowd = level_rows.select("doc_id").distinct()
        if level == DEEPEST // DEPTH - 1:
            part = F.pmod(F.xxhash64("doc_id", "tree"), F.ceil(F.col("n") / region_rows))
            done.append(level_rows.select(F.xxhash64("region", part).alias("region"), "doc_id"))
        level_rows = level_rows.drop("n")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out, crowd


def _buckets(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_counts(size: int):
    schema = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for values, _ in _sets(batch.column("text"), size):
                total += np.bincount(_buckets(values), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], schema=schema)

    return run


def _rarest(size: int, percent: int, frequency: np.ndarray):
    """The shingles of each text of which a similar text must share one.

    Any order of shingles that is the same for all texts gives right results;
    with the rarest first, few texts share one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("shingle", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nodes = batch.column("doc_id").to_numpy(), batch.column("node").to_numpy()
            done = 0
            for values, counts in _sets(batch.column("text"), size):
                row = np.repeat(np.arange(len(counts)), counts)
                order = np.lexsort((values, frequency[_buckets(values)], row))
                place = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
                least_shared = -(-percent * counts // 100)
                chosen = place <= np.repeat(counts - least_shared, counts)
                at = done + row[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(nodes[at]), pa.array(values[order[chosen]].view(np.int64))], schema=schema
                )
                done += len(counts)

    return run


def _crowd_meetings(texts: DataFrame, size: int, percent: int, region_rows: int) -> DataFrame:
    """Rows (``region``, ``doc_id``, ``node``) that bring together all similar texts of different groups.

    ``texts`` has ``doc_id``, ``text`` and the text's group so far as ``node``.
    Where more than ``region_rows`` texts share a shingle, they are dealt into
    blocks and every two blocks meet, except two blocks of the largest group.
    """
    found = texts.select("text").mapInArrow(_bucket_counts(size), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = found.toArrow()
    frequency = np.zeros(1 << BUCKET_BITS, np.int64)
    frequency[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    rare = stage(texts.mapInArrow(_rarest(size, percent, frequency), "doc_id long, node long, shingle long"), "rare")
    shared = (
        rare.groupBy("shingle", "node")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("doc_id")).alias("who"),
            F.sum(F.xxhash64("doc_id", F.lit(1)) % 1_000_003).alias("whom"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.sum("n").alias("n"),
            F.max(F.struct("n", "node")).alias("largest"),
            F.bit_xor("who").alias("who"),
            F.sum("whom").alias("whom"),
        )
        .where("groups > 1")
    )
    # Shingles shared by the same texts need one comparison.
    shared = shared.groupBy("n", "who", "whom").agg(F.min_by(F.struct("shingle", "largest"), "shingle").alias("s"))
    block = max(1, region_rows // 2)
    blocks = lambda n: F.when(F.col("n") <= region_rows, 1).otherwise(F.ceil(n / block)).cast("int")
    shared = shared.select(
        F.col("s.shingle").alias("shingle"),
        F.col("s.largest.node").alias("largest"),
        blocks(F.col("s.largest.n")).alias("own"),
        blocks(F.col("n") - F.col("s.largest.n")).alias("other"),
    )
    spread = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    part = F.when(F.col("node") == F.col("largest"), spread("own")).otherwise(F.col("own") + spread("other"))
    placed = rare.join(shared, "shingle").withColumn("part", part)
    partners = F.filter(
        F.sequence(F.lit(0), F.col("own") + F.col("other") - 1),
        lambda k: (k != F.col("part")) & (F.greatest(k, F.col("part")) >= F.col("own")),
    )
    met = placed.select("shingle", "doc_id", "node", "part", F.explode(partners).alias("partner"))
    region = F.xxhash64("shingle", F.least("part", "partner"), F.greatest("part", "partner"))
    return met.select(region.alias("region"), "doc_id", "node")


def group_region(ids: np.ndarray, values: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The smallest id that each text of a region reaches over links between its texts.

    Texts are linked when ``100 * |intersection| >= percent * |union|``, and
    when they have the same id.
    """
    _, shingle = np.unique(values, return_inverse=True)
    starts = np.cumsum(counts) - counts
    marked = np.zeros(len(values), bool)
    order = np.argsort(ids, kind="stable")
    root = np.full(len(ids), -1, np.int64)
    left = order
    for seed in order:
        if root[seed] >= 0:
            continue
        same = left[ids[left] == ids[seed]]
        root[same], queue = seed, same.tolist()
        while queue:
            at = queue.pop()
            left = left[root[left] < 0]
            if not len(left):
                break
            own = shingle[starts[at] : starts[at] + counts[at]]
            marked[own] = True
            sizes = counts[left]
            ends = np.cumsum(sizes)
            where = np.repeat(starts[left] - (ends - sizes), sizes) + np.arange(ends[-1])
            shared = np.add.reduceat(marked[shingle[where]].astype(np.int64), ends - sizes)
            marked[own] = False
            linked = left[100 * shared >= percent * (len(own) + sizes - shared)]
            linked = left[np.isin(ids[left], ids[linked])]
            root[linked] = seed
            queue.extend(linked.tolist())
    return ids[root]


def _confirm(size: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(table: pa.Table) -> pa.RecordBatch:
        regions = table.column("region").to_numpy()
        ids = table.column("node").to_numpy()
        values, counts = zip(*_sets(table.column("text").combine_chunks(), size))
        values, counts = np.concatenate(values), np.concatenate(counts)
        edges = np.concatenate([[0], np.flatnonzero(regions[1:] != regions[:-1]) + 1, [len(regions)]])
        ends = np.concatenate([[0], np.cumsum(counts)])
        roots = [
            group_region(ids[i:j], values[ends[i] : ends[j]], counts[i:j], percent) for i, j in zip(edges[:-1], edges[1:])
        ]
        roots = np.concatenate(roots)
        found = roots != ids
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(roots[found])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by region; the last region of a slice waits for its rest.
        waiting = None
        few_rows = (batch.slice(first, REGION_ROWS) for batch in batches for first in range(0, len(batch), REGION_ROWS))
        for rows in few_rows:
            table = pa.Table.from_batches([rows])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            regions = waiting.column("region").to_numpy()
            open_from = int(np.searchsorted(regions, regions[-1]))
            if open_from:
                yield linked(waiting.slice(0, open_from))
                waiting = waiting.slice(open_from)
        if waiting is not None:
            yield linked(waiting)

    return run


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, region_rows: int = REGION_ROWS
) -> DataFrame:
    """One row per row of ``docs``: its group of nearly equal texts.

    ``docs`` needs an integer ``doc_id`` and ``text``.  Words are what
    stands between blanks, with A-Z lower-cased.  Two texts are linked when
    their sets of ``shingle_words``-word shingles share at least ``percent``
    per cent of their union; a shorter text has its whole word sequence as its
    one shingle.  Returns ``doc_id``, ``n_shingles`` (distinct ones),
    ``component_id`` (the smallest doc_id that the text reaches over links)
    and ``kept`` (true for that smallest one).

    A null or blank text has no shingles and stands alone.  A row without a
    doc_id also stands alone, with a null ``component_id``, and is kept.
    Rows that repeat a doc_id share its group.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    features = stage(rows.mapInArrow(_features(shingle_words), schema), "shingles")
    compared = features.where("n_shingles > 0 and doc_id is not null")
    distinct = compared.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("signature", "doc_id").alias("signature")
    )
    distinct = stage(distinct, "sets")
    meetings, crowd = _regions(distinct.select("doc_id", "signature"), region_rows)

    def linked(meetings: DataFrame) -> DataFrame:
        return connected_components(
            stage(meetings, "meetings")
            .join(rows, "doc_id")
            .select("region", "node", "text")
            .repartition("region")
            .sortWithinPartitions("region")
            .mapInArrow(_confirm(shingle_words, percent), "a long, b long")
        )

    def grouped(named: DataFrame, groups: DataFrame) -> DataFrame:
        joined = named.join(groups, named["component_id"] == groups["node"], "left")
        return joined.select("set_a", "set_b", "doc_id", F.coalesce("component", "component_id").alias("component_id"))

    named = distinct.select("set_a", "set_b", "doc_id", F.col("doc_id").alias("component_id"))
    named = grouped(named, linked(meetings.withColumn("node", F.col("doc_id"))))
    if crowd is not None:
        members = named.select("doc_id", F.col("component_id").alias("node")).distinct().join(crowd, "doc_id")
        texts = stage(members.join(rows, "doc_id").select("doc_id", "node", "text"), "crowd")
        named = grouped(named, linked(_crowd_meetings(texts, shingle_words, percent, region_rows)))
    named = named.drop("doc_id")
    out = compared.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"])
    alone = features.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (
        out.select(*columns)
        .unionByName(alone.select(*columns))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group of nearly equal texts.

    The one with the smallest doc_id stays; ``settings`` go to
    :func:`near_duplicate_groups`.  Rows without a doc_id stay.
    """
    dropped = near_duplicate_groups(docs, **settings).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
