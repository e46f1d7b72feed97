"""Every change of a top list while counts go up, row by row."""

from __future__ import annotations

from typing import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, bucket_plan, with_ranges

Entry = tuple[str, int]


def best(entries: Iterable[Entry], k: int) -> list[Entry]:
    """The ``k`` players with the highest numbers, each by their highest; of equals, the first by name."""
    highest: dict[str, int] = {}
    for player, num in entries:
        highest[player] = max(num, highest.get(player, num))
    return sorted(highest.items(), key=lambda e: (-e[1], e[0]))[:k]


def leader_changes(
    counted: DataFrame,
    k: int,
    start: Iterable[Entry] = (),
    order: str = "line_id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows (``order``, ``op``, ``rank``, ``player``, ``num``): entries added to and withdrawn from the top ``k``.

    Each row of ``counted`` holds a ``player`` and their ``num`` so far; ``start``
    is the list before the first row.  Numbers only rise, so whoever is on the
    list after some rows was among the best of the range that holds their latest
    row.  Thus the best of each range are enough to know the list at the
    start of the next, and all ranges are then gone through in parallel.
    """
    plan = bucket_plan(counted, order, rows_per_bucket)
    rows = counted.select(order, "player", "num")
    rows = with_ranges(rows, plan, order, "part") if plan.buckets > 1 else rows.withColumn("part", F.lit(0).cast("long"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("num"), "player"))
    tops = rows.groupBy("part", "player").agg(F.max("num").alias("num")).withColumn("place", place).where(F.col("place") <= k)
    by_part: dict[int, list[Entry]] = {}
    for r in tops.collect():
        by_part.setdefault(r["part"], []).append((r["player"], r["num"]))
    boards, board = {}, best(start, k)
    for part in sorted(by_part):
        boards[part] = board
        board = best([*board, *by_part[part]], k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, board = None, []
        for batch in batches:
            out = []
            for part, at, player, num in batch[["part", order, "player", "num"]].itertuples(index=False, name=None):
                if part != current:
                    current, board = part, boards[part]
                if len(board) == k and num < board[-1][1]:
                    continue
                after = best([*board, (player, num)], k)
                was, now = [{(i, *e) for i, e in enumerate(b, 1)} for b in (board, after)]
                out += [(at, "withdraw", *e) for e in was - now] + [(at, "add", *e) for e in now - was]
                board = after
            yield pd.DataFrame(out, columns=[order, "op", "rank", "player", "num"])

    ordered = rows.repartition("part").sortWithinPartitions("part", order)
    return ordered.mapInPandas(run, f"`{order}` long, op string, rank int, player string, num long")
