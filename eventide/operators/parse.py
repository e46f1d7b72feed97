"""Positional parsing of delimited text lines, with a quarantine for failures.

A line is split on commas (trailing empty fields dropped) and checked field
by field with built-in expressions.  :func:`classify_sensor_lines` and
:func:`classify_season_lines` tag every line once with ``ok``; the typed rows
and the quarantine are two filters of that one tagged frame, so writing both
needs a single read of the input (see :func:`eventide.sinks.files.write_split`).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import text as T

SENSOR_COLUMNS = ("line_id", "id", "timestamp", "temperature")
SEASON_COLUMNS = (
    "line_id", "season", "player", "play_num", "first_court",
    "time", "assists", "steals", "blocks", "scores",
)


def classify_sensor_lines(df: DataFrame, id_col: str = "line_id", value: str = "value") -> DataFrame:
    """Tag each line: ``ok`` plus typed ``id, timestamp, temperature`` when it parses.

    Valid: at least three fields; field 2 trimmed is a bigint; field 3 trimmed
    is a decimal number or NaN.  Field 1 is kept exactly as written.
    """
    f = T.fields(value)
    ts, temp = T.trimmed(F.get(f, 1)), T.trimmed(F.get(f, 2))
    ok = (F.size(f) >= 3) & T.is_integer(ts, "bigint") & T.is_decimal(temp, allow_nan=True)
    ok = F.coalesce(ok, F.lit(False))
    return df.select(
        F.col(id_col).alias("line_id"),
        F.col(value).alias("value"),
        ok.alias("ok"),
        F.when(ok, F.get(f, 0)).alias("id"),
        F.when(ok, ts.cast("bigint")).alias("timestamp"),
        F.when(ok, temp.cast("double")).alias("temperature"),
    )


def count_faults(lines: DataFrame, by: str, value: str = "value") -> DataFrame:
    """Per ``by``: all lines, those that parse as readings, and the others by their first fault."""
    f = T.fields(value)
    ts, temp = T.trimmed(F.get(f, 1)), T.trimmed(F.get(f, 2))
    good = lambda c: F.coalesce(c, F.lit(False))
    fault = (
        F.when(~good(F.size(f) >= 3), "too_short")
        .when(~good(T.is_integer(ts, "bigint")), "bad_timestamp")
        .when(~good(T.is_decimal(temp, allow_nan=True)), "bad_temperature")
        .otherwise("parsed")
    )
    kinds = ("parsed", "too_short", "bad_timestamp", "bad_temperature")
    counts = [F.count_if(F.col("fault") == k).alias(k) for k in kinds]
    return lines.select(by, fault.alias("fault")).groupBy(by).agg(F.count("*").alias("lines"), *counts)


def parse_bus_values(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tag bus records with ``ok`` and typed fields.

    Valid values are ``id,timestamp,temperature`` under the same positional
    rules as landed sensor lines; the timestamp is kept in whatever unit the
    record carries.  A null value fails.  ``keep`` names further columns to return.
    """
    f = T.fields("value")
    ts, temp = T.trimmed(F.get(f, 1)), T.trimmed(F.get(f, 2))
    ok = (F.size(f) >= 3) & T.is_integer(ts, "bigint") & T.is_decimal(temp, allow_nan=True)
    ok = F.coalesce(ok, F.lit(False))
    return records.select(
        "partition", "offset", *keep, "value", ok.alias("ok"),
        F.when(ok, F.get(f, 0)).alias("id"),
        F.when(ok, ts.cast("bigint")).alias("timestamp"),
        F.when(ok, temp.cast("double")).alias("temperature"),
    )


def parse_sensor_lines(df: DataFrame, id_col: str = "line_id", value: str = "value") -> DataFrame:
    """Typed readings for the lines that parse."""
    return classify_sensor_lines(df, id_col, value).where("ok").select(*SENSOR_COLUMNS)


def classify_season_lines(df: DataFrame, id_col: str = "line_id", value: str = "value") -> DataFrame:
    """Tag each nine-field season line with ``ok`` and its typed fields.

    Valid: at least nine fields; field 4 trimmed is an int; fields 5 to 9
    trimmed are decimal numbers.  Fields 1 to 3 are kept as written.
    """
    f = T.fields(value)
    started = T.trimmed(F.get(f, 3))
    nums = [T.trimmed(F.get(f, i)) for i in range(4, 9)]
    ok = (F.size(f) >= 9) & T.is_integer(started, "int")
    for n in nums:
        ok = ok & T.is_decimal(n)
    ok = F.coalesce(ok, F.lit(False))
    names = ["time", "assists", "steals", "blocks", "scores"]
    return df.select(
        F.col(id_col).alias("line_id"),
        F.col(value).alias("value"),
        ok.alias("ok"),
        F.when(ok, F.get(f, 0)).alias("season"),
        F.when(ok, F.get(f, 1)).alias("player"),
        F.when(ok, F.get(f, 2)).alias("play_num"),
        F.when(ok, started.cast("int")).alias("first_court"),
        *[F.when(ok, n.cast("double")).alias(name) for n, name in zip(nums, names)],
    )


def parse_season_lines(df: DataFrame, id_col: str = "line_id", value: str = "value") -> DataFrame:
    return classify_season_lines(df, id_col, value).where("ok").select(*SEASON_COLUMNS)


def seasons_per_player(seasons: DataFrame) -> DataFrame:
    """Number of recorded (non-null) seasons per player."""
    return seasons.groupBy("player").agg(F.count("season").alias("num"))


def top_k(counts: DataFrame, k: int = 3, key: str = "player", value: str = "num") -> DataFrame:
    """The ``k`` largest counts, descending, ties by key in code-point order.

    Planned as a per-partition top-k plus a final merge of k rows per task
    (TakeOrderedAndProject): no global sort.
    """
    top = counts.orderBy(F.desc(value), F.asc(key)).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("int").alias("rank"),
        key,
        value,
    )
    return ranked
