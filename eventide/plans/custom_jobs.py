"""Named jobs built on user-supplied Python functions.

Each job plugs a small user function into one of the custom operators; the
functions restate the classic examples (doubling positive quantities,
splitting lines, tagging the task, a rolling maximum, a jump alert with
keyed state, a counting aggregate and a window function).
"""

from __future__ import annotations

import math
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import custom
from eventide.sources import tables


def double_if_positive(q: pd.Series) -> pd.Series:
    """Twice a positive quantity, else zero."""
    return pd.Series(np.where(q > 0, q * 2, 0), dtype="int32")


def is_present(q: pd.Series) -> pd.Series:
    return q.notna()


def udf_scalar(spark: SparkSession, base: str) -> DataFrame:
    """A user predicate keeps orders with a quantity and a user map doubles it."""
    orders = tables.order_events(spark, base).select("seq", "quantity")
    kept = custom.filter_rows(orders, is_present, ["quantity"])
    return custom.map_rows(kept, double_if_positive, ["quantity"], "doubled", "int")


def comma_fields(value: str):
    """Comma-separated fields with trailing empty ones dropped, as (pos, field)."""
    fields = value.split(",")
    while fields and fields[-1] == "" and len(fields) > 1:
        fields.pop()
    if value and not value.strip(","):
        fields = []
    for pos, field in enumerate(fields):
        yield pos, field


def udtf_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """A user table function splits every raw sensor line into its fields."""
    return custom.flat_map(
        tables.sensor_lines(spark, base), comma_fields, ["value"], "pos int, field string", keep=["line_id"]
    )


def _tag_task(batch: pd.DataFrame, task: int) -> pd.DataFrame:
    return batch.assign(task=np.int32(task))


def map_with_context(spark: SparkSession, base: str) -> DataFrame:
    """Each reading's id and temperature with the index of the task that mapped it."""
    readings = tables.readings(spark, base).select("seq", "sensor_id", "temperature")
    return custom.map_with_context(
        readings,
        _tag_task,
        "seq long, sensor_id string, temperature double, task int",
        open_task=lambda ctx: ctx.partitionId(),
    )


def latest_time_max_temperature(acc: tuple, row: tuple) -> tuple:
    """Reduce: the newer row's event time with the higher temperature."""
    best = [t for t in (acc[1], row[1]) if t is not None and not math.isnan(t)]
    return row[0], (max(best) if best else None)


def keyed_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Fold each sensor's readings into (latest event time, highest temperature)."""
    readings = tables.readings(spark, base)
    folded = custom.keyed_reduce(
        readings, "sensor_id", "seq", latest_time_max_temperature, ["event_s", "temperature"],
        associative=True,
    )
    return folded.select(
        "seq", "sensor_id", "event_s",
        F.when(~F.isnan("temperature"), F.col("temperature")).alias("temperature"),
    )


def jump_alert(key: Any, row: Any, state: dict):
    """Keyed process: alert when a reading moved 10 degrees from the previous one."""
    prev = state.get("last")
    cur = row.temperature
    if prev is not None and cur is not None and abs(cur - prev) >= 10.0:
        yield row.seq, key, cur, prev
    state["last"] = cur


def keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """Jump alerts from a per-row function with value state per sensor."""
    return custom.keyed_process(
        tables.readings(spark, base), "sensor_id", "seq", jump_alert,
        "seq long, sensor_id string, temperature double, previous double",
        columns=["seq", "sensor_id", "temperature"],
    )


class CountRows:
    """Incremental count: create, add one per row, merge by sum."""

    def create(self) -> tuple:
        return (0,)

    def add(self, acc: tuple, row: tuple) -> tuple:
        return (acc[0] + 1,)

    def merge(self, a: tuple, b: tuple) -> tuple:
        return (a[0] + b[0],)

    def result(self, acc: tuple) -> tuple:
        return (acc[0],)


def window_udaf(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Readings per sensor and 10-second arrival window from a user aggregate."""
    w = F.window("arrived_at", size)
    windowed = tables.readings(spark, base).select(
        "sensor_id", w.start.alias("window_start"), w.end.alias("window_end")
    )
    return custom.window_aggregate(
        windowed, ["sensor_id", "window_start", "window_end"], [], CountRows(),
        "n long", "count long",
    )


def window_end_and_count(key: tuple, rows: pd.DataFrame):
    """Window function: the key, the window end in epoch ms and the buffered row count."""
    sensor, _, end_ms = key
    yield sensor, int(end_ms), len(rows)


def window_udtf(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Per sensor and 10-second arrival window: end in ms and count, from a window function."""
    windowed = tables.readings(spark, base).select(
        "sensor_id", "seq", *custom.window_bounds_ms("arrived_at", size)
    )
    return custom.window_apply(
        windowed, ["sensor_id", "window_start_ms", "window_end_ms"], window_end_and_count,
        "sensor_id string, window_end_ms long, count long",
    )


UDF_SCALAR_SQL = """
SELECT seq, quantity, CAST(CASE WHEN quantity > 0 THEN 2 * quantity ELSE 0 END AS INTEGER) AS doubled
FROM order_events WHERE quantity IS NOT NULL
"""
