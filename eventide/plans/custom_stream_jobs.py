"""Named stream jobs built on user-supplied Python functions with state per sensor."""

from __future__ import annotations

from typing import Any, Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.custom_jobs import jump_alert, latest_time_max_temperature
from eventide.session import fresh_folder
from eventide.streaming import custom, history
from eventide.streaming.sources import table_stream

ALERT = "seq long, sensor_id string, temperature double, previous double"


def keyed_reduce_stream(
    spark: SparkSession,
    base: str,
    fn: Callable[[tuple, tuple], tuple] = latest_time_max_temperature,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold each sensor's streamed (event_s, temperature) in order of arrival; one fold per reading."""
    root = fresh_folder(spark, "keyed-reduce")
    readings = table_stream(spark, base, "readings", max_files_per_trigger)
    values = ["event_s", "temperature"]
    custom.run_keyed_reduce(readings, "sensor_id", "seq", fn, values, f"{root}/out", f"{root}/checkpoint")
    return history.read_batches(spark, f"{root}/out")


def keyed_process_stream(
    spark: SparkSession,
    base: str,
    process: Callable[[Any, tuple, dict], Iterable[tuple]] = jump_alert,
    schema: str = ALERT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run a function with its own state per sensor over the reading stream; by default, jump alerts."""
    root = fresh_folder(spark, "keyed-process")
    readings = table_stream(spark, base, "readings", max_files_per_trigger)
    custom.run_keyed_process(readings, "sensor_id", "seq", process, schema, f"{root}/out", f"{root}/checkpoint")
    return history.read_batches(spark, f"{root}/out")


KEYED_REDUCE_STREAM_SQL = """
SELECT seq, sensor_id, event_s,
       CASE WHEN row_number() OVER w = 1 THEN temperature
            ELSE max(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) OVER w END AS temperature
FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""
