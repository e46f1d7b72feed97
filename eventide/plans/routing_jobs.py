"""Named jobs that project, filter, route and merge readings and orders.

Jobs with several outputs write them in one pass, partitioned by output name
under a fresh folder, and return the union read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.render import sensor_reading
from eventide.operators import partitioning, routing
from eventide.session import fresh_folder, write_branches
from eventide.sinks import console
from eventide.sources import tables


def double_positive(spark: SparkSession, base: str) -> DataFrame:
    """Order quantity doubled when positive, else zero."""
    return routing.double_positive(tables.order_events(spark, base))


def project_id_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Only the id and temperature of each reading (plus seq)."""
    return tables.readings(spark, base).select("seq", "sensor_id", "temperature")


def split_threshold(spark: SparkSession, base: str, threshold: float = 35.0) -> DataFrame:
    """High and low branches written as separate outputs; returns both read back."""
    tagged = routing.split_threshold(tables.readings(spark, base), threshold)
    return write_branches(
        tagged.select("branch", "seq", "sensor_id", "event_s", "temperature"), "threshold-branches", "branch"
    )


def side_output_labels(spark: SparkSession, base: str, threshold: float = 35.0) -> DataFrame:
    """Labelled text per branch, each branch written as its own output."""
    labels = routing.side_output_labels(tables.readings(spark, base), threshold)
    return write_branches(labels, "side-outputs", "branch").select("seq", "line")


def select_where_sensor(spark: SparkSession, base: str, sensor: str = "sensor_1") -> DataFrame:
    """One sensor's id and temperature, as SQL over a registered view."""
    readings = tables.readings(spark, base)
    view = f"readings_{uuid.uuid4().hex}"
    readings.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT seq, sensor_id, temperature FROM {view} WHERE sensor_id = :sensor",
        args={"sensor": sensor},
    )


def select_where_sensor_fluent(spark: SparkSession, base: str, sensor: str = "sensor_1") -> DataFrame:
    """The same selection in fluent form."""
    return (
        tables.readings(spark, base)
        .select("seq", "sensor_id", "temperature")
        .where(F.col("sensor_id") == sensor)
    )


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """High and low branches merged back, keeping duplicates; one pass, as both come from one table."""
    return routing.split_threshold(tables.readings(spark, base)).select("seq", "sensor_id", "event_s", "temperature")


def status_co_map(spark: SparkSession, base: str) -> DataFrame:
    """A warning for each reading of the high branch and a normal status for the low one, in one pass."""
    return routing.status_by_branch(routing.split_threshold(tables.readings(spark, base)))


def sink_console_lines(spark: SparkSession, base: str, label: str = "") -> DataFrame:
    """Print every reading as a labelled line; returns seq and the printed line."""
    lines = tables.readings(spark, base).select(
        "seq", console.labelled(sensor_reading(), label).alias("line")
    )
    console.print_lines(lines)
    return lines


def partition_by_key(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Readings placed so that each sensor's rows share one partition."""
    return partitioning.by_key(tables.readings(spark, base), "sensor_id", partitions)


def partition_shuffle(spark: SparkSession, base: str, partitions: int = 4) -> DataFrame:
    """Readings spread round robin over ``partitions`` partitions."""
    return partitioning.shuffle(tables.readings(spark, base), partitions)


def partition_global(spark: SparkSession, base: str) -> DataFrame:
    """Rows per sensor gathered into one partition and written as one file."""
    out = fresh_folder(spark, "rows-per-sensor")
    counts = tables.readings(spark, base).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("rows"))
    partitioning.gather(counts).write.parquet(out)
    return spark.read.parquet(out)


_NUMERIC = "temperature IS NOT NULL AND NOT isnan(temperature)"

DOUBLE_POSITIVE_SQL = """
SELECT seq, quantity,
       CAST(CASE WHEN quantity > 0 THEN 2 * quantity WHEN quantity IS NOT NULL THEN 0 END AS INTEGER)
         AS doubled
FROM order_events
"""

PROJECT_ID_TEMPERATURE_SQL = "SELECT seq, sensor_id, temperature FROM readings"

SPLIT_THRESHOLD_SQL = f"""
SELECT CASE WHEN temperature > 35 THEN 'high' ELSE 'low' END AS branch, seq, sensor_id, event_s, temperature
FROM readings WHERE {_NUMERIC}
"""

SIDE_OUTPUT_LABELS_SQL = f"""
SELECT seq, CASE WHEN temperature > 35 THEN 'high-' ELSE 'low-' END
       || 'SensorReading{{id=''' || sensor_id || ''', timestamp=' || CAST(event_s AS VARCHAR)
       || ', temperature=' || CAST(temperature AS VARCHAR) || '}}' AS line
FROM readings WHERE {_NUMERIC}
"""

SELECT_WHERE_SENSOR_SQL = """
SELECT seq, sensor_id, temperature FROM readings WHERE sensor_id = 'sensor_1'
"""

UNION_ALL_SQL = f"SELECT seq, sensor_id, event_s, temperature FROM readings WHERE {_NUMERIC}"

STATUS_CO_MAP_SQL = f"""
SELECT seq, sensor_id, temperature,
       CASE WHEN temperature > 35 THEN 'high temp warning' ELSE 'normal' END AS status
FROM readings WHERE {_NUMERIC}
"""

SINK_CONSOLE_LINES_SQL = """
SELECT seq, 'SensorReading{id=''' || sensor_id || ''', timestamp=' || CAST(event_s AS VARCHAR)
       || ', temperature=' || CASE WHEN temperature IS NULL THEN 'null'
                                   WHEN isnan(temperature) THEN 'NaN'
                                   ELSE CAST(temperature AS VARCHAR) END || '}' AS line
FROM readings
"""

PARTITION_ROWS_SQL = "SELECT seq, sensor_id, event_s, temperature, arrived_at FROM readings"

PARTITION_GLOBAL_SQL = "SELECT sensor_id, count(*) AS rows FROM readings GROUP BY sensor_id"
