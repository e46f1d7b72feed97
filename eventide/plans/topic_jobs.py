"""Named jobs that publish text to a message-bus topic.

``publish`` receives the rows to send, with their text in ``value``; pass
for instance ``lambda rows: publish_values(rows, servers, topic)`` from
:mod:`eventide.sinks.bus`.  The rows are written to a folder first, and
that table is what the jobs return, with or without a bus.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.render import plain_double, sensor_reading
from eventide.operators import parse
from eventide.operators.running import jumped
from eventide.operators.scan import Agg, running
from eventide.plans.ingest_jobs import INGEST_SENSOR_LINES_SQL
from eventide.plans.stream_jobs import KAFKA_INGEST_READINGS_SQL
from eventide.session import fresh_folder, write_branches
from eventide.sources import tables
from eventide.streaming import history, reorder
from eventide.streaming.sources import table_stream

Publish = Callable[[DataFrame], None]


def _topic(spark: SparkSession, base: str, topic: str, max_files_per_trigger: int | None) -> tuple[DataFrame, list[int]]:
    """A topic's records as a stream, and the numbers of its partitions."""
    stored = tables.topic_messages(spark, base).where(F.col("topic") == topic)
    partitions = [r[0] for r in stored.select("partition").distinct().collect()]
    return table_stream(spark, base, "topic_messages", max_files_per_trigger).where(F.col("topic") == topic), partitions


def run_topic_alerts(
    records: DataFrame,
    out: str,
    checkpoint: str,
    partitions: Iterable[int] = (),
    threshold: float = 10.0,
    publish: Publish | None = None,
    ended: bool = True,
) -> None:
    """Publish an alert when a sensor's temperature on a bus topic moves by ``threshold`` or more.

    ``records`` are those of one topic, for instance from
    :func:`eventide.sources.bus.read_topic`.  They are compared in the order of
    log time over all partitions (see :mod:`eventide.streaming.reorder`).  A
    batch that is repeated after a failure publishes its alerts again.
    """
    order = list(reorder.ORDER)

    def process(batch: DataFrame, memory: history.Memory) -> None:
        tagged = parse.parse_bus_values(batch, ["time"])
        history.write_batch(tagged.where("not ok").select("partition", "offset", "value"), f"{out}/quarantine", memory)
        new = tagged.where("ok").select("id", "temperature", *order, F.lit(True).alias("is_new"))
        rows = memory.read("last", new.schema).unionByName(new)
        last = rows.withColumn("is_new", F.lit(False)).groupBy("id").agg(
            F.max_by(F.struct(*rows.columns[1:-1], "is_new"), F.struct(*order)).alias("row")
        )
        memory.write("last", last.select("id", "row.*"))
        moved = running(rows, "id", order, [Agg("previous", F.col("temperature"), "last", exclusive=True)])
        text = F.concat(
            F.lit("("), "id", F.lit(","), plain_double("temperature"), F.lit(","), plain_double("previous"), F.lit(")")
        )
        alerts = moved.where(F.col("is_new") & jumped(F.col("temperature"), F.col("previous"), threshold))
        columns = ["partition", "offset", "id", "temperature", "previous", text.alias("value")]
        written = history.write_batch(alerts.select(*columns), f"{out}/alerts", memory)
        if publish:
            publish(written)

    reorder.run_in_order(records, process, checkpoint, partitions, ended=ended)


def topic_jump_alerts(
    spark: SparkSession,
    base: str,
    threshold: float = 10.0,
    publish: Publish | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Temperature jumps among the sensor records of a bus topic, each published as text."""
    root = fresh_folder(spark, "topic-alerts")
    records, partitions = _topic(spark, base, "sensor-readings", max_files_per_trigger)
    run_topic_alerts(records, f"{root}/out", f"{root}/checkpoint", partitions, threshold, publish)
    return history.read_batches(spark, f"{root}/out/alerts")


def run_archive(records: DataFrame, out: str, checkpoint: str, partitions: Iterable[int] = (), ended: bool = True) -> None:
    """Append a topic's records to an archive, numbered by log time over all partitions."""
    columns = ["n", "partition", "offset", "key", "value", "timestamp"]
    archive = lambda rows, memory: history.write_batch(rows.select(*columns), out, memory)
    reorder.run_in_order(records, archive, checkpoint, partitions, ended=ended)


def topic_ordered_archive(
    spark: SparkSession,
    base: str,
    topic: str = "sensor-readings",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All records of a bus topic, numbered in one order, so that order-dependent jobs can run again on them."""
    root = fresh_folder(spark, "archive")
    records, partitions = _topic(spark, base, topic, max_files_per_trigger)
    run_archive(records, f"{root}/out", f"{root}/checkpoint", partitions)
    return history.read_batches(spark, f"{root}/out")


def publish_landed_readings(spark: SparkSession, base: str, publish: Publish | None = None) -> DataFrame:
    """Every reading parsed from landed sensor lines as text for a topic; other lines go to a quarantine."""
    tagged = parse.classify_sensor_lines(tables.sensor_lines(spark, base))
    text = F.when(F.col("ok"), sensor_reading("id", "timestamp", "temperature")).otherwise(F.col("value"))
    output = F.when(F.col("ok"), "published").otherwise("quarantine")
    rows = write_branches(tagged.select("line_id", text.alias("value"), output.alias("output")), "readings-text", "output")
    published = rows.where("output = 'published'").select("line_id", "value")
    if publish:
        publish(published)
    return published


# The order of records on the topic, by log time.
_RECORD_TIMES = """
SELECT DISTINCT partition, "offset", timestamp AS logged FROM topic_messages WHERE topic = 'sensor-readings'
"""

# Plain numbers only: DuckDB prints very large and very small ones with an exponent.
TOPIC_JUMP_ALERTS_SQL = f"""
WITH p AS (
  SELECT partition, "offset", id, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY logged, partition, "offset") AS previous
  FROM ({KAFKA_INGEST_READINGS_SQL}) JOIN ({_RECORD_TIMES}) USING (partition, "offset"))
SELECT *, '(' || id || ',' || CAST(temperature AS VARCHAR) || ',' || CAST(previous AS VARCHAR) || ')' AS value
FROM p WHERE NOT isnan(temperature) AND NOT isnan(previous) AND abs(temperature - previous) >= 10
"""

TOPIC_ORDERED_ARCHIVE_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", key, value, timestamp FROM topic_messages WHERE topic = 'sensor-readings'),
t AS (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset") AS logged FROM r)
SELECT row_number() OVER (ORDER BY logged, partition, "offset") AS n, partition, "offset", key, value, timestamp FROM t
"""

PUBLISH_LANDED_READINGS_SQL = f"""
SELECT line_id, 'SensorReading{{id=''' || id || ''', timestamp=' || CAST(timestamp AS VARCHAR) || ', temperature='
       || CASE WHEN isnan(temperature) THEN 'NaN' ELSE CAST(temperature AS VARCHAR) END || '}}' AS value
FROM ({INGEST_SENSOR_LINES_SQL})
"""
