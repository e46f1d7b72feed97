"""Named Structured Streaming jobs.

Each job streams a table (or a landing folder) through a streaming operator
into a sink that survives restarts, runs until the available input is
processed (``availableNow``), and returns what the sink holds.
``max_files_per_trigger`` caps the files per micro-batch, which bounds how
many rows of one key a state function sees at once.  Checkpoints
and outputs live under fresh folders of the session's checkpoint root;
``run_*`` functions take explicit folders so a job can be stopped and
restarted on the same checkpoint.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import text as T
from eventide.operators import parse
from eventide.operators import running as running_ops
from eventide.operators.running import running_record_count as number_rows
from eventide.plans import sql_text
from eventide.plans.ingest_jobs import INGEST_SENSOR_LINES_SQL
from eventide.session import fresh_folder
from eventide.sinks.files import tuple_line
from eventide.streaming import history
from eventide.streaming import sinks
from eventide.streaming import windows as sw
from eventide.streaming.sources import table_stream


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def run_append(stream: DataFrame, out: str, checkpoint: str, partition_by=()) -> None:
    """Append a streaming result to files until the available input is done."""
    sinks.run(sinks.append_files(stream, out, checkpoint, partition_by))


def _appended(spark: SparkSession, name: str, stream: DataFrame, partition_by=()) -> DataFrame:
    out, checkpoint = _folders(spark, name)
    run_append(stream, out, checkpoint, partition_by)
    return spark.read.schema(stream.schema).parquet(out)


def _readings(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = table_stream(spark, base, "readings", max_files_per_trigger)
    return stream.select("seq", "sensor_id", "event_s", "temperature")


def _running(spark: SparkSession, name: str, stream: DataFrame, operate, summarise) -> DataFrame:
    out, checkpoint = _folders(spark, name)
    history.run_running(stream, operate, summarise, out, checkpoint)
    return history.read_batches(spark, out)


def running_sum_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per sensor, for every reading of the stream, its temperature sum so far."""
    readings = _readings(spark, base, max_files_per_trigger)
    return _running(spark, "running-sum", readings, running_ops.running_sum, history.keep_total("sensor_id", "temperature"))


def rolling_max_record_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per sensor, for every reading of the stream, the record holding its maximum."""
    readings = _readings(spark, base, max_files_per_trigger)
    return _running(
        spark, "rolling-max", readings, running_ops.rolling_max_record, history.keep_highest("sensor_id", "temperature")
    )


def rolling_max_latest_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per sensor, for every reading of the stream, the running maximum with the reading's own event_s."""
    readings = _readings(spark, base, max_files_per_trigger)
    highest = history.keep_highest("sensor_id", "temperature")
    return _running(spark, "rolling-max-latest", readings, running_ops.rolling_max_latest, highest)


def running_avg_every_third_stream(
    spark: SparkSession,
    base: str,
    n: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """On every third reading of a sensor in the stream, the mean of all its temperatures so far."""
    tallied = running_ops.tally(_readings(spark, base, max_files_per_trigger))
    means = lambda rows: running_ops.mean_every_n(rows, n)
    return _running(spark, "running-mean", tallied, means, history.keep_total("sensor_id", "rows", "numbers", "total"))


def jump_alert_stream(
    spark: SparkSession,
    base: str,
    threshold: float = 10.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Jump alerts over the reading stream."""
    readings = _readings(spark, base, max_files_per_trigger)
    alerts = lambda rows: running_ops.jump_alerts(rows, threshold)
    return _running(spark, "jump-alerts", readings, alerts, history.keep_last("sensor_id"))


def count_window_avg_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every second reading of a sensor, the mean of its last ten, over the stream."""
    readings = _readings(spark, base, max_files_per_trigger)
    return _running(spark, "count-window", readings, running_ops.count_window_avg, history.keep_tail("sensor_id", 10, 2))


def running_category_total_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running quantity per category over the order stream, one row per order."""
    orders = table_stream(spark, base, "order_events", max_files_per_trigger)
    orders = orders.select("seq", "category", F.col("quantity").cast("long").alias("quantity"))
    return _running(spark, "category-total", orders, running_ops.running_total, history.keep_total("category", "quantity"))


def run_landed_maximum(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse landed sensor lines; every reading gets the record that first reached its sensor's maximum."""
    highest = lambda rows: running_ops.rolling_max_record(rows, "id", "line_id", carry=["timestamp"])
    summary = history.keep_highest("id", "temperature", "line_id")

    def process(batch: DataFrame, memory: history.Memory) -> None:
        tagged = parse.classify_sensor_lines(batch)
        history.write_batch(tagged.where("not ok").select("line_id", "value"), f"{out}/quarantine", memory)
        typed = tagged.where("ok").select(*parse.SENSOR_COLUMNS)
        history.write_batch(history.advance(typed, memory, highest, summary, "line_id"), f"{out}/rows", memory)

    history.run_batches(lines, process, checkpoint)


def landed_rolling_max(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """For every reading in landed sensor lines, the record that first reached its sensor's maximum so far."""
    out, checkpoint = _folders(spark, "landed-maximum")
    run_landed_maximum(table_stream(spark, base, "sensor_lines", max_files_per_trigger), out, checkpoint)
    return history.read_batches(spark, f"{out}/rows")


def run_arrival_counts(readings: DataFrame, out: str, checkpoint: str, size_s: int = 10) -> DataFrame:
    """Readings per sensor and window of arrival time.

    Each micro-batch adds what it holds of every window, so windows stay open
    for rows that come in any later one.
    """
    window = F.window("arrived_at", f"{size_s} seconds")
    keys = ["sensor_id", "window_start", "window_end"]

    def process(batch: DataFrame, memory: history.Memory) -> None:
        rows = batch.select("sensor_id", window.start.alias("window_start"), window.end.alias("window_end"))
        history.write_batch(rows.groupBy(*keys).count(), out, memory)

    history.run_batches(readings, process, checkpoint)
    return history.read_batches(readings.sparkSession, out).groupBy(*keys).agg(F.sum("count").alias("count"))


def tumbling_count_stream(
    spark: SparkSession,
    base: str,
    size_s: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Readings per sensor per 10 seconds of arrival time, over the reading stream."""
    out, checkpoint = _folders(spark, "arrival-counts")
    return run_arrival_counts(table_stream(spark, base, "readings", max_files_per_trigger), out, checkpoint, size_s)


def run_watermarks(readings: DataFrame, out: str, checkpoint: str, delay_s: int = 0) -> DataFrame:
    """The watermark that each reading's micro-batch ran under.

    It trails the highest event time of all earlier micro-batches by
    ``delay_s`` and is null in the first.
    """

    def process(batch: DataFrame, memory: history.Memory) -> None:
        mark = memory.read("mark", "high long")
        high = (mark.first() or [None])[0]
        watermark = (F.lit(high).cast("long") - delay_s) * 1000
        rows = batch.select("seq", (F.col("event_s") * 1000).alias("event_ms"), watermark.alias("watermark_ms"))
        history.write_batch(rows, out, memory)
        memory.write("mark", mark.unionByName(batch.select(F.col("event_s").alias("high"))).agg(F.max("high").alias("high")))

    history.run_batches(readings, process, checkpoint)
    columns = "seq long, event_ms long, batch_id long, watermark_ms long"
    return readings.sparkSession.read.schema(columns).parquet(out).select("seq", "event_ms", "batch_id", "watermark_ms")


def run_topic_words(records: DataFrame, out: str, checkpoint: str, topic: str = "prose-lines") -> None:
    """Count the words of a bus topic's records as they arrive, each record once."""
    order = ["micros", "partition", "offset"]

    def process(batch: DataFrame, memory: history.Memory) -> None:
        fresh = history.fresh_records(batch.where(F.col("topic") == topic), memory)
        lines = fresh.where("value is not null").withColumn("micros", F.unix_micros("timestamp"))
        history.write_batch(history.count_words(lines, order, memory).drop("micros"), out, memory)

    history.run_batches(records, process, checkpoint)


def word_count_topic_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word counts over prose records arriving on a bus topic."""
    out, checkpoint = _folders(spark, "topic-words")
    run_topic_words(table_stream(spark, base, "topic_messages", max_files_per_trigger), out, checkpoint)
    return history.read_batches(spark, out)


def run_sessions(readings: DataFrame, out: str, checkpoint: str, gap_s: int = 30, lateness_s: int = 172_800) -> DataFrame:
    """Sessions of streamed readings; rows up to ``lateness_s`` late still extend or join them."""
    single = lambda rows: rows.select(
        "sensor_id", F.col("event_s").alias("start"), F.col("event_s").alias("last"), F.lit(1).cast("long").alias("count")
    )
    merge = lambda spans: history.merge_sessions(spans, gap_s)
    found = history.run_windows(readings, single, merge, out, checkpoint, gap_s, lateness_s)
    return found.select(
        "sensor_id",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds(F.col("last") + gap_s).alias("session_end"),
        "count",
    )


def session_window_stream(
    spark: SparkSession,
    base: str,
    gap_s: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Event-time sessions per sensor over the reading stream, closed by the watermark."""
    out, checkpoint = _folders(spark, "sessions")
    return run_sessions(table_stream(spark, base, "readings", max_files_per_trigger), out, checkpoint, gap_s)


def run_coldest(readings: DataFrame, out: str, checkpoint: str, size_s: int = 15, lateness_s: int = 172_800) -> DataFrame:
    """Coldest reading per sensor and window of a stream; rows up to ``lateness_s`` late still count."""
    start = F.col("event_s") - F.pmod("event_s", F.lit(size_s))
    numbers = lambda rows: rows.where("temperature is not null and not isnan(temperature)").select(
        "sensor_id", start.alias("start"), (start + size_s).alias("last"), "seq", "event_s", "temperature"
    )
    found = history.run_windows(readings, numbers, history.coldest_rows, out, checkpoint, 0, lateness_s)
    return found.select(
        "sensor_id",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds("last").alias("window_end"),
        "seq", "event_s", "temperature",
    )


def tumbling_min_by_stream(
    spark: SparkSession,
    base: str,
    size_s: int = 15,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Coldest reading per sensor and event-time window over the reading stream, late rows included."""
    out, checkpoint = _folders(spark, "coldest-per-window")
    return run_coldest(table_stream(spark, base, "readings", max_files_per_trigger), out, checkpoint, size_s)


def late_rows_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Readings that come more than a minute after their window closed, over the reading stream.

    The live window results go to their own output of the same run.
    """
    return coldest_window_job(spark, base, max_files_per_trigger).where("kind = 'late'").select(
        "seq", "sensor_id", "event_s", "temperature", "window_start"
    )


def coldest_window_job(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Coldest reading per sensor and 15 s window over the reading stream, with a
    per-row watermark, one minute of allowed lateness, late rows in their own
    output and the open windows flushed at the end of the input."""
    out, checkpoint = _folders(spark, "coldest-window-stream")
    sw.run_coldest_window_stream(table_stream(spark, base, "readings", max_files_per_trigger), out, checkpoint)
    return sw.read_results(spark, out)


def _split_output(tagged: DataFrame) -> DataFrame:
    return tagged.withColumn("output", F.when(F.col("ok"), "typed").otherwise("quarantine"))


def run_ingest_sensor_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse landed sensor lines; typed rows and quarantine land under ``out``."""
    tagged = _split_output(parse.classify_sensor_lines(lines))
    run_append(tagged.select("output", "line_id", "id", "timestamp", "temperature",
                             F.when(~F.col("ok"), F.col("value")).alias("value")),
               out, checkpoint, ["output"])


def ingest_sensor_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continuously parse landed sensor lines; returns the typed rows."""
    out, checkpoint = _folders(spark, "sensor-stream")
    run_ingest_sensor_stream(table_stream(spark, base, "sensor_lines", max_files_per_trigger), out, checkpoint)
    schema = "line_id long, id string, timestamp long, temperature double, value string, output string"
    return spark.read.schema(schema).parquet(out).where("output = 'typed'").select("line_id", "id", "timestamp", "temperature")


def sql_stream_filter_job(
    spark: SparkSession,
    base: str,
    sensor: str = "sensor_1",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parsed sensor lines registered as a view and filtered by SQL as they arrive.

    Failing lines go to the quarantine output and never reach the query.
    """
    tagged = parse.classify_sensor_lines(table_stream(spark, base, "sensor_lines", max_files_per_trigger))
    view = f"sensor_lines_{uuid.uuid4().hex}"
    tagged.where("ok").select("line_id", "id", "timestamp", "temperature").createOrReplaceTempView(view)
    selected = spark.sql(
        f"SELECT line_id, id, temperature FROM {view} WHERE id = :sensor", args={"sensor": sensor}
    )
    quarantine = tagged.where(~F.col("ok")).select(
        "line_id", F.lit(None).cast("string").alias("id"), F.lit(None).cast("double").alias("temperature"),
        "value", F.lit("quarantine").alias("output"),
    )
    both = selected.select("line_id", "id", "temperature", F.lit(None).cast("string").alias("value"),
                           F.lit("result").alias("output")).unionByName(quarantine)
    return _appended(spark, "sql-filter", both, ["output"]).where("output = 'result'").select(
        "line_id", "id", "temperature"
    )


def run_bus_ingest(records: DataFrame, out: str, checkpoint: str, topic: str = "sensor-readings") -> None:
    """Parse a bus topic's records as they arrive, each once; typed rows and failures land apart.

    ``records`` may come from :func:`eventide.sources.bus.read_topic`.
    """

    def process(batch: DataFrame, memory: history.Memory) -> None:
        tagged = parse.parse_bus_values(history.fresh_records(batch.where(F.col("topic") == topic), memory))
        typed = tagged.where("ok").select("partition", "offset", "id", "timestamp", "temperature")
        history.write_batch(typed, f"{out}/typed", memory)
        history.write_batch(tagged.where("not ok").select("partition", "offset", "value"), f"{out}/quarantine", memory)

    history.run_batches(records, process, checkpoint)


def run_bus_relay(
    records: DataFrame,
    out: str,
    checkpoint: str,
    topic: str = "sensor-readings",
    publish: Callable[[DataFrame], None] | None = None,
) -> None:
    """Pass on every non-null value of a bus topic unchanged, each record once.

    ``publish`` sends the ``value`` column of each batch on, after the batch has been written
    under ``out``.  A batch that is repeated after a failure is published again.
    """

    def process(batch: DataFrame, memory: history.Memory) -> None:
        fresh = history.fresh_records(batch.where(F.col("topic") == topic), memory).where("value is not null")
        names = {"source_partition": "partition", "source_offset": "offset", "value": "value"}
        written = history.write_batch(fresh.select(*[F.col(c).alias(n) for n, c in names.items()]), out, memory)
        if publish:
            publish(written)

    history.run_batches(records, process, checkpoint)


def kafka_ingest_readings(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed readings from the sensor topic, each bus record once.

    The table of bus records stands in for the topic; the same operator runs
    on :func:`eventide.sources.bus.read_topic`.
    """
    out, checkpoint = _folders(spark, "bus-readings")
    run_bus_ingest(table_stream(spark, base, "topic_messages", max_files_per_trigger), out, checkpoint)
    return history.read_batches(spark, f"{out}/typed")


def kafka_topic_relay(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
    publish: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Relay every non-null sensor value unchanged to an output topic.

    The relayed records are also kept in a folder, labelled with their source
    partition and offset, and returned.  To send them to a topic, pass for instance
    ``lambda rows: publish_values(rows, servers, topic)`` from :mod:`eventide.sinks.bus`.
    """
    out, checkpoint = _folders(spark, "relay")
    run_bus_relay(table_stream(spark, base, "topic_messages", max_files_per_trigger), out, checkpoint, publish=publish)
    return history.read_batches(spark, out)


def run_counts_stream(stream: DataFrame, key: str, out: str, checkpoint: str, name: str) -> None:
    """Keep per-key row counts current in an upsert log after every micro-batch."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    sinks.run(sinks.upsert_log(counts, out, checkpoint, [key]))


def word_count_stream(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Word counts over streamed prose lines, current after every micro-batch."""
    out, checkpoint = _folders(spark, "word-count-stream")
    lines = table_stream(spark, base, "text_lines", max_files_per_trigger)
    words = lines.select(F.explode(T.tokens("value")).alias("word"))
    run_counts_stream(words, "word", out, checkpoint, "count")
    return sinks.read_upsert_log(spark, out, ["word"])


def stream_resume_after_stop(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows per sensor over the reading stream, kept in a durable restartable sink."""
    out, checkpoint = _folders(spark, "resume")
    run_counts_stream(table_stream(spark, base, "readings", max_files_per_trigger), "sensor_id", out, checkpoint, "rows")
    return sinks.read_upsert_log(spark, out, ["sensor_id"])


def run_word_occurrences_to_text(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Running word counts written both as rows and as ``(word,count)`` text lines.

    Each micro-batch is computed once, kept while both outputs are written
    under its batch id, and rewritten whole if the batch is replayed.
    """

    def process(batch: DataFrame, memory: history.Memory) -> None:
        counted = history.count_words(batch, ["line_id"], memory).persist()
        try:
            history.write_batch(counted, f"{out}/rows", memory)
            lines_out = counted.select(tuple_line("word", "count").alias("value"))
            lines_out.write.mode("overwrite").text(f"{out}/text/batch_id={memory.batch_id}")
        finally:
            counted.unpersist()

    history.run_batches(lines, process, checkpoint)


def running_word_count_to_text(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streamed word occurrences with counts so far, also written as text lines."""
    out, checkpoint = _folders(spark, "word-text")
    run_word_occurrences_to_text(table_stream(spark, base, "text_lines", max_files_per_trigger), out, checkpoint)
    return spark.read.parquet(f"{out}/rows").select("line_id", "pos", "word", "count")


def run_record_numbers(stream: DataFrame, out: str, checkpoint: str, order: str = "seq") -> None:
    """Number streamed rows 1, 2, 3 ... across micro-batches and restarts.

    The count so far lies in the checkpoint, so a restart continues the
    numbering wherever the output goes, and a repeated batch gets the same numbers.
    """

    def process(batch: DataFrame, memory: history.Memory) -> None:
        done = (memory.read("count", "rows long").first() or [0])[0]
        numbered = number_rows(batch.select(order), order).select(order, (F.col("n") + F.lit(done)).alias("n"))
        history.write_batch(numbered, f"{out}/rows", memory)
        memory.write("count", batch.agg((F.count("*") + F.lit(done)).alias("rows")))

    history.run_batches(stream, process, checkpoint)


def running_record_count(
    spark: SparkSession,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Number every reading over the whole stream, resuming from saved counts."""
    out, checkpoint = _folders(spark, "record-count")
    run_record_numbers(table_stream(spark, base, "readings", max_files_per_trigger), out, checkpoint)
    return spark.read.parquet(f"{out}/rows").select("seq", "n")


_TOKENS = sql_text.TOKENS

WORD_COUNT_TOPIC_STREAM_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", value, timestamp FROM topic_messages
           WHERE topic = 'prose-lines' AND value IS NOT NULL),
t AS (SELECT partition, "offset", timestamp, {_TOKENS} AS toks FROM r),
o AS (SELECT partition, "offset", timestamp, CAST(unnest(range(len(toks))) AS INTEGER) AS pos,
             unnest(toks) AS word FROM t WHERE len(toks) > 0)
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", pos
                      ROWS UNBOUNDED PRECEDING) AS count
FROM o
"""

_TRIM = sql_text.TRIM
_FIELDS = sql_text.FIELDS

KAFKA_INGEST_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT partition, "offset", value FROM topic_messages
           WHERE topic = 'sensor-readings' AND value IS NOT NULL),
s AS (SELECT partition, "offset", {_FIELDS} AS f FROM r),
v AS (SELECT partition, "offset", f, {_TRIM.format(x='f[2]')} AS ts, {_TRIM.format(x='f[3]')} AS temp
      FROM s WHERE len(f) >= 3)
SELECT partition, "offset", f[1] AS id, CAST(ts AS BIGINT) AS timestamp, CAST(temp AS DOUBLE) AS temperature
FROM v
WHERE {sql_text.INTEGER.format(x='ts')} AND TRY_CAST(ts AS BIGINT) IS NOT NULL
  AND ({sql_text.DECIMAL.format(x='temp')} OR temp = 'NaN')
"""

KAFKA_TOPIC_RELAY_SQL = """
SELECT DISTINCT partition AS source_partition, "offset" AS source_offset, value
FROM topic_messages WHERE topic = 'sensor-readings' AND value IS NOT NULL
"""

LANDED_ROLLING_MAX_SQL = f"""
WITH best AS (
  SELECT line_id, id,
         max(CASE WHEN NOT isnan(temperature)
                  THEN struct_pack(t := temperature, nl := -line_id, l := line_id, ts := timestamp) END)
           OVER (PARTITION BY id ORDER BY line_id) AS b
  FROM ({INGEST_SENSOR_LINES_SQL}))
SELECT line_id, id, b.l AS max_line_id, b.ts AS max_timestamp, b.t AS max_temperature FROM best
"""

SQL_STREAM_FILTER_JOB_SQL = f"""
SELECT line_id, id, temperature FROM ({INGEST_SENSOR_LINES_SQL}) WHERE id = 'sensor_1'
"""
