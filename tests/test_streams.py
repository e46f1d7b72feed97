import math
import os
import tempfile

import pytest

from eventide.plans import (
    custom_jobs, custom_stream_jobs, routing_jobs, running_jobs, stream_jobs as jobs, topic_jobs, window_jobs,
)
from eventide.sources.tables import table
from eventide.operators import running
from eventide.streaming import history
from eventide.streaming.sources import folder_stream
from tests.oracle import assert_same, duck_rows
from tests.streams import land, split_table


def test_record_numbers_resume(spark, medium):
    stage, files = split_table(medium, "readings", "seq", 4)
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, ck = (os.path.join(work, d) for d in ("landing", "out", "ck"))
    schema = table(spark, medium, "readings").schema
    land(files[:1], landing)
    jobs.run_record_numbers(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck)
    land(files[1:], landing, start_mtime=1_800_000_000)
    jobs.run_record_numbers(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck)
    got = spark.read.parquet(f"{out}/rows").select("seq", "n")
    assert_same(got, running_jobs.RUNNING_RECORD_COUNT_SQL, medium)


def test_counts_stream_restart(spark, medium):
    stage, files = split_table(medium, "readings", "seq", 3)
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, ck = (os.path.join(work, d) for d in ("landing", "out", "ck"))
    schema = table(spark, medium, "readings").schema
    land(files[:2], landing)
    jobs.run_counts_stream(folder_stream(spark, landing, schema, max_files_per_trigger=1), "sensor_id", out, ck, "rows")
    land(files[2:], landing, start_mtime=1_800_000_000)
    jobs.run_counts_stream(folder_stream(spark, landing, schema, max_files_per_trigger=1), "sensor_id", out, ck, "rows")
    from eventide.streaming.sinks import read_upsert_log
    assert_same(read_upsert_log(spark, out, ["sensor_id"]), routing_jobs.PARTITION_GLOBAL_SQL, medium)


def last_seq(landing, files):
    """The highest seq in the first ``files`` files of a landing folder."""
    import pyarrow.parquet as pq

    path = os.path.join(landing, sorted(os.listdir(landing))[files - 1])
    return max(pq.read_table(path, columns=["seq"]).column("seq").to_pylist())


def test_counts_log_with_whole_batches(spark, medium, monkeypatch):
    """Every second micro-batch writes all keys; readers need only the latest two."""
    from eventide.streaming import sinks

    monkeypatch.setattr(sinks, "WHOLE_EVERY", 2)
    landing, out, ck, _ = _landed(medium, "readings", "seq", 5)
    schema = table(spark, medium, "readings").schema
    jobs.run_counts_stream(folder_stream(spark, landing, schema, max_files_per_trigger=1), "sensor_id", out, ck, "rows")
    current = sinks.read_upsert_log(spark, out, ["sensor_id"])
    assert_same(current, routing_jobs.PARTITION_GLOBAL_SQL, medium)
    whole = spark.read.parquet(f"{out}/batch_id=3")
    assert whole.count() == table(spark, medium, "readings").where(f"seq <= {last_seq(landing, 4)}").select("sensor_id").distinct().count()


def test_coldest_window_stream_equals_batch(spark, medium):
    """Per-row watermark on a stream: any split into batches, with a restart,
    gives the batch job's rows once the input ends."""
    from eventide.plans import window_jobs
    from eventide.streaming import windows as sw

    stage, files = split_table(medium, "readings", "seq", 5)
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, ck = (os.path.join(work, d) for d in ("landing", "out", "ck"))
    schema = table(spark, medium, "readings").schema
    land(files[:2], landing)
    sw.run_coldest_window_stream(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck)
    land(files[2:], landing, start_mtime=1_800_000_000)
    sw.run_coldest_window_stream(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck)
    assert_same(sw.read_results(spark, out), window_jobs.COLDEST_WINDOW_JOB_SQL, medium)


def test_coldest_windows_save_state_before_outputs(spark, monkeypatch):
    """Odd rows, made up for the test, over two micro-batches: the same results as in one table.

    The state is written first, in one pass that stores the classified rows. Outputs read
    them in several branches at a time, each of which would otherwise classify them anew.
    """
    from eventide.operators import lateness
    from eventide.streaming import windows as sw

    nan = math.nan
    rows = [
        (1, "a", 3, 5.0), (2, None, 4, nan), (3, None, 4, 2.0), (4, "a", 31, None), (5, "a", 5, 4.0), (5, "a", 5, 4.0),
        (6, "", 20, nan), (7, None, 6, 1.0), (8, "a", 7, 9.0), (9, "a", 8, 3.0), (10, "b", 95, 0.0), (11, "a", 9, 1.0),
        (12, "b", 31, -0.0), (13, "", 21, 7.0), (14, None, 96, None), (15, "b", 32, -1.0),
    ]
    readings = spark.createDataFrame(rows, "seq long, sensor_id string, event_s long, temperature double")
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, ck = (os.path.join(work, d) for d in ("landing", "out", "ck"))
    written, write = [], history.Memory.write

    def watched(memory, name, table):
        written.append((memory.batch_id, name, os.path.exists(f"{out}/batches/batch_id={memory.batch_id}")))
        write(memory, name, table)

    monkeypatch.setattr(history.Memory, "write", watched)
    for part in ("seq <= 7", "seq > 7"):
        readings.where(part).coalesce(1).write.mode("append").parquet(landing)
        sw.run_coldest_window_stream(folder_stream(spark, landing, readings.schema), out, ck)
    as_text = lambda df: sorted(map(str, df.collect()))
    want = lateness.coldest_window(readings)
    assert as_text(sw.read_results(spark, out).select(*want.columns)) == as_text(want)
    assert {r["kind"] for r in want.collect()} == {"fire", "refire", "late"}
    assert written == [(i, name, False) for i in (0, 1) for name in ("windows", "mark")]


def test_user_keyed_operators_on_streams(spark, medium):
    """User fold and user process with state, across micro-batches and a restart."""
    from eventide.streaming import custom as sc

    alert = "seq long, sensor_id string, temperature double, previous double"
    fold = custom_jobs.latest_time_max_temperature
    runs = (
        (lambda s, o, c: sc.run_keyed_reduce(s, "sensor_id", "seq", fold, ["event_s", "temperature"], o, c),
         custom_stream_jobs.KEYED_REDUCE_STREAM_SQL),
        (lambda s, o, c: sc.run_keyed_process(s, "sensor_id", "seq", custom_jobs.jump_alert, alert, o, c),
         running_jobs.JUMP_ALERTS_SQL),
    )
    for run, sql in runs:
        assert_same(_with_restart(spark, medium, "readings", "seq", run), sql, medium)


def test_fold_that_depends_on_order(spark):
    """A fold that is not associative, and a key that starts with NaN (made up for the test)."""
    from eventide.streaming import custom as sc

    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, ck = (os.path.join(work, d) for d in ("landing", "out", "ck"))
    halve = lambda fold, row: ((fold[0] + row[0]) / 2,)
    for rows in ([(1, "a", 1.0), (2, "a", 2.0), (3, "b", float("nan"))], [(4, "a", 3.0), (5, None, None)]):
        batch = spark.createDataFrame(rows, "seq long, k string, v double")
        batch.coalesce(1).write.mode("append").parquet(landing)
        sc.run_keyed_reduce(folder_stream(spark, landing, batch.schema), "k", "seq", halve, ["v"], out, ck)
    got = {r["seq"]: r["v"] for r in history.read_batches(spark, out).collect()}
    assert math.isnan(got.pop(3))
    assert got == {1: 1.0, 2: 1.5, 4: 2.25, 5: None}


def test_new_rows_of_open_windows_and_records_count(spark, medium):
    """Jobs that keep their own outputs, across micro-batches and a restart."""
    counts = lambda s, o, c: jobs.run_arrival_counts(s, o, c)
    got = _with_restart(spark, medium, "readings", "seq", counts)
    assert_same(got.groupBy("sensor_id", "window_start", "window_end").agg({"count": "sum"}).withColumnRenamed(
        "sum(count)", "count"), window_jobs.TUMBLING_COUNT_SQL, medium)
    got = _with_restart(spark, medium, "sensor_lines", "line_id", jobs.run_landed_maximum, "rows")
    assert_same(got, jobs.LANDED_ROLLING_MAX_SQL, medium)


def test_watermark_of_each_batch(spark, medium):
    rows = _with_restart(spark, medium, "readings", "seq", lambda s, o, c: jobs.run_watermarks(s, o, c, 5), keep_batch=True)
    by_batch = {}
    for r in rows.orderBy("seq").collect():
        by_batch.setdefault(r["batch_id"], []).append(r)
    high = None
    assert sorted(by_batch) == list(range(4))
    for batch in sorted(by_batch):
        assert {r["watermark_ms"] for r in by_batch[batch]} == {None if high is None else high - 5000}
        high = max([r["event_ms"] for r in by_batch[batch]] + [high or 0])


def test_published_topic_alerts(spark, medium):
    sent = []
    topic_jobs.topic_jump_alerts(spark, medium, publish=lambda rows: sent.extend(r["value"] for r in rows.collect()))
    want = duck_rows(medium, topic_jobs.TOPIC_JUMP_ALERTS_SQL)[1]
    assert sorted(sent) == sorted(r[-1] for r in want) and sent


def test_bus_ingest_across_batches_drops_redeliveries(spark, medium):
    """Bus records landed in table order over several micro-batches: copies
    redelivered in later batches are dropped, every record is parsed once."""
    import pyarrow.parquet as pq

    table_rows = pq.read_table(os.path.join(medium, "topic_messages.parquet"))
    stage = tempfile.mkdtemp(prefix="eventide-stage-")
    size = -(-table_rows.num_rows // 4)
    files = []
    for i in range(4):
        path = os.path.join(stage, f"part-{i:03d}.parquet")
        pq.write_table(table_rows.slice(i * size, size), path)
        files.append(path)
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, ck = (os.path.join(work, d) for d in ("landing", "out", "ck"))
    land(files[:2], landing)
    schema = table(spark, medium, "topic_messages").schema

    def run_once():
        jobs.run_bus_ingest(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck)

    run_once()
    land(files[2:], landing, start_mtime=1_800_000_000)
    run_once()
    assert_same(history.read_batches(spark, f"{out}/typed"), jobs.KAFKA_INGEST_READINGS_SQL, medium)


def _with_restart(spark, base, name, order, run, part="", keep_batch=False):
    """Four files, one per micro-batch, and a stop after the second; returns what was written."""
    landing, out, ck, rest = _landed(base, name, order, 4, 2)
    schema = table(spark, base, name).schema
    run(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck)
    land(rest, landing, start_mtime=1_800_000_000)
    run(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck)
    written = spark.read.parquet(os.path.join(out, part))
    return written if keep_batch else written.drop("batch_id")


def _landed(medium, name, order, parts, first=None):
    """The table in ``parts`` files; returns landing, output and checkpoint folders and the files left."""
    _, files = split_table(medium, name, order, parts)
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, ck = (os.path.join(work, d) for d in ("landing", "out", "ck"))
    land(files[:first], landing)
    return landing, out, ck, files[first:] if first else []


HISTORY = [
    ("readings", running.running_sum, history.keep_total("sensor_id", "temperature"), running_jobs.RUNNING_SUM_SQL),
    ("readings", running.rolling_max_record, history.keep_highest("sensor_id", "temperature"), running_jobs.ROLLING_MAX_RECORD_SQL),
    ("readings", running.rolling_max_latest, history.keep_highest("sensor_id", "temperature"), running_jobs.ROLLING_MAX_LATEST_SQL),
    ("readings", running.jump_alerts, history.keep_last("sensor_id"), running_jobs.JUMP_ALERTS_SQL),
    ("readings", running.count_window_avg, history.keep_tail("sensor_id", 10, 2), running_jobs.COUNT_WINDOW_AVG_SQL),
    ("order_events", running.running_total, history.keep_total("category", "quantity"), running_jobs.RUNNING_CATEGORY_TOTAL_SQL),
]


@pytest.mark.parametrize("i", range(len(HISTORY)))
def test_history_carries_over_batches_and_restarts(spark, medium, i):
    """One file per micro-batch, small scan buckets, and a stop after the second file."""
    name, operate, summarise, sql = HISTORY[i]
    landing, out, ck, rest = _landed(medium, name, "seq", 4, 2)
    schema = table(spark, medium, name).schema
    small_buckets = lambda rows: operate(rows, rows_per_bucket=3000)
    whole = lambda stream: stream.withColumn("quantity", stream["quantity"].cast("long")) if "quantity" in stream.columns else stream
    landed = lambda: whole(folder_stream(spark, landing, schema, max_files_per_trigger=1))
    run = lambda: history.run_running(landed(), small_buckets, summarise, out, ck)
    run()
    land(rest, landing, start_mtime=1_800_000_000)
    run()
    assert_same(history.read_batches(spark, out), sql, medium)


def test_lagging_partition_loses_no_records(spark):
    """A partition that runs hours behind, and a copy delivered again (both made up for the test)."""
    hour = lambda h: f"timestamp '2024-03-04 {h:02d}:00:00'"
    rows = lambda *r: spark.sql(" union all ".join(
        f"select 'prose-lines' topic, {p} partition, {o}L offset, 'tide {o}' value, {hour(h)} timestamp" for p, o, h in r
    ))
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing = os.path.join(work, "landing")
    for batch in (rows((0, 1, 9), (0, 2, 10)), rows((1, 1, 3), (1, 2, 4), (0, 2, 10)), rows((1, 3, 5), (0, 3, 11))):
        batch.coalesce(1).write.mode("append").parquet(landing)
        stream = folder_stream(spark, landing, batch.schema, max_files_per_trigger=1)
        jobs.run_topic_words(stream, os.path.join(work, "out"), os.path.join(work, "ck"))
    got = history.read_batches(spark, os.path.join(work, "out")).where("word = 'tide'").collect()
    assert sorted(r["count"] for r in got) == [1, 2, 3, 4, 5, 6]
    assert len({(r["partition"], r["offset"]) for r in got}) == 6


def test_late_rows_correct_streamed_windows(spark, medium):
    """Over many micro-batches, sessions and coldest windows equal the batch jobs'."""
    from eventide.plans import window_jobs

    schema = table(spark, medium, "readings").schema
    for job, sql in ((jobs.run_sessions, window_jobs.SESSION_WINDOW_COUNT_SQL), (jobs.run_coldest, window_jobs.TUMBLING_MIN_BY_SQL)):
        landing, out, ck, _ = _landed(medium, "readings", "seq", 6)
        assert_same(job(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, ck), sql, medium)


def test_too_late_rows_go_to_their_own_output(spark, medium):
    schema = table(spark, medium, "readings").schema
    landing, out, ck, _ = _landed(medium, "readings", "seq", 6)
    stream = folder_stream(spark, landing, schema, max_files_per_trigger=1)
    counted = jobs.run_sessions(stream, out, ck, lateness_s=600).agg({"count": "sum"}).first()[0]
    late = history.read_batches(spark, f"{out}/late").count()
    assert late > 0 and counted + late == table(spark, medium, "readings").count()
