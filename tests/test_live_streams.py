"""Jobs over the passing of time and user aggregates: against SQL, in one micro-batch and in many.

Topics, readings and aggregates made by hand are invented for the tests.
"""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import user_windows
from eventide.operators.leaderboard import leader_changes
from eventide.plans import live_jobs, running_jobs, topic_jobs, user_window_jobs as user_jobs, window_jobs
from eventide.plans.custom_jobs import CountRows
from eventide.sources import tables
from eventide.streaming import history, live
from eventide.streaming.reorder import run_in_order
from eventide.streaming.sources import folder_stream
from tests.oracle import assert_same
from tests.streams import land, split_table

JOBS = [
    (topic_jobs.topic_ordered_archive, topic_jobs.TOPIC_ORDERED_ARCHIVE_SQL),
    (user_jobs.sliding_aggregate, user_jobs.SLIDING_AGGREGATE_SQL),
    (user_jobs.count_window_aggregate, user_jobs.COUNT_WINDOW_AGGREGATE_SQL),
    (user_jobs.landed_session_aggregate, user_jobs.LANDED_SESSION_AGGREGATE_SQL),
    (live_jobs.silent_sensor_alerts, live_jobs.SILENT_SENSOR_ALERTS_SQL),
    (live_jobs.drop_redelivered_readings, live_jobs.DROP_REDELIVERED_READINGS_SQL),
    (live_jobs.live_window_completeness, live_jobs.LIVE_WINDOW_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, medium, odd, job, sql):
    for base in (medium, odd):
        assert_same(job(spark, base), sql, base)


def with_restart(spark, base, name, order, run):
    """Five files, one per micro-batch, and a stop after the second; returns what the last run returned, and its output folder."""
    _, files = split_table(base, name, order, 5)
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, checkpoint = (os.path.join(work, d) for d in ("landing", "out", "checkpoint"))
    schema = tables.table(spark, base, name).schema
    for part, at in ((files[:2], 1_700_000_000), (files[2:], 1_800_000_000)):
        land(part, landing, at)
        result = run(folder_stream(spark, landing, schema, max_files_per_trigger=1), out, checkpoint)
    return result, out


def test_sessions_and_live_jobs_over_batches(spark, medium):
    got, _ = with_restart(spark, medium, "sensor_lines", "line_id", user_jobs.run_landed_sessions)
    assert_same(got, user_jobs.LANDED_SESSION_AGGREGATE_SQL, medium)
    got, _ = with_restart(spark, medium, "readings", "seq", live.run_window_completeness)
    assert_same(got, live_jobs.LIVE_WINDOW_COMPLETENESS_SQL, medium)
    _, out = with_restart(spark, medium, "readings", "seq", live.run_silences)
    assert_same(history.read_batches(spark, out), live_jobs.SILENT_SENSOR_ALERTS_SQL, medium)
    _, out = with_restart(spark, medium, "readings", "seq", live.run_drop_copies)
    assert_same(history.read_batches(spark, f"{out}/kept"), live_jobs.DROP_REDELIVERED_READINGS_SQL, medium)
    both = history.read_batches(spark, f"{out}/kept").unionByName(history.read_batches(spark, f"{out}/copies"))
    assert both.exceptAll(tables.readings(spark, medium)).count() == 0 and both.count() == tables.readings(spark, medium).count()


def test_windows_close_without_their_own_sensor(spark):
    """Sensor b only moves the clock on; a's window closes in that micro-batch."""
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, checkpoint = (os.path.join(work, d) for d in ("landing", "out", "checkpoint"))
    closed = []
    for row in ("1L seq, 'a' sensor_id, 3L event_s", "2L seq, 'b' sensor_id, 14L event_s", "3L seq, 'b' sensor_id, 15L event_s"):
        batch = spark.sql(f"select {row}, double(1) temperature, timestamp_seconds(9) arrived_at")
        batch.coalesce(1).write.mode("append").parquet(landing)
        live.run_window_completeness(folder_stream(spark, landing, batch.schema), out, checkpoint)
        closed.append(sorted((r["sensor_id"], r["closed_seq"]) for r in history.read_batches(spark, f"{out}/closed").collect()))
    assert closed == [[], [], [("a", 3), ("b", 3)]]


def test_old_readings_are_forgotten_before_grouping(spark, monkeypatch):
    """Odd readings, made up for the test, over two micro-batches; the state is grouped from recent ones only."""
    nan, schema = math.nan, "seq long, sensor_id string, event_s long, temperature double, arrived_s long"
    rows = [
        (1, "a", 1, 0.0, 0), (2, "a", 1, -0.0, 600), (3, None, 1, nan, 610), (4, "b", 2, None, 620), (4, "b", 2, None, 620),
        (5, "a", 1, 0.0, 1300), (6, "c", 3, 1.0, None), (7, "d", 4, 1.0, 1400),
        (8, None, 1, nan, 1211), (9, "a", 1, -0.0, 1900), (10, "c", 3, 1.0, 1900), (11, "d", 4, 1.0, 2001), (12, "b", 2, None, 2002),
        (13, "d", 4, 1.0, 2600),
    ]
    readings = spark.createDataFrame(rows, schema).withColumn("arrived_at", F.timestamp_seconds("arrived_s")).drop("arrived_s")
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, checkpoint = (os.path.join(work, d) for d in ("landing", "out", "checkpoint"))
    plans, write = [], history.Memory.write

    def watched(memory, name, table):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0])
        write(memory, name, table)

    monkeypatch.setattr(history.Memory, "write", watched)
    for part in ("seq <= 7", "seq > 7"):
        readings.where(part).coalesce(1).write.mode("append").parquet(landing)
        live.run_drop_copies(folder_stream(spark, landing, readings.schema), out, checkpoint)
    seqs = lambda name: sorted(r["seq"] for r in history.read_batches(spark, f"{out}/{name}").collect())
    assert seqs("kept") == [1, 3, 4, 5, 6, 7, 8, 10, 11, 12]
    assert seqs("copies") == [2, 4, 9, 13]
    assert all(0 <= plan.find("Aggregate") < plan.find("Filter") for plan in plans), plans


def topic_batches(spark, base, splits):
    """The sensor topic's records with the micro-batch they come in; partition 0 only comes in the last one."""
    rows = tables.topic_messages(spark, base).where("topic = 'sensor-readings'")
    part = F.ntile(splits).over(Window.partitionBy("partition").orderBy("offset")) - 1
    return rows.withColumn("batch", F.when(F.col("partition") == 0, splits - 1).otherwise(part))


@pytest.mark.parametrize("splits", [1, 4])
def test_lagging_partition_changes_nothing(spark, medium, splits):
    """Alerts and archive are the same in one micro-batch and in several, with one partition far behind and a restart."""
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, checkpoint = (os.path.join(work, d) for d in ("landing", "out", "checkpoint"))
    rows = topic_batches(spark, medium, splits).persist()
    partitions = [r[0] for r in rows.select("partition").distinct().collect()]
    schema = tables.topic_messages(spark, medium).schema
    written = {}
    for i in range(splits):
        rows.where(F.col("batch") == i).select(*schema.names).coalesce(1).write.mode("append").parquet(landing)
        stream = folder_stream(spark, landing, schema, max_files_per_trigger=1)
        ended = i == splits - 1
        topic_jobs.run_topic_alerts(stream, f"{out}/alerts", f"{checkpoint}/alerts", partitions, ended=ended)
        topic_jobs.run_archive(stream, f"{out}/archive", f"{checkpoint}/archive", partitions, ended=ended)
        archive = {r["n"]: (r["partition"], r["offset"]) for r in history.read_batches(spark, f"{out}/archive").collect()}
        assert written.items() <= archive.items()
        written = archive
    assert_same(history.read_batches(spark, f"{out}/alerts/alerts"), topic_jobs.TOPIC_JUMP_ALERTS_SQL, medium)
    assert_same(history.read_batches(spark, f"{out}/archive"), topic_jobs.TOPIC_ORDERED_ARCHIVE_SQL, medium)


def test_idle_partition_stops_holding_back(spark):
    work = tempfile.mkdtemp(prefix="eventide-run-")
    landing, out, checkpoint = (os.path.join(work, d) for d in ("landing", "out", "checkpoint"))
    released = []
    keep = lambda rows, memory: released.append(sorted((r["partition"], r["offset"]) for r in rows.collect()))
    for i, partition in enumerate((0, 1, 1, 1, 1)):
        batch = spark.sql(f"select 't' topic, {partition} partition, {i}L offset, '' key, '' value, timestamp_seconds({i}) timestamp")
        batch.coalesce(1).write.mode("append").parquet(landing)
        run_in_order(folder_stream(spark, landing, batch.schema), keep, checkpoint, [0, 1], idle_batches=3, ended=False)
    assert released == [[], [], [], [(0, 0), (1, 1), (1, 2)], [(1, 3)]]


class Joined:
    """Keeps the order of its rows: seq numbers, written one after another."""

    def create(self):
        return ("",)

    def add(self, acc, row):
        return (acc[0] + f"{int(row[0])},",)

    def merge(self, a, b):
        return (a[0] + b[0],)

    def result(self, acc):
        return acc


@pytest.mark.parametrize("size, slide, block", [(10, 2, 2_000_000), (6, 4, 12), (7, 3, 20), (4, 4, 8), (2, 6, 12), (1, 1, 5)])
def test_count_windows_of_any_shape(spark, size, slide, block):
    rng = random.Random(size)
    keys = [rng.choice("aab") for _ in range(200)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "seq long, sensor_id string")
    got = user_windows.count_window_aggregate(rows, ["seq"], Joined(), "result string", size, slide, rows_per_block=block)
    want = {}
    for key in "ab":
        own = [i for i, k in enumerate(keys) if k == key]
        for n in range(slide, len(own) + 1, slide):
            want[own[n - 1]] = (key, "".join(f"{i}," for i in own[max(0, n - size) : n]))
    assert {r["seq"]: (r["sensor_id"], r["result"]) for r in got.collect()} == want


def test_user_aggregates_equal_built_in_ones(spark, medium):
    readings = tables.readings(spark, medium)
    counted = user_windows.sliding_aggregate(readings, [], CountRows(), "n long", "count long")
    assert_same(counted, window_jobs.SLIDING_WINDOW_COUNT_SQL, medium)
    means = user_jobs.count_window_aggregate(spark, medium, user_jobs.Mean()).withColumnRenamed("result", "avg")
    assert_same(means, running_jobs.COUNT_WINDOW_AVG_SQL, medium)
    sessions = user_windows.session_aggregate(readings, [], CountRows(), "n long", "count long")
    spans = sessions.select("sensor_id", F.timestamp_seconds("first_s").alias("session_start"),
                            F.timestamp_seconds(F.col("last_s") + 30).alias("session_end"), "count")
    assert_same(spans, window_jobs.SESSION_WINDOW_COUNT_SQL, medium)


def plain_changes(lines, k):
    """The leaderboard's changes, line by line, from (line_id, player)."""
    counts, board, out = {}, set(), set()
    for line_id, player in lines:
        counts[player] = counts.get(player, 0) + 1
        top = sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:k]
        now = {(i, *e) for i, e in enumerate(top, 1)}
        out |= {(line_id, "withdraw", *e) for e in board - now} | {(line_id, "add", *e) for e in now - board}
        board = now
    return out


def test_leaderboard_in_ranges(spark):
    rng = random.Random(2)
    counts, rows = {}, []
    for i in range(900):
        player = f"p{int(rng.paretovariate(0.7)) % 40}"
        counts[player] = counts.get(player, 0) + 1
        rows.append((i, player, counts[player]))
    counted = spark.createDataFrame(rows, "line_id long, player string, num long")
    for k in (1, 4):
        got = leader_changes(counted, k, rows_per_bucket=100)
        assert {tuple(r) for r in got.collect()} == plain_changes([r[:2] for r in rows], k)
