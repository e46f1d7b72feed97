import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import custom
from eventide.plans import custom_jobs as jobs
from eventide.plans import running_jobs, text_jobs, window_jobs
from eventide.sources import tables
from tests.oracle import assert_same

CASES = [
    (jobs.udf_scalar, jobs.UDF_SCALAR_SQL),
    (jobs.udtf_flat_map, text_jobs.EXPLODE_FIELDS_SQL),
    (jobs.keyed_reduce, running_jobs.ROLLING_MAX_LATEST_SQL),
    (jobs.keyed_process, running_jobs.JUMP_ALERTS_SQL),
    (jobs.window_udaf, window_jobs.TUMBLING_COUNT_SQL),
    (jobs.window_udtf, window_jobs.TUMBLING_WINDOW_END_COUNT_SQL),
]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_custom_jobs_reproduce_builtins(spark, medium, odd, i):
    job, sql = CASES[i]
    for base in (medium, odd):
        assert_same(job(spark, base), sql, base)


def test_keyed_reduce_split(spark, medium):
    readings = tables.readings(spark, medium)
    folded = custom.keyed_reduce(
        readings, "sensor_id", "seq", jobs.latest_time_max_temperature, ["event_s", "temperature"],
        rows_per_bucket=900, associative=True,
    ).select("seq", "sensor_id", "event_s", F.when(~F.isnan("temperature"), F.col("temperature")).alias("temperature"))
    assert_same(folded, running_jobs.ROLLING_MAX_LATEST_SQL, medium)


def test_keyed_reduce_keeps_order_at_any_size(spark):
    """Halving the sum of fold and row is not associative, so only the order of rows gives the answer."""
    rows = spark.range(1, 9).selectExpr("id as seq", "'k' as sensor_id", "double(id) as x")
    want, acc = {}, None
    for i in range(1, 9):
        acc = float(i) if acc is None else (acc + i) / 2
        want[i] = acc
    for size in (2, 1000):
        folded = custom.keyed_reduce(rows, "sensor_id", "seq", lambda a, r: ((a[0] + r[0]) / 2,), ["x"], rows_per_bucket=size)
        assert {r["seq"]: r["x"] for r in folded.collect()} == want


def test_map_with_context_tags_tasks(spark, medium):
    df = jobs.map_with_context(spark, medium)
    checked = df.withColumn("p", F.spark_partition_id())
    assert checked.where("task != p").count() == 0
    assert df.count() == tables.readings(spark, medium).count()


def test_map_with_context_closes(spark, tmp_path):
    """Tear-down runs once per task even though the function is lazy."""
    marker = tmp_path / "closed"
    marker.mkdir()

    def close(task):
        (marker / f"task-{task}").touch()

    df = spark.range(100).repartition(4)
    out = custom.map_with_context(df, lambda b, t: b, "id long", open_task=lambda c: c.partitionId(), close_task=close)
    assert out.count() == 100
    assert len(list(marker.iterdir())) == 4


def test_keyed_process_keeps_order(spark, medium):
    plan = jobs.keyed_process(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_keyed_process_list_state(spark, medium):
    """List state: keep every temperature and re-sum the list per row."""
    import math

    def history(key, row, state):
        values = state.setdefault("values", [])
        if not math.isnan(row.temperature):
            values.append(row.temperature)
        yield row.seq, key, (math.fsum(values) if values else None)

    got = custom.keyed_process(
        tables.readings(spark, medium), "sensor_id", "seq", history,
        "seq long, sensor_id string, total double", columns=["seq", "sensor_id", "temperature"],
    )
    assert_same(got, running_jobs.RUNNING_SUM_SQL, medium)


def test_small_windows_cost_little_more_than_their_slices():
    """Most windows hold a row or two, so what is spent on each window decides how long the job takes."""
    n = 10_000
    batch = pd.DataFrame({"k": ["a"] * n, "start": range(n), "x": range(n)})

    def seconds(work):
        times = []
        for _ in range(3):
            began = time.process_time()
            work()
            times.append(time.process_time() - began)
        return min(times)

    slices = seconds(lambda: [batch.iloc[i:i + 1] for i in range(n)])
    groups = seconds(lambda: list(custom._sorted_groups(iter([batch]), ["k", "start"])))
    assert groups < 6 * slices


def test_long_window_is_joined_once(monkeypatch):
    """A window spread over many batches is copied once, not again with every batch."""
    joined = []
    concat = pd.concat

    def counted(frames, **options):
        out = concat(frames, **options)
        joined.append(len(out))
        return out

    monkeypatch.setattr(pd, "concat", counted)
    keys = ["a"] + ["b"] * 298 + [None] * 101
    rows = pd.DataFrame({"k": keys, "end": [1] * 400, "x": range(400)})
    batches = [rows[i:i + 10] for i in range(0, 400, 10)]
    got = [(k, list(r["x"])) for k, r in custom._sorted_groups(iter(batches), ["k", "end"])]
    assert got == [(("a", 1), [0]), (("b", 1), list(range(1, 299))), ((None, 1), list(range(299, 400)))]
    assert sum(joined) <= len(rows) + 2 * len(batches)


def test_window_apply_sees_every_row_of_windows_across_batches(spark):
    rows = spark.range(30_000).selectExpr("if(id < 25000, 'long', concat('s', id)) as k", "id div 100000 as w", "id as x")
    out = custom.window_apply(rows, ["k", "w"], lambda key, r: [(key[0], len(r), int(r["x"].sum()))], "k string, n long, total long")
    got = {r["k"]: (r["n"], r["total"]) for r in out.collect()}
    assert got == {"long": (25_000, sum(range(25_000)))} | {f"s{i}": (1, i) for i in range(25_000, 30_000)}
