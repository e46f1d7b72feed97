import pytest
from pyspark.sql import functions as F

from eventide.functions.render import plain_double
from eventide.operators import routing
from eventide.plans import routing_jobs as jobs
from eventide.sources import tables
from tests.oracle import assert_same

CASES = [
    (jobs.double_positive, jobs.DOUBLE_POSITIVE_SQL),
    (jobs.project_id_temperature, jobs.PROJECT_ID_TEMPERATURE_SQL),
    (jobs.split_threshold, jobs.SPLIT_THRESHOLD_SQL),
    (jobs.side_output_labels, jobs.SIDE_OUTPUT_LABELS_SQL),
    (jobs.select_where_sensor, jobs.SELECT_WHERE_SENSOR_SQL),
    (jobs.select_where_sensor_fluent, jobs.SELECT_WHERE_SENSOR_SQL),
    (jobs.union_all, jobs.UNION_ALL_SQL),
    (jobs.status_co_map, jobs.STATUS_CO_MAP_SQL),
    (jobs.sink_console_lines, jobs.SINK_CONSOLE_LINES_SQL),
    (jobs.partition_by_key, jobs.PARTITION_ROWS_SQL),
    (jobs.partition_shuffle, jobs.PARTITION_ROWS_SQL),
    (jobs.partition_global, jobs.PARTITION_GLOBAL_SQL),
]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_jobs_match_sql(spark, medium, odd, i):
    job, sql = CASES[i]
    for base in (medium, odd):
        assert_same(job(spark, base), sql, base)


def test_merging_separate_tables(spark, medium):
    parts = routing.branches(tables.readings(spark, medium))
    columns = ["seq", "sensor_id", "event_s", "temperature"]
    assert_same(routing.union_all(parts["high"].select(columns), parts["low"].select(columns)), jobs.UNION_ALL_SQL, medium)
    assert_same(routing.status_co_map(parts["high"], parts["low"]), jobs.STATUS_CO_MAP_SQL, medium)


def test_partition_by_key_keeps_keys_together(spark, medium):
    df = jobs.partition_by_key(spark, medium, 8).withColumn("p", F.spark_partition_id())
    spread = df.groupBy("sensor_id").agg(F.countDistinct("p").alias("n")).where("n > 1")
    assert spread.count() == 0


def test_partition_shuffle_is_even(spark, medium):
    df = jobs.partition_shuffle(spark, medium, 4)
    sizes = [r["c"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("c")).collect()]
    inputs = spark.read.parquet(f"{medium}/readings.parquet").rdd.getNumPartitions()
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= inputs


def test_partition_global_single_file(spark, medium):
    df = jobs.partition_global(spark, medium)
    assert len(df.inputFiles()) == 1


def test_plain_double(spark):
    values = [36.0, 35.8, 1e-4, 1.5e7, 123456789.0, -0.5, float("nan"), None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_double("v")).collect()]
    assert got == ["36.0", "35.8", "0.0001", "15000000.0", "123456789.0", "-0.5", "NaN", None]
