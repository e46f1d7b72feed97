import pytest
from pyspark.sql import functions as F

from eventide.operators import running as ops
from eventide.operators.scan import bucket_plan
from eventide.plans import running_jobs as jobs
from eventide.sources import tables
from tests.oracle import assert_same

CASES = [
    ("running_sum", jobs.RUNNING_SUM_SQL),
    ("history_sum", jobs.RUNNING_SUM_SQL),
    ("rolling_max_record", jobs.ROLLING_MAX_RECORD_SQL),
    ("rolling_max_first_fields", jobs.ROLLING_MAX_FIRST_FIELDS_SQL),
    ("rolling_max_latest", jobs.ROLLING_MAX_LATEST_SQL),
    ("running_avg_every_third", jobs.RUNNING_AVG_EVERY_THIRD_SQL),
    ("count_window_avg", jobs.COUNT_WINDOW_AVG_SQL),
    ("jump_alerts", jobs.JUMP_ALERTS_SQL),
    ("running_record_count", jobs.RUNNING_RECORD_COUNT_SQL),
    ("running_category_total", jobs.RUNNING_CATEGORY_TOTAL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_jobs_match_sql(spark, medium, odd, name, sql):
    for base in (medium, odd):
        assert_same(getattr(jobs, name)(spark, base), sql, base)


SPLIT = [
    (lambda r: ops.running_sum(r, rows_per_bucket=700), jobs.RUNNING_SUM_SQL),
    (lambda r: ops.rolling_max_record(r, rows_per_bucket=700), jobs.ROLLING_MAX_RECORD_SQL),
    (lambda r: ops.rolling_max_first_fields(r, rows_per_bucket=700),
     jobs.ROLLING_MAX_FIRST_FIELDS_SQL),
    (lambda r: ops.rolling_max_latest(r, rows_per_bucket=700), jobs.ROLLING_MAX_LATEST_SQL),
    (lambda r: ops.running_avg_every_n(r, rows_per_bucket=700), jobs.RUNNING_AVG_EVERY_THIRD_SQL),
    (lambda r: ops.count_window_avg(r, rows_per_bucket=40), jobs.COUNT_WINDOW_AVG_SQL),
    (lambda r: ops.jump_alerts(r, rows_per_bucket=700), jobs.JUMP_ALERTS_SQL),
    (lambda r: ops.running_record_count(r, rows_per_bucket=700), jobs.RUNNING_RECORD_COUNT_SQL),
]


@pytest.mark.parametrize("i", range(len(SPLIT)))
def test_split_scan_matches_single_window(spark, medium, i):
    """Small buckets force the two-level scan with carried prefixes."""
    build, sql = SPLIT[i]
    assert_same(build(tables.readings(spark, medium)), sql, medium)


def test_ranges_stay_even_in_a_burst(spark):
    """Most of these rows, made up for the test, arrived within a short stretch of the order column."""
    rows = spark.range(40_000).select(F.when(F.col("id") < 36_000, F.col("id")).otherwise(F.col("id") * 1000).alias("seq"))
    for size in (300, 3000):
        plan = bucket_plan(rows, "seq", size)
        counts = [r["count"] for r in rows.groupBy(plan.number("seq")).count().collect()]
        assert sum(counts) == 40_000 and max(counts) <= 2 * size
        ordered = rows.groupBy(plan.number("seq").alias("b")).agg(F.min("seq"), F.max("seq")).orderBy("b").collect()
        assert all(before[2] < after[1] for before, after in zip(ordered, ordered[1:]))
