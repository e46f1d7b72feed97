import pytest

from eventide.operators import lateness, windows
from eventide.plans import window_jobs as jobs
from eventide.sources import tables
from tests.oracle import assert_same

CASES = [
    (jobs.tumbling_min_by, jobs.TUMBLING_MIN_BY_SQL),
    (jobs.tumbling_count, jobs.TUMBLING_COUNT_SQL),
    (jobs.tumbling_window_end_count, jobs.TUMBLING_WINDOW_END_COUNT_SQL),
    (jobs.sliding_window_count, jobs.SLIDING_WINDOW_COUNT_SQL),
    (jobs.session_window_count, jobs.SESSION_WINDOW_COUNT_SQL),
    (jobs.watermark_bounded, jobs.WATERMARK_BOUNDED_SQL),
    (jobs.lateness_classes, jobs.LATENESS_CLASSES_SQL),
    (jobs.late_rows, jobs.LATE_ROWS_SQL),
    (jobs.coldest_window_job, jobs.COLDEST_WINDOW_JOB_SQL),
]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_jobs_match_sql(spark, medium, odd, i):
    job, sql = CASES[i]
    for base in (medium, odd):
        assert_same(job(spark, base), sql, base)


def test_split_sessions_and_watermark(spark, medium):
    r = tables.readings(spark, medium)
    assert_same(windows.session_count(r, rows_per_bucket=500), jobs.SESSION_WINDOW_COUNT_SQL, medium)
    assert_same(
        lateness.coldest_window(r, rows_per_bucket=500), jobs.COLDEST_WINDOW_JOB_SQL, medium
    )


def test_coldest_window_stream_job(spark, medium, odd):
    from eventide.plans import stream_jobs

    for base in (medium, odd):
        assert_same(stream_jobs.coldest_window_job(spark, base), jobs.COLDEST_WINDOW_JOB_SQL, base)
