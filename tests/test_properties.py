"""Property tests: the split scans against plain Python loops.

Rows are generated with few keys (including a null key), shuffled arrival
order, tied values, NaN and nulls; every operator runs both as one window
and forced into many small buckets.
"""

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import running

VALUES = st.one_of(
    st.sampled_from([10.0, 20.0, 20.0, 35.5, -3.0, 0.0]),
    st.just(float("nan")),
    st.none(),
    st.floats(min_value=-50, max_value=50, allow_nan=False).map(lambda x: round(x, 1)),
)
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), VALUES), min_size=1, max_size=60)
SCHEMA = "seq long, sensor_id string, event_s long, temperature double"
PROFILE = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def table(spark, rows, seed):
    order = list(range(1, len(rows) + 1))
    random.Random(seed).shuffle(order)
    data = [(seq * 7, key, 1_700_000_000 + i, v) for (key, v), seq, i in zip(rows, order, range(len(rows)))]
    return data, spark.createDataFrame(data, SCHEMA)


def by_key(data):
    groups = {}
    for row in sorted(data, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    return groups


def number(v):
    return v is not None and not math.isnan(v)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@PROFILE
@given(rows=ROWS, seed=st.integers(0, 1000), split=st.sampled_from([1_000_000, 3]))
def test_running_sum_and_max(spark, rows, seed, split):
    data, df = table(spark, rows, seed)
    sums = {r["seq"]: r["total"] for r in running.running_sum(df, rows_per_bucket=split).collect()}
    best = {r["seq"]: r for r in running.rolling_max_record(df, rows_per_bucket=split).collect()}
    for key_rows in by_key(data).values():
        total, top = None, None
        for seq, _, ev, v in key_rows:
            if number(v):
                total = v if total is None else total + v
                if top is None or v > top[2]:
                    top = (seq, ev, v)
            assert close(sums[seq], total)
            got = best[seq]
            assert (got["max_seq"], got["max_event_s"], got["max_temperature"]) == (top or (None, None, None))


@PROFILE
@given(rows=ROWS, seed=st.integers(0, 1000), split=st.sampled_from([1_000_000, 3]))
def test_jump_alerts_and_count_window(spark, rows, seed, split):
    data, df = table(spark, rows, seed)
    alerts = {r["seq"] for r in running.jump_alerts(df, 10.0, rows_per_bucket=split).collect()}
    windows = {r["seq"]: r["avg"] for r in running.count_window_avg(df, 4, 2, rows_per_bucket=split).collect()}
    want_alerts, want_windows = set(), {}
    for key_rows in by_key(data).values():
        for i, (seq, _, _, v) in enumerate(key_rows):
            if i and number(v) and number(key_rows[i - 1][3]) and abs(v - key_rows[i - 1][3]) >= 10.0:
                want_alerts.add(seq)
            if (i + 1) % 2 == 0:
                nums = [r[3] for r in key_rows[max(0, i - 3): i + 1] if number(r[3])]
                want_windows[seq] = sum(nums) / len(nums) if nums else None
    assert alerts == want_alerts
    assert set(windows) == set(want_windows)
    assert all(close(windows[k], want_windows[k]) for k in windows)


@PROFILE
@given(rows=ROWS, seed=st.integers(0, 1000), split=st.sampled_from([1_000_000, 3]))
def test_record_numbers_and_first_fields(spark, rows, seed, split):
    data, df = table(spark, rows, seed)
    numbers = {r["seq"]: r["n"] for r in running.running_record_count(df, rows_per_bucket=split).collect()}
    assert numbers == {seq: i + 1 for i, seq in enumerate(sorted(r[0] for r in data))}
    first = {r["seq"]: r for r in running.rolling_max_first_fields(df, rows_per_bucket=split).collect()}
    for key_rows in by_key(data).values():
        top = None
        for seq, _, _, v in key_rows:
            if number(v):
                top = v if top is None else max(top, v)
            assert first[seq]["event_s"] == key_rows[0][2]
            assert first[seq]["temperature"] == top


TIMES = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 200)), min_size=1, max_size=50
)


@PROFILE
@given(rows=TIMES, seed=st.integers(0, 1000), split=st.sampled_from([1_000_000, 4]))
def test_sessions(spark, rows, seed, split):
    from eventide.operators import windows

    order = list(range(len(rows)))
    random.Random(seed).shuffle(order)
    data = [(seq, key, t, 1.0) for (key, t), seq in zip(rows, order)]
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted(
        (r["sensor_id"] or "", int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["count"])
        for r in windows.session_count(df, gap_s=30, rows_per_bucket=split).collect()
    )
    want = []
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > 30:
                want.append((key or "", start, last + 30, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((key or "", start, last + 30, n))
    assert got == sorted(want)
