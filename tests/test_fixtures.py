"""Small hand-built cases with known answers: ties, NaN, disorder, edges.

The readings below are made up for the tests.  Three sensors report in turns.
Two of them reach their maximum twice, one starts with NaN, and some rows come
just after their window has closed or long after.
"""

import math

import pytest

from eventide.functions.render import plain_double
from eventide.functions.text import fields, tokens
from eventide.operators import lateness, parse, routing, running, windows

SENSORS = [
    (1, "buoy", 600, 4.0),
    (2, "mast", 601, 11.0),
    (3, "buoy", 615, 7.0),
    (4, "mast", 633, 2.0),
    (5, "mast", 620, 11.0),
    (6, "pier", 640, math.nan),
    (7, "mast", 700, 12.5),
    (8, "buoy", 610, 6.0),
    (9, "buoy", 702, 7.0),
    (10, "mast", 770, 12.5),
    (11, "pier", 655, 3.5),
    (12, "mast", 705, 1.0),
]
SCHEMA = "seq long, sensor_id string, event_s long, temperature double"


@pytest.fixture(params=[1_000_000, 2], ids=["one-bucket", "split"])
def rpb(request):
    return request.param


@pytest.fixture
def sensors(spark):
    return spark.createDataFrame(SENSORS, SCHEMA)


def by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


def test_running_sum(sensors, rpb):
    got = by_seq(running.running_sum(sensors, rows_per_bucket=rpb), "total")
    assert got == {1: 4.0, 2: 11.0, 3: 11.0, 4: 13.0, 5: 24.0, 6: None, 7: 36.5, 8: 17.0, 9: 24.0, 10: 49.0, 11: 3.5, 12: 50.0}


def test_three_maxima_differ_on_time(sensors, rpb):
    rec = {r["seq"]: tuple(r)[2:] for r in running.rolling_max_record(sensors, rows_per_bucket=rpb).collect()}
    assert (rec[5], rec[9], rec[10], rec[6]) == ((2, 601, 11.0), (3, 615, 7.0), (7, 700, 12.5), (None, None, None))
    first = {r["seq"]: r for r in running.rolling_max_first_fields(sensors, rows_per_bucket=rpb).collect()}
    assert (first[9]["event_s"], first[9]["temperature"]) == (600, 7.0)
    latest = {r["seq"]: r for r in running.rolling_max_latest(sensors, rows_per_bucket=rpb).collect()}
    assert (latest[9]["event_s"], latest[9]["temperature"]) == (702, 7.0)


def test_every_third_and_count_window(sensors, rpb):
    every_third = by_seq(running.running_avg_every_n(sensors, rows_per_bucket=rpb), "avg")
    assert every_third == pytest.approx({5: 8.0, 8: 17 / 3, 12: 50 / 6})
    windowed = by_seq(running.count_window_avg(sensors, rows_per_bucket=rpb), "avg")
    assert windowed == pytest.approx({3: 5.5, 4: 6.5, 7: 9.125, 9: 6.0, 11: 3.5, 12: 50 / 6})


def test_jump_alerts_by_threshold(sensors, rpb):
    got = {r["seq"]: (r["temperature"], r["previous"]) for r in running.jump_alerts(sensors, 5.0, rows_per_bucket=rpb).collect()}
    assert got == {4: (2.0, 11.0), 5: (11.0, 2.0), 12: (1.0, 12.5)}
    assert [r["seq"] for r in running.jump_alerts(sensors, rows_per_bucket=rpb).collect()] == [12]


def test_jump_alert_edge_values(spark, rpb):
    rows = [(1, "a", 20.0), (2, "a", 30.0), (3, "b", 6.4), (4, "b", 16.4), (5, "c", 1.0), (6, "c", float("nan")),
            (7, "c", 50.0), (8, "d", 1.0), (9, "d", None), (10, "d", 40.0), (11, "d", 80.0)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, temperature double")
    assert sorted(r["seq"] for r in running.jump_alerts(df, rows_per_bucket=rpb).collect()) == [2, 11]


def test_record_count(sensors, rpb):
    assert by_seq(running.running_record_count(sensors, rows_per_bucket=rpb), "n") == {i: i for i in range(1, 13)}


def test_count_window_thirteen_rows(spark):
    df = spark.createDataFrame([(i, "k", float(i)) for i in range(1, 14)], "seq long, sensor_id string, temperature double")
    for rpb in (1_000_000, 10):
        got = by_seq(running.count_window_avg(df, rows_per_bucket=rpb), "avg")
        assert sorted(got) == [2, 4, 6, 8, 10, 12]
        assert math.isclose(got[12], sum(range(3, 13)) / 10)


def test_split_threshold_nan_and_edge(spark):
    df = spark.createDataFrame([(1, "a", 0, 35.0), (2, "a", 0, 35.1), (3, "a", 0, float("nan")), (4, "a", 0, None)], SCHEMA)
    got = {r["seq"]: r["branch"] for r in routing.split_threshold(df).collect()}
    assert got == {1: "low", 2: "high"}


def test_sessions(sensors):
    got = sorted((r["sensor_id"], r["count"]) for r in windows.session_count(sensors).collect())
    assert got == [("buoy", 1), ("buoy", 3), ("mast", 1), ("mast", 2), ("mast", 3), ("pier", 2)]


def test_session_gap_is_inclusive(spark):
    df = spark.createDataFrame([(1, "k", 0, 1.0), (2, "k", 30, 1.0), (3, "k", 61, 1.0)], SCHEMA)
    got = sorted((r["session_start"].timestamp(), r["session_end"].timestamp(), r["count"]) for r in windows.session_count(df).collect())
    assert got == [(0, 60, 2), (61, 91, 1)]


def test_tumbling_min_edges(spark):
    df = spark.createDataFrame([(1, "k", 0, 5.0), (2, "k", 14, 3.0), (3, "k", 15, 1.0), (4, "k", 16, 1.0)], SCHEMA)
    got = sorted((r["window_start"].timestamp(), r["seq"]) for r in windows.tumbling_min_by(df).collect())
    assert got == [(0, 2), (15, 3)]


def test_lateness_classes(sensors):
    got = {r["seq"]: r["class"] for r in lateness.lateness_classes(sensors).collect()}
    assert {s for s, c in got.items() if c == "refire"} == {5, 12}
    assert {s for s, c in got.items() if c == "late"} == {8, 11}
    assert len(got) == 12


def test_fields_like_java_split(spark):
    rows = [("a,,b,,",), (",,",), ("",), ("x\r",), (" a , b ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "value string").select(fields("value")).collect()]
    assert got == [["a", "", "b"], [], [""], ["x\r"], [" a ", " b "]]


def test_tokens(spark):
    # made-up prose for the test
    rows = [("It's a café—The END, the end.",), ("   ",), ("Straße 42 x_y",)]
    got = [r[0] for r in spark.createDataFrame(rows, "value string").select(tokens("value")).collect()]
    assert got == [["it", "s", "a", "caf", "the", "end", "the", "end"], [], ["stra", "e", "42", "x_y"]]


def test_parse_sensor_lines(spark):
    # made-up lines for the test
    lines = ["sensor_7,640,21.5", "sensor_7,640,21.5,extra", "sensor_2, 12 ,+36.6\r", "s,1,NaN",
             "s,1,1e1", "s,,1.0", "s,1", "s,abc,1.0", "s,1,n/a", "s,1,35.8C", "s,99999999999999999999,1.0", "",
             ",,", "id,timestamp,temperature", "s,1,.5", "s,1,5."]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = {r["line_id"]: (r["id"], r["timestamp"], r["temperature"]) for r in parse.parse_sensor_lines(df).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 14, 15]
    assert got[2] == ("sensor_2", 12, 36.6) and math.isnan(got[3][2]) and got[4][2] == 10.0


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for df in (running.running_sum(empty), running.jump_alerts(empty), running.rolling_max_record(empty),
               windows.session_count(empty), lateness.lateness_classes(empty)):
        assert df.count() == 0 and len(df.columns) >= 2


def test_plain_doubles(spark):
    cases = {1e-25: "0." + "0" * 24 + "1", 1.5e20: "15" + "0" * 19 + ".0", -1.234567890123456e-10: "-0.0000000001234567890123456",
             12345678.912: "12345678.912", 0.0: "0.0", 36.6: "36.6", float("nan"): "NaN"}
    df = spark.createDataFrame([(x,) for x in cases], "x double").select("x", plain_double("x").alias("s"))
    assert [r["s"] for r in df.collect()] == list(cases.values())
