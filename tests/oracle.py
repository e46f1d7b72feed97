"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, ""))
        elif isinstance(v, (int, float)):
            out.append((0, f"{float(v):+.12e}" if isinstance(v, float) else f"{v:+025d}"))
        else:
            out.append((0, str(v)))
    return out


def _cmp(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_rows(got_cols, got, want_cols, want, rel: float = 1e-9, key: int | None = None):
    assert list(got_cols) == list(want_cols), (list(got_cols), list(want_cols))
    assert len(got) == len(want), (len(got), len(want))
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    bad = []
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_cmp(a, b, rel) for a, b in zip(g, w)):
            bad.append((g, w))
            if len(bad) > 5:
                break
    assert not bad, bad


def assert_same(spark_df, sql: str, base: str, rel: float = 1e-9):
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duck_rows(base, sql)
    assert_rows(spark_df.columns, got, cols, want, rel)
