"""Compare a Spark result with a DuckDB result of the result SQL.

Both sides are compared as plain Python rows so that NULL and NaN stay
distinct; doubles match to a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["daily_sales", "sales_feed_lines", "demand_series", "holidays", "order_grid"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(r):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (1, str(v))
        if isinstance(v, (int, float)):
            return (2, f"{float(v):+.5e}")
        return (3, str(v))
    return tuple(one(v) for v in r)


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_result, duck_result, key: list[str] | None = None, rel: float = 1e-6) -> None:
    scols, srows = spark_result
    dcols, drows = duck_result
    assert sorted(scols) == sorted(dcols), (scols, dcols)
    idx = [dcols.index(c) for c in scols]
    drows = [tuple(r[i] for i in idx) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    if key:
        ki = [scols.index(k) for k in key]
        a = sorted((tuple(_norm(v) for v in r) for r in srows), key=lambda r: _sort_key([r[i] for i in ki]))
        b = sorted((tuple(_norm(v) for v in r) for r in drows), key=lambda r: _sort_key([r[i] for i in ki]))
    else:
        a = sorted((tuple(_norm(v) for v in r) for r in srows), key=_sort_key)
        b = sorted((tuple(_norm(v) for v in r) for r in drows), key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} of {len(a)} rows differ, first: {bad[:3]}"
