"""Compare a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ontime", "flight_feed", "trip_requests", "score_lookups", "score_exports"]


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float) or not math.isnan(v)
                 else (2, 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, base: str, sql: str, tol: float = 1e-9):
    cols, expected = duckdb_rows(base, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), (g, e)


def same_rows(a, b) -> bool:
    """Two DataFrames hold the same multiset of rows (columns in the same order)."""
    from collections import Counter
    return a.columns == b.columns and \
        Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
