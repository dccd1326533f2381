"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from isoframe.sources.tables import SCHEMAS


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dict):
        return (4, tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    if hasattr(v, "timestamp"):
        return (6, round(v.timestamp(), 6))
    return (7, str(v))


def _close(a, b):
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == 5 or a[0] == 4:
        return len(a[1]) == len(b[1]) and all(
            _close(x, y) if isinstance(x, tuple) and len(x) == 2 and isinstance(x[0], int)
            else x == y for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    """Same columns (names, order) and the same multiset of rows."""
    expected, cols = duck(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted(rows_of(df))
    exp = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"\n got {g}\n exp {e}"
