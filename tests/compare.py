"""Row-set comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if not isinstance(v, (float, Decimal)) else float(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _round_floats(row, digits=6):
    return tuple(round(v, digits) if isinstance(v, float) else v for v in row)


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Compare the DataFrame's rows with the SQL result as bags (order ignored)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    idx = [cols.index(c) for c in got_cols]
    expected = [tuple(_norm(r[i]) for i in idx) for r in expected]
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=lambda r: _sort_key(_round_floats(r)))
    expected.sort(key=lambda r: _sort_key(_round_floats(r)))
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
    return len(got)
