"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str, params: dict | None = None, views_dir: str | None = None):
    con = duckdb.connect()
    paths = glob.glob(os.path.join(tables_dir, "*.parquet"))
    if views_dir:
        paths += glob.glob(os.path.join(views_dir, "*.parquet"))
    for path in paths:
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if os.path.isdir(path) else ''}')")
    cur = con.execute(sql, params or {})
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(_norm(v))), _norm(v) if v is not None else 0) for v in row)


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False, rel=1e-9, views_dir: str | None = None):
    """The DataFrame's rows equal the statement's rows, in order when ``ordered``."""
    cols, expected = duckdb_rows(tables_dir, sql, views_dir=views_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel=rel) for a, b in zip(g, e)), (g, e)
