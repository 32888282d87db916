"""Comparison helpers: Spark results against DuckDB reference SQL or plain expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "cohortlens", "plans")


def reference_sql(name: str) -> str:
    matches = glob.glob(os.path.join(SQL_DIR, "**", f"{name}.sql"), recursive=True)
    assert matches, f"no reference SQL named {name}"
    with open(matches[0]) as fh:
        return fh.read()


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, bool):
        return v
    return v


def same(a, b, tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and (type(a) is dt.date or type(b) is dt.date):
        return (a.date() if isinstance(a, dt.datetime) else a) == (b.date() if isinstance(b, dt.datetime) else b)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(list(a)) == len(list(b)) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[dict]:
    if isinstance(df, pd.DataFrame):
        return [{k: _norm(v) for k, v in r.items()} for r in df.to_dict("records")]
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def _sort_key(row, key):
    out = []
    for k in key:
        v = _norm(row[k])
        out.append((v is None, v if v is not None else 0))
    return tuple(out)


def assert_same_rows(actual, expected, key, columns=None, tol=1e-9):
    """Rows equal by key (order-free); numbers within ``tol``; NULLs equal NULLs."""
    a, e = rows_of(actual), rows_of(expected)
    columns = columns or list(e[0].keys() if e else [])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a.sort(key=lambda r: _sort_key(r, key))
    e.sort(key=lambda r: _sort_key(r, key))
    for ra, re_ in zip(a, e):
        for c in columns:
            assert same(ra[c], re_[c], tol), f"column {c}: {ra[c]!r} != {re_[c]!r} in row {ra} vs {re_}"
