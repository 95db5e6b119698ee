"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("product_catalog", "sale_records", "stock_levels", "catalog_feed")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert the Spark result equals the SQL result as a multiset (or in order)."""
    expected = [tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row counts differ: {len(got)} != {len(expected)}"
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
