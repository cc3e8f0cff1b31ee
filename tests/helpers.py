"""Comparison helpers: Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["sessions", "leads", "vk_ads", "ya_ads"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def spark_rows(df, ordered: bool = False):
    rows = [tuple(norm(x) for x in r) for r in df.collect()]
    return rows if ordered else sorted(rows, key=_key)


def duck_rows(sql: str, data_dir: str, ordered: bool = False):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    con.close()
    return rows if ordered else sorted(rows, key=_key)


def duck_rows_from_frames(sql: str, frames: dict):
    """Run ``sql`` over pandas frames registered under their table names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    rows = [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    con.close()
    return sorted(rows, key=_key)


def assert_same(actual, expected):
    if actual != expected:
        a, b = set(actual), set(expected)
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; only actual: "
            f"{sorted(a - b, key=_key)[:5]}; only expected: {sorted(b - a, key=_key)[:5]}")
