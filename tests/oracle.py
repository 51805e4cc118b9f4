"""Comparison of a Spark result with the same result computed by DuckDB from SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    """Assert that ``df`` and ``sql`` give the same rows (as a multiset unless ``ordered``); return the count."""
    ours = rows_of_spark(df)
    theirs = rows_of_duck(con, sql)
    if not ordered:
        ours = sorted(ours, key=_key)
        theirs = sorted(theirs, key=_key)
    if ours != theirs:
        extra = [r for r in ours if r not in theirs][:5]
        missing = [r for r in theirs if r not in ours][:5]
        raise AssertionError(f"{len(ours)} rows vs {len(theirs)} expected; only ours: {extra}; only expected: {missing}")
    return len(ours)
