"""Comparing a Spark job with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table below ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), repr(v)) for v in row)


def spark_rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def duck_rows(root: str, sql: str):
    con = duck(root)
    try:
        return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_same(df, root: str, sql: str, columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
