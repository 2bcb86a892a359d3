"""Compare a Spark DataFrame with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["quote_documents", "listings", "sector_map"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the landed tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], ordered: bool = False) -> None:
    """Same columns and the same multiset (or sequence) of rows, values compared exactly."""
    names, expected_rows = expected
    assert list(spark_df.columns) == list(names)
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_norm(v) for v in r) for r in expected_rows]
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert _key(a) == _key(b), f"{a} != {b}"
