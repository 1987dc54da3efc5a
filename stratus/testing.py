"""Helpers to compare a Spark result with a reference result from another engine."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "station_files", "file_lines", "listing_pages", "archive_drops", "run_requests",
)


def duckdb_rows(data_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    """Multiset of rows with floats rounded, nested rows as tuples, timestamps as text."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row, digits: int = 3):
    return repr(tuple(_norm(v, digits) for v in row))


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def unmatched(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[list, list]:
    """Rows of each side without a partner on the other, floats compared with a relative tolerance.

    Rows are paired after sorting on a coarse key (floats at 3 decimals); rows
    left over on either side are returned.
    """
    a = sorted((tuple(_norm(v, 15) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v, 15) for v in r) for r in right), key=_sort_key)
    only_a, only_b = [], []
    i = j = 0
    while i < len(a) and j < len(b):
        if _close(a[i], b[j], rel):
            i += 1
            j += 1
        elif _sort_key(a[i]) <= _sort_key(b[j]):
            only_a.append(a[i])
            i += 1
        else:
            only_b.append(b[j])
            j += 1
    only_a.extend(a[i:])
    only_b.extend(b[j:])
    return only_a, only_b


def compare(df: DataFrame, data_dir: str, sql: str, rel: float = 1e-9) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the SQL result (both empty when equal)."""
    names, ref = duckdb_rows(data_dir, sql)
    got = df.select(*names) if set(names) <= set(df.columns) else df
    return unmatched(spark_rows(got), ref, rel)
