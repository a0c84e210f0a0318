"""Multiset comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "visit_messages", "video", "visitors", "device", "locations", "video_count_changes", "video_views",
    "ingest_batches", "serving_snapshots", "snapshot_reads",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when equal, else a short report of rows only on one side."""
    a, b = normalised(spark_rows), normalised(duck_rows)
    if a == b:
        return ""
    only_a = sorted((a - b).elements(), key=_key)[:limit]
    only_b = sorted((b - a).elements(), key=_key)[:limit]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\nonly spark: {only_a}\nonly sql: {only_b}"
