"""Run reference SQL in DuckDB over a folder of tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("frame_messages", "capture_logs", "video_clips", "detector_hits", "player_events", "cascade_nodes")


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark only ({sum((a - b).values())}): {only_a!r:.1500}\nsql only ({sum((b - a).values())}): {only_b!r:.1500}"


def assert_same(df, sql: str, tables_dir: str) -> None:
    cols, sql_rows = run_sql(sql, tables_dir)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    spark_rows = [tuple(r) for r in df.collect()]
    assert as_multiset(spark_rows) == as_multiset(sql_rows), diff(spark_rows, sql_rows)
