"""Comparing job output with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb

TABLES = ("assets", "status_patches", "key_lookups", "asset_bodies", "bulk_loads", "list_calls", "asset_states")

JSON_COLUMNS = ("doc", "record")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, column):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, None) for v in value)
    if column in JSON_COLUMNS and isinstance(value, str):
        return json.dumps(json.loads(value), ensure_ascii=False)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], c) for c in cols) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v, c) for v, c in zip(r, cols)) for r in rel.fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {extra}\nonly in SQL: {missing}"
