"""Helpers to compare Spark results with DuckDB reference SQL as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

PROJECT_TABLES = ("places", "code_map", "monuments", "uploads")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "__int__") and not isinstance(value, (bool, str, dt.date)):
        return int(value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(_norm(tuple(r)) for r in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in Spark ({sum((left - right).values())}): {only_left}\nonly in SQL ({sum((right - left).values())}): {only_right}"
