"""Comparison helpers: run a SQL statement in DuckDB over the same tables as Spark."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("pick_log", "pick_fact", "picker_dim", "location_dim", "date_dim", "log_fact", "order_line", "shift_dim")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = rows_of(df), sql_rows(con, sql)
    assert got == want, f"spark-only {list((got - want).items())[:3]} sql-only {list((want - got).items())[:3]}"
