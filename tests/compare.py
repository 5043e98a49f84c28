"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

HR_TABLES = [
    "assignment_versions", "contract_versions", "salary_months", "salary_reviews", "payroll_entries",
    "market_rates", "code_values", "vesting_lines", "loan_lines", "headcount_rows", "ledger_periods",
    "position_statuses",
]


def duck(source_dir: str, tables: list[str] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables or HR_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = spark_rows - duck_rows
    only_d = duck_rows - spark_rows
    if not only_s and not only_d:
        return ""
    return (f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:limit]}\n"
            f"{sum(only_d.values())} rows only in DuckDB, e.g. {list(only_d)[:limit]}")
