"""Comparison helpers: run reference SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["students", "classes", "enrolments", "semester_reports", "learning_tasks", "attendance",
          "test_catalog", "test_sittings", "writing_sittings", "national_outcomes",
          "national_payloads", "candidates", "households", "group_reports", "senior_results", "senior_exports"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def multiset(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(spark_df, duck_rows, columns: list[str] | None = None, places: int = 9):
    columns = columns or spark_df.columns
    got = multiset([tuple(r[c] for c in columns) for r in spark_df.collect()], places)
    want = multiset(duck_rows, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
