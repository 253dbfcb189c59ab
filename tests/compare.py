"""Multiset comparison of a Spark result with DuckDB rows, tolerant of float rounding."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["inbox_files", "inbox_lines", "run_ledger", "published_rows", "patient_master"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows):
    left, right = as_multiset(spark_rows), as_multiset(duck_rows)
    missing = right - left
    extra = left - right
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
