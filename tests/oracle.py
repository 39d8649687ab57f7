"""Compare a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("patients", "rooms", "activity_log", "room_status_log", "activity_sheet_rows",
               "patient_docs", "latency_samples", "patient_sheet_rows", "room_sheet_rows",
               "status_sheet_rows")


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, expected: list[tuple], ordered: bool = False):
    got = spark_rows(df)
    want = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False):
    assert_same_rows(df, duck_rows(root, sql), ordered=ordered)
