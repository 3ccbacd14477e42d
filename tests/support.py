"""Comparing Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections.abc import Iterable, Sequence

import duckdb

TABLES = ("log_events", "csv_event_rows", "log_json_lines", "song_catalog", "log_jsonpaths")


def data_dir(name: str) -> str:
    """A folder of input tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row: Sequence) -> tuple:
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalise(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_value(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9) -> None:
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: {ra} vs {re_}"
        assert all(same_value(x, y, rel) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def sql_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duck(base_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()
