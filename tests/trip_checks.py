"""Comparing query results with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["trip_records", "trip_text", "taxi_zones", "record_arrivals", "zone_points"]


def sql_engine(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the table set registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((0, str(v)) if v is not None else (-1, "") for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), doubles within a relative 1e-9."""
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
