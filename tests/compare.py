"""Helpers to compare a Spark result with rows from elsewhere, as multisets."""

from __future__ import annotations

import math

import duckdb

TABLES = ["job_records", "job_lines", "unit_readings", "reading_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(norm(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return (5, str(v))


def rows_of(records, columns) -> list:
    return sorted(tuple(norm(r[c]) for c in columns) for r in records)


def assert_same_rows(spark_rows, other_rows, columns):
    a = rows_of(spark_rows, columns)
    b = rows_of(other_rows, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
