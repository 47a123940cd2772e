"""Helpers for comparing Spark results with DuckDB queries over the same Parquet directory."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from adtally.schemas import (
    LATE_FACTS,
    MAP_EDITS,
    REQUESTS,
    SOURCE_TABLES,
    TRIGGER_BATCHES,
    TRIGGER_EVENTS,
)

ALL_TABLES = (
    *SOURCE_TABLES,
    LATE_FACTS,
    MAP_EDITS,
    REQUESTS,
    TRIGGER_BATCHES,
    TRIGGER_EVENTS,
)

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        path = Path(data_dir, f"{spec.name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows, including duplicates, in an order that is robust to floating-point error."""
    return sort_rows([tuple(row) for row in df.collect()])


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows (as a multiset) match the SQL result. Return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, types, strict=True))
        expected = sort_rows(relation.fetchall())
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    return len(actual)
