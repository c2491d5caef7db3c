"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "STRUCT(objectDomain VARCHAR, objectName VARCHAR)[]": "array<struct<objectDomain:string,objectName:string>>",
}


def connect(source_dir: str):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(source_dir: str, sql: str) -> list[tuple]:
    return connect(source_dir).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    schema_rows = run_reference_sql(source_dir, f"DESCRIBE {sql}")
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema_rows
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(df), run_reference_sql(source_dir, sql))


def _row_sort_key(row: tuple) -> tuple:
    return (
        [repr(value) for value in row if not isinstance(value, float)],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12)
    return ours == theirs
