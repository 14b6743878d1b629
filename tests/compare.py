"""Helpers for comparing Spark results with expected rows and DuckDB queries."""

import math
from collections.abc import Iterable
from itertools import starmap
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error rarely changes the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 1.234567e-7:.6e}" if isinstance(value, float) else ""
        for value in row
    ]


def _coerce_value(value: object, kind: str) -> object:
    return float(value) if kind == "double" and value is not None else value


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, int | float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    dtypes = [dtype for _, dtype in df.dtypes]
    coerced_rows = [
        tuple(starmap(_coerce_value, zip(row, dtypes, strict=True))) for row in expected
    ]
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(coerced_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    with connect(folder) as connection:
        relation = connection.sql(sql)
        actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        assert actual_schema == list(zip(relation.columns, map(str, relation.types))), (
            actual_schema,
            relation.description,
        )
        assert_rows(df, relation.fetchall())
