"""Order-insensitive DataFrame comparisons with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, then by their float values."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in a data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the SQL result."""
    result = run_sql(data_dir, sql)
    types = [_SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types]
    assert df.dtypes == list(zip(result.columns, types)), (
        df.dtypes,
        result.columns,
        types,
    )
    assert_rows(df, result.fetchall())


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-7)
    return value == expected
