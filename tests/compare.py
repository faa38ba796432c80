"""Assertion helpers that compare DataFrames with expected rows or DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def sql(table_dir, statement: str):
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for table_path in Path(table_dir).glob("*.parquet"):
        connection.execute(f"create view {table_path.stem} as from '{table_path}'")
    return connection.sql(statement)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted


def assert_rows_equal(result: DataFrame, expected) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual_rows = sorted(map(tuple, result.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, table_dir, statement: str) -> None:
    expected = sql(table_dir, statement)
    assert result.columns == list(expected.columns)
    assert_rows_equal(result, expected.fetchall())
