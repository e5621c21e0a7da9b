"""Helpers for comparing Spark results with DuckDB results or rows computed in Python."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kithstar import schemas
from kithstar.plans.catalog import sql_for, with_definitions


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a dataset directory and return its column names and rows."""
    connection = duckdb.connect()
    for table in schemas.TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def run_reference_sql(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement with the shared SQL definitions and return its rows."""
    return run_sql(with_definitions(statement), data_dir)[1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> list[tuple]:
    """Assert that columns and rows match the named query's reference SQL, and return the rows."""
    columns, rows = run_sql(sql_for(name), data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
    return rows


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = _sort_rows(df.collect())
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_equal(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalised = [
        tuple(v.timestamp() if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalised, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2, None) if math.isnan(value) else (0, round(value, 7))
    return (1, None) if value is None else (0, value)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and b is not None:
        return (
            math.isnan(b)
            if math.isnan(a)
            else math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
        )
    return a == b
