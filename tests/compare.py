"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from faultdesk.sources.feeds import SOURCE_TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over views of the source tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for source_table in SOURCE_TABLES:
            path = Path(source_table.path(data_dir))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(source_table.name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_rows = sorted(map(tuple, actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-11)
    return one == other


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error does not reorder rows."""
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    exact_keys = [
        repr(value) if not isinstance(value, float) else "" for value in values
    ]
    return exact_keys, [
        f"{round(value, 7) + 0.0:.7f}" for value in values if isinstance(value, float)
    ]
