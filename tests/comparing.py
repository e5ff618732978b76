"""Assertion helpers that compare results with expected rows and reference SQL queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a dataset directory."""
    connection = duckdb.connect()
    # DuckDB lowercases per character, so it misses context-sensitive Unicode rules such as final sigma.
    connection.create_function(
        "unicode_lower", lambda text: text.lower(), ["VARCHAR"], "VARCHAR"
    )
    connection.execute("CREATE MACRO lower(text) AS unicode_lower(text)")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding errors."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query on a dataset directory."""
    with open_dataset(data_dir) as connection:
        expected_table = connection.sql(query).to_arrow_table()
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (
        actual_table.schema.names == expected_table.schema.names
    ), f"{actual_table.schema.names} != {expected_table.schema.names}"
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"{actual_table.schema.types} != {expected_table.schema.types}"
    assert_same_rows(
        zip(*actual_table.to_pydict().values()),
        zip(*expected_table.to_pydict().values()),
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
