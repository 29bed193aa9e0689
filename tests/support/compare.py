"""Helpers for comparing job output with DuckDB reference results on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from auditloom.sql_twins import build_reference_sql


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(build_reference_sql(query_name)))


def get_reference_rows(query_name: str, data_dir: str | Path) -> list[dict]:
    return run_reference_sql(query_name, data_dir).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row!r:.500}, expected {expected_row!r:.500}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if hasattr(data_type, "value_type"):
            return f"list<{normalize_type(data_type.value_type)}>"
        return str(data_type).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_reference_sql(
    df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `df` has the same column names, types and rows as the named reference query."""
    found = df.toArrow()
    expected = run_reference_sql(query_name, data_dir)
    assert _normalize_schema(found) == _normalize_schema(expected), (
        _normalize_schema(found),
        _normalize_schema(expected),
    )
    assert_same_rows(_rows(found), _rows(expected))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
