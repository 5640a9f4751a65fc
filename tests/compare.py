"""Compare results as multisets of plain tuples."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from itertools import repeat
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {table.stem} AS FROM '{table / '*.parquet' if table.is_dir() else table}'"
        )
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall(), tolerance)


def collect_normalized_rows(result) -> list[tuple]:
    """Collect rows as tuples of Python values, with timestamps as naive UTC regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(collect_normalized_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted, repeat(tolerance))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so that rounding errors do not reorder rows."""
    return repr([value for value in row if not isinstance(value, float)]), [
        value for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=tolerance)
    return type(got) is type(wanted) and got == wanted
