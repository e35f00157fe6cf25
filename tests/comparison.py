"""Helpers for asserting that Spark and DuckDB results have the same columns, types and rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tierforge.sources.schemas import INPUTS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUTS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def _values_equal(row: tuple) -> tuple:
    exact = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    rounded = [float(f"{value:.6g}") for value in row if isinstance(value, float)]
    return [value is None for value in row], exact, rounded


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates, with a float tolerance of 1e-9."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_values_equal)
        expected = sorted(expected, key=_values_equal)
    for left, right in zip(actual, expected):
        if left != right:
            assert len(left) == len(right) and all(
                map(_same, left, right)
            ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | Path, ordered: bool = False
) -> int:
    """Assert that ``df`` matches ``sql`` run in DuckDB over ``data_dir``; return the row count."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        expected_rows = _arrow_to_tuples(expected.to_arrow_table())
    assert_same_rows(_arrow_to_tuples(df.toArrow()), expected_rows, ordered)
    return len(expected_rows)
