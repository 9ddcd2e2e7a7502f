"""Helpers for comparing Spark results against DuckDB."""

import math

import duckdb
import pyarrow as pa

TABLES = [
    "device_samples",
    "registrations",
    "sample_pairs",
    "drain_rates",
    "reading_lines",
    "mining_requests",
]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 4})
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *[
            zip(*[column.to_pylist() for column in table.columns])
            for table in (actual, expected)
        ]
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(one) and math.isnan(other)
        )
    return repr(one) == repr(other)
