"""Test helpers for comparing Spark results with DuckDB or each other, and for injecting failures."""

import math
from contextlib import contextmanager
from unittest import mock

import duckdb
from pyspark import TaskContext

from stockcast.queries.sql import build_statement
from stockcast.schemas import INPUT_TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def load_database(data_dir):
    """Load the input tables into an in-memory DuckDB database that a test can safely modify."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def run_statement(connection, name):
    return connection.sql(build_statement(name)).fetchall()


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring order. Each may be a list or a DataFrame."""
    actual, expected = (
        _sort_rows(rows if isinstance(rows, list) else rows.collect())
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if len(left) != len(right) or not all(map(_values_equal, left, right))
    ]
    assert not mismatches[
        :3
    ], f"{len(mismatches)} rows differ, such as {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(result_df, connection, name):
    """Assert that the DataFrame matches the columns, types and rows of the named SQL statement."""
    duckdb_schema = connection.sql(f"DESCRIBE {build_statement(name)}").fetchall()
    expected_dtypes = [
        (column, SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype, *_ in duckdb_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(result_df, run_statement(connection, name))


def column(df, name, by="stock_code"):
    """Collect column ``name`` into a dictionary keyed by column ``by``."""
    return dict(df.select(by, name).collect())


class Outage(Exception):
    """A failure injected by a test."""


@contextmanager
def outage(target, method_name, should_fail=lambda *args: True):
    """Patch a method to raise ``Outage`` instead of running for calls that match ``should_fail``."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        if should_fail(*args):
            raise Outage(method_name)
        return original(*args, **kwargs)

    with mock.patch.object(target, method_name, wrapper):
        yield


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all its batches."""

    def emit_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    struct_df = df.selectExpr("struct(*) AS row")
    return struct_df.mapInArrow(emit_then_fail_once, struct_df.schema).select("row.*")
