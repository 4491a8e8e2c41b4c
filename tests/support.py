"""Test helpers for comparing query results and inspecting physical plans."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the DataFrame has the expected rows, ignoring order and small floating-point differences."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            matches = [
                (
                    math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                    if isinstance(a, float) and b is not None
                    else a == b
                )
                for a, b in zip(actual_row, expected_row, strict=True)
            ]
            assert all(matches), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def _execute_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        connection.execute(sql)
        return [column[0] for column in connection.description], connection.fetchall()


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return its rows."""
    return _execute_duckdb(sql, data_dir)[1]


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    """Return all rows of a raw table."""
    return run_sql(f"FROM {table}", data_dir)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB result, which must be non-empty."""
    columns, expected = _execute_duckdb(sql, data_dir)
    assert df.columns == columns
    assert expected
    assert_same_rows(df, expected)


def pair_queries_with_sql(query_module: ModuleType, sql_module: ModuleType) -> list:
    """Build pytest parameters pairing each public query function with the SQL constant of the same name, if any."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if query.__module__ == query_module.__name__
        and not name.startswith("_")
        and hasattr(sql_module, name.upper())
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def sql_settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override `spark.sql.*` settings."""
    original_conf = {
        f"spark.sql.{name}": spark.conf.get(f"spark.sql.{name}", None)
        for name in values
    }
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_on_nth_call(n: int, func: Callable, after: bool = False) -> Callable:
    """Wrap `func` to raise `Stopped` on the nth call, before it runs or, if `after` is set, once it returns."""
    call_count = 0

    def wrapper(*args):
        nonlocal call_count
        call_count += 1
        if call_count != n or after:
            func(*args)
        if call_count == n:
            raise Stopped

    return wrapper
