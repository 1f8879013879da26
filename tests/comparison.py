"""Helpers for comparing query results with SQL or pure-Python reference implementations."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from boursekit.schemas import FEEDS

RUN_TIME_COLUMNS = {"loaded_at", "valid_from"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, with each feed under `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in FEEDS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given `columns` of `result` (all by default) as sorted tuples. Timestamps are in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort `rows` with nulls last. Floats only break ties, so that rounding errors do not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or (
            len(found) == len(wanted) and all(map(_values_match, found, wanted))
        ), (found, wanted)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the output of `sql`, which may omit run timestamp columns."""
    expected = run_sql(sql, data_dir)
    compared_cols = [
        name
        for name in result.columns
        if name in expected.column_names or name not in RUN_TIME_COLUMNS
    ]
    assert compared_cols == expected.column_names
    assert_same_rows(rows_of(result, *compared_cols), rows_of(expected))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
