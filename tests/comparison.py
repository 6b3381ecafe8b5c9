"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from kerbflow.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
    return connection


def query_duckdb(sql: str, data_dir) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql: str, data_dir) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(df.collect(), expected.fetchall())


def count_parquet_rows(folder) -> int:
    """Count the rows in all Parquet files under a folder, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def run_checks_concurrently(request, spark, check):
    """Run ``check`` in a thread pool for each selected test that uses the calling fixture, and yield the futures.

    Small inputs would otherwise leave most cores idle. Each check gets its own session and its test's parameters.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        test.nodeid: pool.submit(check, spark.newSession(), **test.callspec.params)
        for test in tests
    }
    pool.shutdown(cancel_futures=True)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> list:
    def value_sort_key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return list(map(value_sort_key, row))
