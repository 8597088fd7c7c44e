"""Helpers for comparing a job's output with the result of its reference SQL query."""

import csv
from functools import cache
from math import isclose, isnan
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from rxlantern.plans.sql import statement

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def load_expected_frame(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB and return the result as a pandas DataFrame."""
    return database(data_dir).sql(statement(name)).df()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rows align despite floating-point rounding errors."""
    floats = tuple(repr(round(x, 4)) for x in row if isinstance(x, float))
    return tuple(repr(x) for x in row if not isinstance(x, float)), floats


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
            or isnan(one)
            and isnan(other)
        )
    return one == other


def assert_same_rows(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if a != b and not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result in column names, order, types and rows."""
    expected = database(data_dir).cursor().sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types)), (
        result_df.dtypes,
        expected.types,
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def read_csv_rows(csv_dir: str) -> list[dict]:
    """Read all CSV files in a directory without Spark, in file name order."""
    rows = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
