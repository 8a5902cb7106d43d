"""Test helpers for building DataFrames, comparing results and querying input tables with DuckDB."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from logwarden.definitions import build_query
from logwarden.schemas import INPUT_TABLES, struct_type
from tests.tables import to_arrow_table


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Collect rows, or only ``value_col``, into a dict keyed by ``key_col``, which must be unique."""
    rows = collect_rows(df)
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row[value_col] if value_col else row for row in rows}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_reference_query(connection: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    return connection.sql(build_query(name)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, tolerating only floating-point summation error."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\nexpected\n{expected_row}"


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        to_arrow_table(table, rows), struct_type(INPUT_TABLES[table])
    )


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, predicate: Callable
) -> None:
    """Patch a function to raise ``Stopped`` the first time its arguments satisfy ``predicate``."""
    original = getattr(target, name)

    def wrapper(*args):
        if predicate(*args):
            monkeypatch.setattr(target, name, original)
            raise Stopped
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)


def record_calls(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str
) -> list[tuple]:
    """Spy on a function and return a list that accumulates each call's positional arguments."""
    original, calls = getattr(target, name), []

    def wrapper(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def list_data_files(folder: Path) -> dict[str, list[Path]]:
    """List each table's data files. Spark generates new file names on every write."""
    return {table.name: sorted(table.rglob("part-*")) for table in folder.iterdir()}


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle in the DataFrame's physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def get_operators_above_first_scan(df: DataFrame) -> list[str]:
    """Return the names of the operators above the physical plan's leftmost scan, root first."""
    node = df._jdf.queryExecution().executedPlan().initialPlan()
    operators = []
    while node.children().size():
        operators.append(node.nodeName())
        node = node.children().head()
    return operators


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: dict) -> tuple[Iterable, Iterable]:
    values = [row[name] for name in sorted(row)]
    return (
        [repr(value) for value in values if not isinstance(value, float)],
        [value for value in values if isinstance(value, float)],
    )
