"""Helpers for collecting results and comparing them with the reference SQL definitions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from hearthledger.definitions import get_definition_sql, inline_dependencies
from hearthledger.sources.schemas import SOURCE_SCHEMAS

# Plan nodes for Cartesian or nested loop joins, row-at-a-time Python UDFs, and grouped UDFs with no grouping key.
UNSCALABLE_NODES = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|GroupsIn(?:Pandas|Arrow) [^\[]"
)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by their non-float values."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict that maps a unique key to one column's value, or to a tuple for multiple columns."""
    rows = collect_sorted_rows(df.select(key, *columns))
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


@cache
def _connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(source_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query that can reference source tables and SQL definitions by name."""
    return _connect_duckdb(source_dir).sql(inline_dependencies(query))


def assert_matches_definition(df: DataFrame, name: str, source_dir: str) -> int:
    return assert_matches_sql(df, get_definition_sql(name), source_dir)


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> int:
    """Assert that the schema and rows match ``query``, with a tolerance for doubles, and return the row count."""
    expected = _connect_duckdb(source_dir).sql(query)
    duckdb_to_spark_types = {"varchar": "string", "integer": "int"}
    types = [
        duckdb_to_spark_types.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} != {expected.columns} of {types}"

    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected.fetchall())
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    return len(actual_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
