"""Test helpers for reading, creating and comparing tables."""

import datetime
import importlib
import importlib.util
import math
from collections.abc import Iterable
from contextlib import AbstractContextManager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import discover_jobs
from starsift.session import configured
from starsift.sources.tables import SCHEMAS, table_path


def override_conf(spark: SparkSession, key: str, value: str) -> AbstractContextManager:
    return configured(spark, {key: value})


def get_reference_queries() -> dict[str, str]:
    """Return the reference SQL query for each job that defines one."""
    queries = {}
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module):
            queries[name] = getattr(importlib.import_module(module), name.upper(), None)
    return {name: sql for name, sql in queries.items() if sql}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    row_dicts = [dict(zip(empty_table.column_names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, empty_table.schema), schema
    )


def to_tuples(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _close(*pair, tolerance)
    ]
    assert not mismatches[:1], f"{len(mismatches)} of {len(expected)} rows differ"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert _types(actual) == _types(expected)
    assert_same_rows(actual, expected)


def _types(table: pa.Table) -> list:
    """Return the column types, ignoring time zones and list element names."""
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else str(dtype).partition(",")[0]
        for dtype in table.schema.types
    ]


def _sort_key(row: tuple) -> tuple:
    def normalize(value):
        if isinstance(value, datetime.datetime):
            return value.timestamp()
        return f"{value:.6g}" if isinstance(value, float) else value

    return tuple(
        repr(normalize(value))
        for value in sorted(row, key=lambda v: isinstance(v, float))
    )


def _close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-14
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in pairs
        )
    return False
