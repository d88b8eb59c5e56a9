"""Test helpers for collecting and comparing query results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from coldaisle.sources.schemas import SCHEMAS

# Columns holding JSON objects. Comparisons ignore their key order and formatting.
JSON_COLUMNS = {"payload", "labels", "attributes", "current_values"}


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_values(frame: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values if only one column is given."""
    rows = sorted(
        (tuple(row.values()) for row in rows_of(frame.select(*columns))), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> list[dict]:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in tables:
            path = Path(data_dir) / f"{table_name}.parquet"
            if files := list(path.glob("*.parquet")) if path.is_dir() else [path]:
                connection.read_parquet(list(map(str, files))).create_view(table_name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    if actual and expected:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])}, expected {list(expected[0])}"
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{len(actual)} rows, expected {len(expected)}; (got, expected) {mismatches} in {actual_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _normalize_row(row: dict) -> dict:
    def normalize_value(name: str, value):
        if name in JSON_COLUMNS and isinstance(value, str):
            return json.dumps(json.loads(value), sort_keys=True)
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return {name: normalize_value(name, value) for name, value in row.items()}


def _sort_key(row: dict | tuple) -> list:
    """Build a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    values = list(row.values()) if isinstance(row, dict) else row
    exact_keys = [
        (
            (0, 0)
            if value is None or isinstance(value, float)
            else (1, _to_sortable(value))
        )
        for value in values
    ]
    return exact_keys + [
        round(value, 6) if isinstance(value, float) else -math.inf for value in values
    ]


def _to_sortable(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected
