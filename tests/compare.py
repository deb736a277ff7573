"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: Path | str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch(data_dir: Path | str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def assert_matches_sql(
    result: DataFrame, data_dir: Path | str, sql: str, ignored_columns=()
) -> None:
    """Assert that the schema and rows match the query, which must omit ``ignored_columns``."""
    expected = connect(data_dir).sql(sql)
    result = result.drop(*ignored_columns)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result.collect(), expected.fetchall(), result.columns)


def assert_same_rows(actual, expected, columns=()) -> None:
    """Assert that rows match in any order, with float tolerance and payloads compared as JSON."""
    actual = _normalize_rows(actual, columns)
    expected = _normalize_rows(expected, columns)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_rows(rows, columns) -> list[list]:
    rows = [list(row) for row in rows]
    if "payload" in columns:
        for row in rows:
            row[columns.index("payload")] = _parse_json(row[columns.index("payload")])
    exact_types = str | int | None
    return sorted(
        rows,
        key=lambda row: [
            repr(value) if isinstance(value, exact_types) else str(value)
            for value in row
            if not isinstance(value, float | dict)
        ],
    )


def _parse_json(text: str) -> dict:
    try:
        return {"value": json.loads(text)}
    except ValueError:
        return {"unreadable": text}


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
