"""Helpers for comparing results regardless of row order and running DuckDB SQL over a data directory."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(query: str, sf_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(sf_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(query).to_arrow_table()


def to_records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    actual, expected = (
        sorted(to_records(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col], rel, absolute)
        }
        assert not mismatches, f"{mismatches} in {row}"


def _values_match(actual, expected, rel: float, absolute: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, rel, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values()), rel, absolute
        )
    return _plain(actual) == _plain(expected)


def _plain(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: dict) -> tuple:
    """Sort by exact values before floats, so that rounding errors do not change the row order."""
    exact_values = [
        repr(_plain(value))
        for value in row.values()
        if not isinstance(value, float | list | dict | None)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]
