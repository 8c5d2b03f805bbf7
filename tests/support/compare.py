"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("speeches", "speech_feed", "stop_words", "focus_parties")


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(source: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or an iterable of tuples or dicts to a list of tuples."""
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        return list(zip(*(column.to_pylist() for column in source.columns)))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in source]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(rows(side), key=_non_float_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(sql))
    actual = df.toArrow()
    assert list(map(_field_ddl, actual.schema)) == list(
        map(_field_ddl, expected.schema)
    )
    assert_same_rows(actual, expected)


def _field_ddl(field: pa.Field) -> str:
    dtype = (
        f"list<{field.type.value_type}>" if pa.types.is_list(field.type) else field.type
    )
    return f"{field.name} {dtype}"


def _non_float_key(value) -> str:
    if isinstance(value, tuple | list):
        return "\0".join(map(_non_float_key, value))
    return "" if isinstance(value, float) else str(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    are_floats = isinstance(actual, float) and isinstance(expected, float)
    return are_floats and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
