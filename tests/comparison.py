"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, tolerating float error caused by summation order."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    normalized = _normalize_types(table)
    selected = normalized.select(columns or normalized.column_names)
    return sorted(
        _tuples(selected), key=lambda row: [(value is not None, value) for value in row]
    )


def _normalize_types(table: DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error does not affect row order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return _tuples(table.sort_by([(field.name, "ascending") for field in sort_fields]))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
