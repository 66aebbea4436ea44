"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple, float_mask: list[bool]) -> list:
    exact_values = [
        repr(value)
        for value, is_float in zip(row, float_mask, strict=True)
        if not is_float
    ]
    float_values = [
        value for value, is_float in zip(row, float_mask, strict=True) if is_float
    ]
    return [
        exact_values,
        [
            math.inf if value is None else float(f"{value:.7g}")
            for value in float_values
        ],
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    rows = zip(
        *(map(_normalise_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=lambda row: _sort_key(row, float_mask))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names match in order and that rows, including duplicates, match in any order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
