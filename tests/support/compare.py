"""Compare tables ignoring row order, with a tolerance for floating-point error caused by summation order."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
