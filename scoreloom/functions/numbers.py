"""Strict numeric parsing. Each function takes and returns a SQL expression; invalid values become null.

Spark's built-in casts are too lenient for manually entered data: they accept 'NaN', '1d' and stray tabs.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType

from scoreloom.functions.sql import literal

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the text fully matches the pattern, ignoring leading and trailing spaces."""
    anchored_pattern = rf"\A *(?:{pattern}) *\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    return f"if({matches_pattern(text, INTEGER)}, try_cast({text} AS {sql_type}), NULL)"


def parse_decimal(text: str) -> str:
    return f"if({matches_pattern(text, DECIMAL)}, try_cast({text} AS double), NULL)"


def customer_number(text: str) -> str:
    """Parse a customer number, allowing for manual and spreadsheet formatting: '007', ' 7 ' and '7.0' are all 7."""
    is_valid = matches_pattern(text, INTEGER + r"(?:\.0)?")
    return f"if({is_valid}, try_cast(substring_index({text}, '.', 1) AS bigint), NULL)"


def nan_to_null(value: str, data_type: DataType) -> str:
    """Replace NaN with null, since both represent a missing value."""
    return (
        f"nanvl({value}, NULL)"
        if isinstance(data_type, (DoubleType, FloatType))
        else value
    )


def as_number(value: str, data_type: DataType, fallback: float | None = None) -> str:
    """Convert any column to double. Booleans become 1 or 0, and non-numeric text becomes ``fallback``."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return f"double({nan_to_null(value, data_type)})"
    parsed = parse_decimal(f"string({value})")
    if fallback is None:
        return parsed
    return f"if({value} IS NULL, NULL, coalesce({parsed}, {literal(fallback)}))"


def safe_divide(numerator: str, denominator: str, default: float | None = 0.0) -> str:
    """Divide as doubles, returning ``default`` if the denominator is zero or either operand is null."""
    return (
        f"coalesce(try_divide(double({numerator}), {denominator}), {literal(default)})"
    )


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"
