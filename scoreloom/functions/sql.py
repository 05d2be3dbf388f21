"""Helpers for building Spark SQL expressions safely.

Most expressions in this package are SQL strings, so a table with a thousand features needs
one JVM call per column rather than dozens.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quotes, backslashes and control characters, plus the dollar sign that triggers SQL variable substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")
_LONG_ARRAY = 64


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render None, a boolean, a number, a string or a list of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match.group()):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (list, tuple)):
        return array(map(literal, value))
    raise TypeError(f"No SQL literal for a {type(value).__name__}")


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def large_array(expressions: Sequence[str]) -> str:
    """Build an array from many or long expressions, bypassing whole-stage codegen.

    Whole-stage codegen would put them all in one method that is too large to compile or JIT. The
    no-op ``transform`` makes the projection fall back to regular codegen, which splits large methods.
    """
    return f"concat(transform(array({expressions[0]}), item -> item), {array(expressions[1:])})"


def array_literal(values: Iterable[object], element_type: str) -> str:
    """Build an array literal that keeps its element type even when empty.

    Long arrays use one JSON string, which the optimiser constant-folds, instead of an expression per element.
    """
    if len(values := list(values)) > _LONG_ARRAY:
        return f"from_json({literal(json.dumps(values, ensure_ascii=False))}, 'array<{element_type}>')"
    return f"CAST({literal(values)} AS array<{element_type}>)"


def explode_records(records: Sequence[Mapping[str, str]]) -> str:
    """Build a ``stack`` expression that expands each input row into one row per record of named expressions."""
    values = ", ".join(
        expression for record in records for expression in record.values()
    )
    return f"stack({len(records)}, {values}) AS ({', '.join(records[0])})"


def window(partition_by: Iterable[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause. The frame is the whole partition, or ends at the current row if ``order_by`` is set."""
    keys = ", ".join(map(quoted, partition_by))
    clauses = [f"PARTITION BY {keys}"] if keys else []
    if order_by:
        clauses.append(
            f"ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        )
    return f"OVER ({' '.join(clauses)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``groupBy``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def row_hash(columns: Iterable[str]) -> str:
    """Build a null-aware 64-bit hash. Plain ``xxhash64`` skips nulls, so it misses a value moving between columns."""
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(quoted, columns))})"


def checksum(hash_expr: str) -> str:
    """Aggregate row hashes into a checksum that is independent of row order but sensitive to duplicates."""
    return f"sum(CAST({hash_expr} AS decimal(28, 0)))"
