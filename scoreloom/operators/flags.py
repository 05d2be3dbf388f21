"""One-hot encoding of categorical columns. Categories stay in a DataFrame to support high cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.sql import array, literal, quoted
from scoreloom.models.inputs import category_text
from scoreloom.operators.joins import LookupTable
from scoreloom.operators.ordering import quantile_range, running_totals
from scoreloom.workspace import materialize


def learn_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(flag_no, flag_name, column_name, value)`` per category, numbered by column, then code-point order."""
    values_expr = array(category_text(df, name) for name in columns)
    values_df = df.selectExpr(
        f"posexplode({values_expr}) AS (column_no, value)"
    ).distinct()
    leading_bytes = "bigint(conv(rpad(left(hex(value), 10), 10, '0'), 16, 10))"
    keyed_df = materialize(
        values_df.selectExpr(
            "*", f"shiftleft(bigint(column_no), 40) + {leading_bytes} AS lead"
        )
    )
    ranked_df = running_totals(
        keyed_df, [], quantile_range(keyed_df, "lead"), "column_no, value", rank="1"
    )
    name_expr = f"{literal(list(columns))}[column_no]"
    return ranked_df.selectExpr(
        "int(rank - 1) AS flag_no",
        f"concat({name_expr}, '_', value) AS flag_name",
        f"{name_expr} AS column_name",
        "value",
    )


def one_hot(
    df: DataFrame, flags_df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """One-hot encode ``columns``, returning ``keep_cols``, ``flag_nos``, ``active`` names and a 0/1 ``flags`` array.

    Values missing from ``flags_df`` set no flag. The dense ``flags`` array is only computed if selected.
    """
    indices = range(len(columns))
    value_exprs = (f"{category_text(df, columns[i])} AS _value{i}" for i in indices)
    encoded_df = df.selectExpr(*map(quoted, keep_cols), *value_exprs)
    for i, column in enumerate(columns):
        lookup_df = flags_df.where(f"column_name = {literal(column)}").select(
            "value", "flag_no", "flag_name"
        )
        encoded_df = LookupTable(
            lookup_df.toDF(f"_value{i}", f"_no{i}", f"_name{i}"), [f"_value{i}"]
        ).join(encoded_df, keep_cols, "left")
    flags_expr = f"transform(array_repeat(0, {flags_df.count()}), (zero, no) -> int(array_contains(flag_nos, no)))"
    return encoded_df.selectExpr(
        *map(quoted, keep_cols),
        f"array_compact({array(f'_no{i}' for i in indices)}) AS flag_nos",
        f"array_compact({array(f'_name{i}' for i in indices)}) AS active",
    ).selectExpr("*", f"{flags_expr} AS flags")
