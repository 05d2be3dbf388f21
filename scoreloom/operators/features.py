"""Operators on tables that already have one column per feature."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from scoreloom.functions.numbers import as_number
from scoreloom.functions.sql import array, aliased_columns, quoted
from scoreloom.sources.tables import create_local_table

TOTALS = ("total_sum", "total_mean", "total_std", "total_max", "total_min")
MAX_CATEGORY_VALUES = 10
DICTIONARY_SCHEMA = (
    "feature_no int, feature_name string, column_name string, feature_type string, "
    "distinct_count bigint, in_model boolean"
)


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to keep the expression depth low."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def with_row_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the five row-wise ``TOTALS`` statistics over ``columns``, ignoring null and NaN.

    The sample standard deviation uses mean-centered values to avoid catastrophic cancellation on large amounts.
    """
    numeric_exprs = [
        as_number(quoted(column), df.schema[column].dataType) for column in columns
    ] or ["double(NULL)"]
    aliases = [f"_v{i}" for i in range(len(numeric_exprs))]
    summed_df = df.selectExpr(
        "*", *(f"{expr} AS {alias}" for expr, alias in zip(numeric_exprs, aliases))
    ).selectExpr(
        "*",
        f"{_balanced_sum([f'coalesce({alias}, 0D)' for alias in aliases])} AS _sum",
        f"{_balanced_sum([f'int({alias} IS NOT NULL)' for alias in aliases])} AS _n",
    )
    sum_of_squares = _balanced_sum(
        [f"coalesce(pow({alias} - _mean, 2), 0D)" for alias in aliases]
    )
    return summed_df.selectExpr("*", "try_divide(_sum, _n) AS _mean").selectExpr(
        *map(quoted, df.columns),
        "_sum AS total_sum",
        "_mean AS total_mean",
        f"if(_n > 1, sqrt({sum_of_squares} / (_n - 1)), NULL) AS total_std",
        f"greatest(NULL, {', '.join(aliases)}) AS total_max",
        f"least(NULL, {', '.join(aliases)}) AS total_min",
    )


def feature_dictionary(
    df: DataFrame,
    categories: Collection[str] = (),
    key: str = "id",
    display_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Classify each column as 'continuous', 'category', 'text' or 'other', and flag eligible model inputs.

    String columns with at most ten distinct values are categorical. Only string columns are scanned.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    distinct_counts = dict.fromkeys(string_cols, 0)
    if string_cols:
        values_df = df.selectExpr(
            f"posexplode({array(map(quoted, string_cols))}) AS (column_no, value)"
        )
        counts_df = values_df.groupBy("column_no").agg(
            *aliased_columns(n="count(DISTINCT value)")
        )
        distinct_counts |= {
            string_cols[column_no]: n for column_no, n in counts_df.collect()
        }

    entries = []
    for feature_no, field in enumerate(df.schema):
        if field.name in categories:
            feature_type = "category"
        elif isinstance(field.dataType, (NumericType, BooleanType)):
            feature_type = "continuous"
        elif field.name in distinct_counts:
            feature_type = (
                "category"
                if distinct_counts[field.name] <= MAX_CATEGORY_VALUES
                else "text"
            )
        else:
            feature_type = "other"
        feature_name = (display_names or {}).get(field.name, field.name)
        in_model = feature_type in ("continuous", "category") and field.name != key
        entries.append(
            (
                feature_no,
                feature_name,
                field.name,
                feature_type,
                distinct_counts.get(field.name),
                in_model,
            )
        )
    return create_local_table(df.sparkSession, entries, DICTIONARY_SCHEMA)
