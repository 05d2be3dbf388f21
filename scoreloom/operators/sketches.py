"""Single-pass approximate profiling. Shuffles one fixed-size sketch per column and task instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.sql import literal
from scoreloom.operators.source_tables import Source, SourceTables


def approx_distinct_counts(
    tables: SourceTables, by: Sequence[str] = (), precision_bits: int = 14
) -> DataFrame:
    """Compute exact non-null counts and HyperLogLog distinct estimates; 14 bits give a standard error of 0.8%."""

    def build_aggregates(source: Source, column: str) -> dict[str, str]:
        value_expr = source.value(column)
        # Hash the values first, because the sketch does not support doubles and ignores empty strings.
        sketch_expr = f"hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({value_expr})), {precision_bits})"
        return {
            "n_values": f"count({value_expr})",
            "distinct_estimate": f"hll_sketch_estimate({sketch_expr})",
        }

    return tables.summarize(
        tables.fields(lambda source: source.columns), build_aggregates, by
    )


def approx_quartiles(tables: SourceTables, relative_error: float = 0.001) -> DataFrame:
    """Compute exact count, min and max, and quartiles with a relative rank error of at most ``relative_error``."""
    accuracy = math.ceil(4 / relative_error)

    def build_aggregates(source: Source, column: str) -> dict[str, str]:
        value_expr = source.number(column)
        quartiles_expr = (
            f"percentile_approx({value_expr}, array(0.25D, 0.5D, 0.75D), {accuracy})"
        )
        return {
            "n_values": f"count({value_expr})",
            "min_value": f"min({value_expr})",
            **{
                name: f"{quartiles_expr}[{i}]"
                for i, name in enumerate(("q25", "q50", "q75"))
            },
            "max_value": f"max({value_expr})",
        }

    summary_df = tables.summarize(
        tables.fields(lambda source: source.measures), build_aggregates
    )
    return summary_df.withColumnRenamed("column_name", "measure")


def approx_top_values(tables: SourceTables, support: float = 0.01) -> DataFrame:
    """Find all key and dimension values with a relative frequency of at least ``support``, and none below half of it.

    The frequent-items sketch is sized to keep its error under ``support / 5``, so a threshold of
    ``0.75 * support`` satisfies both guarantees.
    """
    k = math.ceil(2 / support)
    max_items_tracked = math.ceil(15 / support)

    def build_aggregates(source: Source, column: str) -> dict[str, str]:
        is_not_null = f"{source.value(column)} IS NOT NULL"
        top_k_expr = f"approx_top_k({source.text(column)}, {k}, {max_items_tracked}) FILTER (WHERE {is_not_null})"
        return {"n_values": f"count_if({is_not_null})", "top": top_k_expr}

    return (
        tables.summarize(
            tables.fields(lambda source: [source.key, *source.dimensions]),
            build_aggregates,
        )
        .selectExpr(
            "source",
            "column_name",
            "inline(top) AS (value, count_estimate)",
            "n_values",
        )
        .where(f"count_estimate >= {literal(0.75 * support)} * n_values")
    )
