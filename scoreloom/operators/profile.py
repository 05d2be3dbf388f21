"""Exact data profiling for source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.ordering import (
    RankInterval,
    order_statistics,
    quantile_range,
    running_totals,
    top_rows,
)
from scoreloom.operators.source_sets import aggregate_column_counts, measure_aggregates
from scoreloom.operators.source_tables import IS_MISSING, Field, SourceTables
from scoreloom.sources.tables import create_local_table, union_all
from scoreloom.workspace import materialize

QUARTILES = (1, 2, 3)
SUMMARY_SCHEMA = (
    "source string, measure string, n_values bigint, mean_value double, std_value double, "
    "min_value double, q25 double, q50 double, q75 double, max_value double"
)


def profile_columns(tables: SourceTables, samples: int = 10) -> DataFrame:
    """Profile each key, dimension and measure: data type, missing percentage, distinct count and smallest values."""
    key_cols = ["source", "column_name"]
    counts_df = tables.column_counts()
    smallest_df = top_rows(
        counts_df, key_cols, f"{IS_MISSING}, text, whole, real, n_rows", samples
    )
    samples_df = smallest_df.groupBy(*key_cols).agg(
        *aliased_columns(
            text_samples="sort_array(collect_list(text))",
            number_samples="sort_array(collect_list(coalesce(double(whole), real)))",
        )
    )
    types_df = create_local_table(
        tables.spark,
        [
            (s.name, name, s.data_type(name).simpleString())
            for s, name in tables.fields(lambda s: s.columns)
        ],
        "source string, column_name string, data_type string",
    )
    profile_df = (
        aggregate_column_counts(counts_df, IS_MISSING)
        .join(samples_df, key_cols, "full")
        .join(F.broadcast(types_df), key_cols, "left")
    )
    return profile_df.selectExpr(
        *key_cols,
        "data_type",
        "n_rows",
        "null_count",
        "missing_percentage",
        "distinct_count",
        "text_samples",
        "number_samples",
    )


def _get_quartile_ranks(n_values: int, quartile: int) -> tuple[int, int, float]:
    """Return the lower and upper ranks of a quartile and the interpolation fraction between them."""
    lower_idx, remainder = divmod(quartile * (n_values - 1), 4)
    return lower_idx + 1, lower_idx + 1 + (remainder > 0), remainder / 4


def numeric_summary(
    tables: SourceTables, fields: Sequence[Field] | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact interpolated quartiles of ``fields`` (default: all measures)."""
    fields = tables.fields(lambda source: source.measures) if fields is None else fields
    if not fields:
        return create_local_table(tables.spark, [], SUMMARY_SCHEMA)
    summary_df = tables.summarize(
        fields, lambda source, column: measure_aggregates(source.number(column))
    )
    stats_by_field = {
        (row.source, row.column_name): row for row in summary_df.collect()
    }
    stats = [stats_by_field[source.name, column] for source, column in fields]

    intervals = []
    for field_no, row in enumerate(stats):
        ranks = {
            rank
            for quartile in QUARTILES
            for rank in _get_quartile_ranks(row.n_values, quartile)[:2]
            if row.n_values
        }
        intervals.append(
            RankInterval(
                field_no, row.min_value, row.max_value, row.n_values, sorted(ranks)
            )
        )
    values_df = union_all(
        tables.unpivot(fields, lambda source, column: {"value": source.number(column)})
    )
    order_stats = order_statistics(
        values_df.withColumnRenamed("field_no", "group_no"), intervals, log_scale=True
    )

    def interpolate_quartile(field_no: int, quartile: int) -> float | None:
        if not stats[field_no].n_values:
            return None
        lower, upper, fraction = _get_quartile_ranks(stats[field_no].n_values, quartile)
        return order_stats[field_no, lower] + fraction * (
            order_stats[field_no, upper] - order_stats[field_no, lower]
        )

    rows = [
        (
            *row[:-1],
            *(interpolate_quartile(field_no, quartile) for quartile in QUARTILES),
            row.max_value,
        )
        for field_no, row in enumerate(stats)
    ]
    return create_local_table(tables.spark, rows, SUMMARY_SCHEMA)


def grouped_quartiles(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact interpolated quartiles of ``value`` for any number of groups, without collecting them."""
    counts_df = materialize(
        df.groupBy(*group_cols, "value").agg(*aliased_columns(n="count(*)"))
    )
    ranked_df = running_totals(
        counts_df, group_cols, quantile_range(counts_df, "value"), "value", rank="n"
    )
    quartile_exprs = {}
    for quartile in QUARTILES:
        position = f"{quartile} * (rank_total - 1) / 4"
        lower, upper = (
            f"min(if(rank > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quartile_exprs[f"q{25 * quartile}"] = (
            f"{lower} + max({position} % 1) * ({upper} - {lower})"
        )
    return ranked_df.groupBy(*group_cols).agg(*aliased_columns(**quartile_exprs))
