"""Score dimensions and measures by how informative they are, and cross-tabulate the highest ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreloom.functions.numbers import safe_divide
from scoreloom.functions.sql import array, aliased_columns, window
from scoreloom.operators.joins import LookupTable
from scoreloom.operators.ordering import top_rows
from scoreloom.operators.source_sets import CrossTabSources
from scoreloom.operators.source_tables import Source, SourceTables
from scoreloom.sources.tables import create_local_table
from scoreloom.workspace import materialize

TOP_FIELD_COUNT = 3
MAX_TABLES = 10
MAX_ROW_LABELS = 20
NULL_LABEL = "nan"
INDEX_SCHEMA = "source string, table_no int, value_field string, row_field string, col_field string"


def _rank_by_score(scores_df: DataFrame, name_col: str) -> DataFrame:
    """Rank each source's columns and flag the top ones. Window partitions hold only one row per source column."""
    ranked_df = scores_df.selectExpr(
        "*",
        f"row_number() {window(['source'], f'score DESC, {name_col}')} AS score_rank",
    )
    return ranked_df.selectExpr(
        "*", f"score_rank <= {TOP_FIELD_COUNT} AND score > 0 AS selected"
    )


def score_dimensions(counts_df: DataFrame) -> DataFrame:
    """Score dimensions, favouring high fill rate and cardinality. Constant and near-unique columns score 0.

    ``n_labels`` is the number of labels that the dimension has in a cross-tab.
    """
    is_null_label = f"coalesce(value, '{NULL_LABEL}') = '{NULL_LABEL}'"
    totals_df = counts_df.groupBy("source", "dimension").agg(
        *aliased_columns(
            distinct_count="count(value)",
            filled_share=safe_divide(
                "sum(if(value IS NULL, 0, n_rows))", "sum(n_rows)"
            ),
            n_labels=f"count_if(NOT {is_null_label}) + int(max({is_null_label} AND n_rows > 0))",
            n_rows="sum(n_rows)",
        )
    )
    score_sql = "if(distinct_count <= 1 OR 10 * distinct_count > 9 * n_rows, 0D, ln(distinct_count) * filled_share)"
    return _rank_by_score(
        totals_df.selectExpr("* EXCEPT (n_rows)", f"{score_sql} AS score"), "dimension"
    )


def score_measures(stats_df: DataFrame) -> DataFrame:
    """Score measures, favouring high fill rate, moderate variation, large magnitude and a wide range."""
    metrics_df = stats_df.selectExpr(
        "*",
        f"{safe_divide('n_values', 'n_rows')} AS filled_share",
        f"{safe_divide('std_value', 'abs(mean_value)')} AS variation",
    )
    score_sql = """CASE WHEN filled_share < 0.1D OR min_value = max_value THEN 0D
                    ELSE 0.4D * filled_share * if(variation <= 1, 1 - abs(variation - 0.5D), 0.5D)
                       + 0.3D * least(log10(abs(mean_value) + 1), 15D) / 15
                       + 0.3D * least(log10(max_value - min_value + 1), 10D) / 10 END"""
    return _rank_by_score(
        metrics_df.selectExpr(
            "source", "measure", "filled_share", f"{score_sql} AS score"
        ),
        "measure",
    )


def choose_tables(
    dimension_scores_df: DataFrame,
    measure_scores_df: DataFrame,
    max_tables: int = MAX_TABLES,
) -> DataFrame:
    """Build the cross-tab index: each pair of selected dimensions with each selected measure, in rank order.

    Table shapes are derived from the value counts, so no scan of the dimension pairs is needed.
    """
    selected_df = (
        dimension_scores_df.where("selected")
        .selectExpr(
            "source",
            "true AS is_dimension",
            "struct(score_rank, dimension AS name, n_labels) AS field",
        )
        .union(
            measure_scores_df.where("selected").selectExpr(
                "source", "false", "struct(score_rank, measure AS name, 0L AS n_labels)"
            )
        )
        .groupBy("source")
        .agg(
            *aliased_columns(
                dimensions="sort_array(collect_list(if(is_dimension, field, NULL)))",
                measures="sort_array(collect_list(if(is_dimension, NULL, field)))",
            )
        )
    )
    tables_sql = """flatten(flatten(transform(dimensions, down -> transform(
        filter(dimensions, across -> across.score_rank > down.score_rank),
        across -> transform(measures, summed -> struct(down AS down, across AS across, summed AS summed))))))"""
    return selected_df.selectExpr(
        "source", f"posexplode(slice({tables_sql}, 1, {max_tables}))"
    ).selectExpr(
        "source",
        "pos + 1 AS table_no",
        "col.summed.name AS value_field",
        "col.down.name AS row_field",
        "col.across.name AS col_field",
        f"int(least(col.down.n_labels, {MAX_ROW_LABELS})) AS n_rows",
        "col.across.n_labels AS n_columns",
    )


def cross_tabs(sources: CrossTabSources, index_df: DataFrame) -> DataFrame:
    """Compute the zero-filled cells of every cross-tab in ``index_df`` in a single scan of the sources.

    Each table includes its first 20 row labels in lexicographic order and all its column labels. Tables
    over the same two dimensions share an aggregation. Zero-filling is done per column label, so neither
    a high-cardinality dimension nor a large source is concentrated in a single task.
    """
    pair_keys = ["source", "first_table_no"]
    pairs_df = index_df.groupBy("source", "row_field", "col_field").agg(
        *aliased_columns(
            first_table_no="min(table_no)",
            value_fields="sort_array(collect_list(struct(table_no, value_field))).value_field",
        )
    )
    label_exprs = {
        column: f"coalesce({column}, '{NULL_LABEL}')"
        for column in ("row_value", "col_value")
    }
    cells_df = materialize(
        sources.pair_values(pairs_df)
        .groupBy(*pair_keys, *aliased_columns(**label_exprs))
        .agg(
            *aliased_columns(
                totals=array(f"sum(get(amounts, {i}))" for i in range(TOP_FIELD_COUNT))
            )
        )
    )
    row_labels_df = (
        top_rows(
            cells_df.selectExpr(*pair_keys, "row_value").distinct(),
            pair_keys,
            "row_value",
            MAX_ROW_LABELS,
        )
        .groupBy(*pair_keys)
        .agg(*aliased_columns(row_values="sort_array(collect_list(row_value))"))
    )
    layout_lookup = LookupTable(row_labels_df.join(pairs_df, pair_keys), pair_keys)

    # Cells beyond the row limit deduplicate to one null entry per column label, so no column label is dropped.
    is_shown = "array_contains(row_values, row_value)"
    columns_df = (
        layout_lookup.join(cells_df, ["row_value", "col_value"])
        .selectExpr(
            *pair_keys,
            "col_value",
            f"if({is_shown}, struct(row_value, totals), NULL) AS entry",
        )
        .distinct()
        .groupBy(*pair_keys, "col_value")
        .agg(*aliased_columns(totals="map_from_entries(collect_list(entry))"))
    )
    return (
        layout_lookup.join(columns_df, ["col_value"])
        .selectExpr("*", "explode(row_values) AS row_value")
        .selectExpr("*", "posexplode(value_fields) AS (measure_no, value_field)")
        .selectExpr(
            "source",
            "first_table_no + measure_no AS table_no",
            "row_field",
            "col_field",
            "value_field",
            "row_value",
            "col_value",
            "coalesce(try_element_at(totals, row_value)[measure_no], 0D) AS total",
        )
    )


def cross_tab(
    source: Source, row_field: str, col_field: str, measure: str
) -> DataFrame:
    """Sum ``measure`` by two dimensions and return ``(row_value, col_value, total)`` rows."""
    tables = SourceTables([source])
    index_df = create_local_table(
        tables.spark, [(source.name, 1, measure, row_field, col_field)], INDEX_SCHEMA
    )
    return cross_tabs(tables, index_df).selectExpr("row_value", "col_value", "total")
