"""Jobs that analyse sources automatically and write cross-tabs of their highest-scoring columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import array_literal, literal, aliased_columns
from scoreloom.operators.cross_tabs import (
    MAX_TABLES,
    choose_tables,
    cross_tabs,
    score_dimensions,
    score_measures,
)
from scoreloom.operators.profile import grouped_quartiles, numeric_summary
from scoreloom.operators.source_tables import SourceTables
from scoreloom.operators.vocabulary import top_values
from scoreloom.operators.workbook_sources import WorkbookIntake, WorkbookStacks
from scoreloom.sources.csv_tables import write_csv, write_report
from scoreloom.sources.settings import Settings
from scoreloom.sources.tables import collect_to_local_table, write_and_reload, union_all
from scoreloom.workspace import materialize, run_concurrently


def analyse_sources(
    tables: SourceTables,
    output_dir: str,
    source: str | None = None,
    max_tables: int = MAX_TABLES,
) -> DataFrame:
    """Write ``cross_tabs`` and their ``index`` for one source or all sources, and return the cross-tabs.

    Also writes a summary of the selected measures and the top values of the selected dimensions to ``reports``.
    """
    tables = SourceTables([tables[source]]) if source else tables
    counts, measures = run_concurrently(
        tables.spark,
        lambda: materialize(tables.dimension_counts()),
        lambda: collect_to_local_table(
            score_measures(tables.measure_statistics()).where("selected"), "measures"
        ),
    )
    dimensions = collect_to_local_table(
        score_dimensions(counts).where("selected"), "dimensions"
    )

    def write_cross_tabs() -> DataFrame:
        index = write_and_reload(
            choose_tables(dimensions, measures, max_tables), f"{output_dir}/index"
        )
        return write_and_reload(cross_tabs(tables, index), f"{output_dir}/cross_tabs")

    def report_measures() -> None:
        fields = [(tables[row.source], row.measure) for row in measures.collect()]
        write_report(
            numeric_summary(tables, fields),
            f"{output_dir}/reports/numeric_summary",
            "source",
            "measure",
        )

    def report_dimensions() -> None:
        top_values_df = top_values(
            counts.join(F.broadcast(dimensions), ["source", "dimension"], "left_semi")
        )
        write_report(
            top_values_df,
            f"{output_dir}/reports/top_values",
            "source",
            "dimension",
            "value_rank",
        )

    return run_concurrently(
        tables.spark, write_cross_tabs, report_measures, report_dimensions
    )[0]


def analyse_workbooks(
    files: DataFrame,
    settings: Settings,
    output_dir: str,
    file_name: str | None = None,
    max_tables: int = MAX_TABLES,
) -> DataFrame:
    """Write ``cross_tabs`` and their ``index`` for the workbooks, and return the cross-tabs.

    Filters by ``file_name`` if given. Also writes the same ``reports`` as ``summarise_workbooks``.
    """
    stacks = _load_workbook_stacks(files, settings, output_dir, file_name)
    counts = materialize(stacks.dimension_counts())

    def write_cross_tabs() -> DataFrame:
        dimensions = score_dimensions(counts)
        measures = score_measures(stacks.measure_statistics())
        index = write_and_reload(
            choose_tables(dimensions, measures, max_tables), f"{output_dir}/index"
        )
        return write_and_reload(cross_tabs(stacks, index), f"{output_dir}/cross_tabs")

    return run_concurrently(
        stacks.spark, write_cross_tabs, lambda: _summarise(stacks, counts, output_dir)
    )[0]


def summarise_workbooks(
    files: DataFrame, settings: Settings, output_dir: str, file_name: str | None = None
) -> DataFrame:
    """Profile the workbooks' highest-scoring columns and return one row per column.

    Filters by ``file_name`` if given. Writes to ``reports`` the ``numeric_summary`` of the selected
    measures, the ``top_values`` of the selected dimensions, and the ``refused_files``, which are skipped.
    """
    stacks = _load_workbook_stacks(files, settings, output_dir, file_name)
    return _summarise(stacks, materialize(stacks.dimension_counts()), output_dir)


def _load_workbook_stacks(
    files: DataFrame, settings: Settings, output_dir: str, file_name: str | None
) -> WorkbookStacks:
    intake = WorkbookIntake(
        files.where(f"file_name = {literal(file_name)}") if file_name else files,
        settings,
    )
    report_rejected_files = partial(
        write_csv, intake.refused, f"{output_dir}/reports/refused_files"
    )
    return run_concurrently(
        intake.spark, partial(WorkbookStacks, intake), report_rejected_files
    )[0]


def _summarise(stacks: WorkbookStacks, counts: DataFrame, output_dir: str) -> DataFrame:
    def report_measures() -> DataFrame:
        keys = ["source", "measure"]
        statistics = stacks.measure_statistics()
        selected = (
            score_measures(statistics).where("selected").select(*keys, "score_rank")
        )
        quartiles = grouped_quartiles(stacks.measure_values(selected), keys)
        summary = materialize(
            selected.join(statistics, keys)
            .join(quartiles, keys)
            .select(
                *keys,
                "score_rank",
                "n_values",
                "mean_value",
                "std_value",
                "min_value",
                "q25",
                "q50",
                "q75",
                "max_value",
            )
        )
        write_report(
            summary, f"{output_dir}/reports/numeric_summary", "source", "score_rank"
        )
        return summary.selectExpr(
            "source",
            "measure AS column_name",
            "'measure' AS role",
            "* EXCEPT (source, measure)",
            f"{array_literal([], 'string')} AS top_values",
            f"{array_literal([], 'bigint')} AS top_counts",
        )

    def report_dimensions() -> DataFrame:
        keys = ["source", "dimension"]
        selected = (
            score_dimensions(counts).where("selected").select(*keys, "score_rank")
        )
        non_null_counts = (
            counts.where("value IS NOT NULL")
            .groupBy(*keys)
            .agg(*aliased_columns(n_values="sum(n_rows)"))
        )
        top_values_df = materialize(
            top_values(counts).join(selected, keys).join(non_null_counts, keys)
        )
        write_report(
            top_values_df,
            f"{output_dir}/reports/top_values",
            "source",
            "score_rank",
            "value_rank",
        )
        ranked = "sort_array(collect_list(struct(value_rank, value, n_rows)))"
        return top_values_df.groupBy(
            "source",
            "score_rank",
            "n_values",
            *aliased_columns(column_name="dimension"),
        ).agg(
            *aliased_columns(
                role="'dimension'",
                top_values=f"{ranked}.value",
                top_counts=f"{ranked}.n_rows",
            )
        )

    return union_all(run_concurrently(stacks.spark, report_measures, report_dimensions))
