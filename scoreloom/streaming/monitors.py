"""Streaming data quality and fairness monitors. Late-arriving rows update the day or month they belong to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.dates import utc_date
from scoreloom.functions.numbers import nan_to_null
from scoreloom.functions.sql import literal, aliased_columns, quoted, explode_records
from scoreloom.operators.fairness import confusion_counts, group_of, measure_aggregates
from scoreloom.operators.metrics import filter_valid_scores
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.streaming.base import StreamJob


class MissingValuesMonitor(StreamJob):
    """Track the percentage of null or NaN values in each of ``columns`` per UTC day of the ``arrival`` timestamp."""

    schema = "load_day date, column_name string, total_values bigint, null_count bigint, missing_percentage double"
    key = ["load_day", "column_name"]

    def __init__(
        self, spark: SparkSession, folder: str, arrival: str, columns: Sequence[str]
    ):
        super().__init__(spark, folder)
        self.arrival, self.columns = arrival, columns

    def updates(self, stream: DataFrame) -> DataFrame:
        null_counts, records = {}, []
        for i, column in enumerate(self.columns):
            null_counts[f"nulls{i}"] = (
                f"count_if({nan_to_null(quoted(column), stream.schema[column].dataType)} IS NULL)"
            )
            records.append({"column_name": literal(column), "null_count": f"nulls{i}"})
        return (
            stream.groupBy(*aliased_columns(load_day=utc_date(quoted(self.arrival))))
            .agg(*aliased_columns(total_values="count(*)", **null_counts))
            .selectExpr("load_day", "total_values", explode_records(records))
            .selectExpr("*", "100 * null_count / total_values AS missing_percentage")
        )


class FairnessMonitor(StreamJob):
    """Track each model's fairness metrics across the groups of ``attribute`` per UTC month of ``scored_at``.

    The stream maintains confusion counts per group, and each micro-batch recomputes the affected months.
    """

    schema = (
        "model_name string, month_start date, group_value string, "
        "tp bigint, fp bigint, fn bigint, tn bigint, score_sum double"
    )
    key = ["model_name", "month_start", "group_value"]
    report_schema = (
        "model_name string, month_start date, n_rows bigint, mean_score double, n_groups bigint, "
        "demographic_parity double, equal_opportunity double"
    )
    month = ["model_name", "month_start"]

    def __init__(self, spark: SparkSession, folder: str, attribute: str):
        super().__init__(spark, folder)
        self.attribute = attribute
        self.report = KeyedTable(
            spark, f"{folder}/report", self.report_schema, self.month
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_valid_scores(stream).where("scored_at IS NOT NULL")
        with_month_df = valid_df.selectExpr(
            "*", f"trunc({utc_date('scored_at')}, 'MONTH') AS month_start"
        )
        return confusion_counts(with_month_df, self.month, group_of(self.attribute))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        row_count = "sum(tp + fp + fn + tn)"
        updated_months_df = self.table.written_by(f"batch-{batch_id}").select(
            F.struct(*self.month).alias("touched")
        )
        counts_df = self.table.read().join(
            updated_months_df, F.struct(*self.month) == F.col("touched"), "semi"
        )
        report_df = counts_df.groupBy(*self.month).agg(
            *aliased_columns(
                n_rows=row_count,
                mean_score=f"sum(score_sum) / {row_count}",
                n_groups="count(*)",
                **measure_aggregates(),
            )
        )
        self.report.upsert(report_df, f"batch-{batch_id}")

    def result(self) -> DataFrame:
        return self.report.read()
