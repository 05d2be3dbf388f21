"""Streaming jobs that maintain one or a few rows of state per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.sql import aliased_columns, quoted, window
from scoreloom.models.explain import PROBABILITY_DIGITS
from scoreloom.models.trees import TreeModel
from scoreloom.operators.metrics import band
from scoreloom.operators.source_tables import Source
from scoreloom.operators.vocabulary import Vocabulary
from scoreloom.streaming.base import StreamJob


class CustomerSums(StreamJob):
    """Aggregate row counts and sums per customer and bucket of one dimension, using the training vocabulary.

    The stream must have the same key, ordering column and column types as ``training_source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        training_source: Source,
        dimension: str,
        vocabulary: Vocabulary,
    ):
        self.like = training_source
        self.dimension = dimension
        self.vocabulary = vocabulary
        self.key = ["id", dimension]
        self.schema = self.updates(training_source.rows).schema.toNullable().toDDL()
        super().__init__(spark, folder)

    def updates(self, stream: DataFrame) -> DataFrame:
        source = self.like
        sum_exprs = {
            name: f"coalesce(sum({source.value(name)}), 0)" for name in source.measures
        }
        bucket_expr = {self.dimension: self.vocabulary.bucket(source, self.dimension)}
        return (
            stream.where(f"{quoted(source.key)} IS NOT NULL")
            .groupBy(*aliased_columns(id=quoted(source.key), **bucket_expr))
            .agg(
                *aliased_columns(
                    n_rows="count(*)",
                    **sum_exprs,
                    first_position=f"min({quoted(source.order)})",
                )
            )
        )

    def result(self) -> DataFrame:
        """Return the aggregates, with ``is_first`` flagging the bucket of each customer's earliest row.

        Each customer has few buckets, so the window partitions are small.
        """
        is_first = f"first_position = min(first_position) {window(['id'])} AS is_first"
        return self.table.read().selectExpr("* EXCEPT (first_position)", is_first)


class LatestScores(StreamJob):
    """Track each customer's latest score by ``row_no``, regardless of arrival order.

    A second query appends rows with a null id to ``quarantine``.
    """

    schema = (
        "id bigint, row_no bigint, predicted_prob double, band string, n_scored bigint"
    )
    key = ["id"]

    def __init__(self, spark: SparkSession, folder: str, model: TreeModel):
        super().__init__(spark, folder)
        self.model = model

    def updates(self, stream: DataFrame) -> DataFrame:
        latest_score = f"round(max_by(score, row_no), {PROBABILITY_DIGITS})"
        return (
            self.model.score(stream.where("id IS NOT NULL"), ["id", "row_no"])
            .groupBy("id")
            .agg(
                *aliased_columns(
                    row_no="max(row_no)",
                    predicted_prob=latest_score,
                    band=band(latest_score),
                    n_scored="count(*)",
                )
            )
        )

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        quarantine_writer = (
            stream.where("id IS NULL")
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/quarantine")
        )
        return [
            *super().start(stream, **trigger),
            self._launch(quarantine_writer, "quarantine", trigger),
        ]
