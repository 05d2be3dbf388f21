"""Streaming ingestion of uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.joins import LookupTable
from scoreloom.sources import workbooks
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.sources.tables import write_table
from scoreloom.sources.uploads import FILE_COLUMNS
from scoreloom.sources.workbooks import IS_DATA, IS_HEADER, IS_WORKBOOK
from scoreloom.streaming.base import StreamJob
from scoreloom.workspace import materialize, run_concurrently, scratch_scope

_COUNT_AGGREGATES = {
    "n_files": f"count_if(error IS NOT NULL OR (sheet_no = 1 AND {IS_HEADER}))",
    "n_unreadable": "count(error)",
    "n_sheets": f"count_if({IS_HEADER})",
    "n_rows": f"count_if({IS_DATA})",
    "n_cells": f"sum(if({IS_DATA}, size(cells), 0))",
}


class WorkbookIngestJob(StreamJob):
    """Append workbook cells to ``cells`` and unreadable files to ``quarantine``, and maintain counts per source.

    Files are deduplicated by ``file_id`` however late a duplicate arrives; ``ledger`` records the ids already
    ingested. Each batch writes its own partition of ``cells`` and ``quarantine``, which a replay overwrites.
    """

    schema = "folder string, file_name string, " + ", ".join(
        f"{name} bigint" for name in _COUNT_AGGREGATES
    )
    key = ["folder", "file_name"]
    combine = dict.fromkeys(_COUNT_AGGREGATES, "sum")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", "file_id bigint", ["file_id"]
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return stream.where(IS_WORKBOOK).select(*FILE_COLUMNS, "file_bytes")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        with scratch_scope(self.spark):
            files_df = self.new_files(batch_df, batch_name)
            parsed_df = materialize(workbooks.read_workbooks(files_df, in_place=True))
            run_concurrently(
                self.spark,
                lambda: write_table(
                    workbooks.explode_cells(parsed_df),
                    f"{self.folder}/cells/batch_no={batch_id}",
                ),
                lambda: write_table(
                    workbooks.get_unreadable_files(parsed_df),
                    f"{self.folder}/quarantine/batch_no={batch_id}",
                ),
                lambda: self.table.upsert(
                    parsed_df.groupBy(*self.key).agg(
                        *aliased_columns(**_COUNT_AGGREGATES)
                    ),
                    batch_name,
                ),
                lambda: self.ledger.upsert(files_df.select("file_id"), batch_name),
            )

    def new_files(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Return one file per id not ingested by an earlier batch. Only ids are shuffled to find duplicates."""
        incoming_df = materialize(
            batch_df.selectExpr("*", "monotonically_increasing_id() AS arrival")
        )
        first_arrivals_df = incoming_df.groupBy("file_id").agg(
            *aliased_columns(arrival="min(arrival)")
        )
        new_ids_df = first_arrivals_df.join(
            self.ledger.read(before=batch_name), "file_id", "anti"
        )
        duplicates = LookupTable(
            incoming_df.select("arrival").join(new_ids_df, "arrival", "anti"),
            ["arrival"],
        )
        return duplicates.join(incoming_df, [], "anti")
