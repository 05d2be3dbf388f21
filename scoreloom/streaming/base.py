"""Shared components for streaming jobs: a file source and an exactly-once table sink.

Jobs aggregate in update mode without a watermark, because late data must be included. State has
one entry per key of the target table, and map-side aggregation limits skew from hot keys.
Each micro-batch contains full updated totals and is upserted under its batch ID, so replaying it
after a restart is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.sources import paths
from scoreloom.sources.keyed_table import KeyedTable


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet files, or a single file, with an explicit schema."""
    if paths.is_file(spark, path):
        # The file source only accepts a single file as a glob pattern.
        folder, file_name = path.rsplit("/", 1)
        path = f"{folder}/{{{file_name}}}"
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(path)


class StreamJob(ABC):
    """Base class for jobs that maintain a keyed table under ``folder``. Reuse the folder to resume a job."""

    schema: str
    key: list[str]
    combine: dict[str, str] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.key, self.combine
        )

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_df, f"batch-{batch_id}"):
            # Already committed before a restart, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.save(format="noop", mode="overwrite")

    def result(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job in the background.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. By default, data is processed as soon as it arrives.
        """
        writer = (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        return [self._launch(writer, "table", trigger)]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the report."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str, trigger: dict[str, object]
    ) -> StreamingQuery:
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(
            checkpointLocation=f"{self.folder}/checkpoints/{checkpoint_name}"
        )
