"""Persisted tables that are updated by incremental merges rather than full rebuilds."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.functions.dates import utc_date
from scoreloom.functions.sql import literal, aliased_columns, quoted, row_hash
from scoreloom.operators import wide
from scoreloom.operators.layout import WideLayout
from scoreloom.operators.source_tables import Source, SourceTables
from scoreloom.operators.vocabulary import Coverage
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.sources.tables import (
    collect_small,
    create_local_table,
    union_all,
    write_table,
)
from scoreloom.workspace import materialize


class WideTableStore:
    """An incrementally updated wide table that always matches a full build over all merged batches.

    The first batch determines the vocabulary. The table stores sums and the earliest row position per
    customer and bucket, which merge exactly even with late-arriving rows. A separate ledger records
    the rows ingested from each batch. A merge reads and writes only its own batch. Keys must be
    integers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, coverage: Coverage = Coverage()
    ):
        self.spark = spark
        self.folder = folder
        self.coverage = coverage

    @cached_property
    def layout(self) -> WideLayout:
        return WideLayout.load(self.spark, self.folder)

    @cached_property
    def table(self) -> KeyedTable:
        aggregates = wide.cell_aggregates(self.layout)
        columns = (
            f"{name} {'bigint' if name == 'position' else 'double'}"
            for name in aggregates
        )
        schema = ", ".join(["id bigint", "slot int", *columns])
        return KeyedTable(
            self.spark, f"{self.folder}/customers", schema, ["id", "slot"], aggregates
        )

    def merge(self, batch: SourceTables, batch_name: str) -> bool:
        """Upsert rows not yet merged under ``batch_name``. A replay with no new rows is a no-op and returns False.

        A batch may therefore be replayed, extended or sent in parts. Rows are identified by their source's
        ``order`` column. A row resent with different values is rejected, since the sums include its old values.
        """
        batch.refuse_sensitive_columns()
        if not WideLayout.is_saved(self.spark, self.folder):
            self.layout = WideLayout.learn(batch, self.coverage, totals=False)
            self.layout.save(self.spark, self.folder)

        part_names = [batch_name]
        while self.table.has_applied(part_names[-1]):
            part_names.append(f"{batch_name}.part{len(part_names) + 1}")
        *committed_paths, ledger_path = (
            f"{self.folder}/ledger/{part_name}" for part_name in part_names
        )
        if committed_paths:
            ledger = self.spark.read.parquet(*committed_paths)
            batch = SourceTables(
                _filter_unseen_rows(source, ledger) for source in batch.sources
            )
            if all(source.rows.isEmpty() for source in batch.sources):
                return False
        # A part's ledger is read only after its upsert commits, so a failure between the two writes is safe.
        write_table(
            union_all(
                source.rows.selectExpr(*_ledger_entry_exprs(source))
                for source in batch.sources
            ),
            ledger_path,
        )
        return self.table.upsert(
            wide.aggregate_customer_cells(batch, self.layout), part_names[-1]
        )

    def merge_quarters(self, source: Source, arrival_col: str) -> None:
        """Merge a source chronologically, one batch per UTC quarter of its ``arrival_col`` timestamp."""
        column = quoted(arrival_col)
        day = utc_date(quoted(arrival_col))
        quarters = source.rows.groupBy(
            *aliased_columns(
                name=f"format_string('%04d-Q%d', year({day}), quarter({day}))"
            )
        ).agg(
            *aliased_columns(
                first=f"unix_micros(min({column}))", last=f"unix_micros(max({column}))"
            )
        )
        for batch_name, min_micros, max_micros in sorted(
            collect_small(quarters, "quarters")
        ):
            if min_micros is None:
                batch_name = "undated"
                condition = f"{column} IS NULL"
            else:
                condition = f"{column} BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
            self.merge(SourceTables([source.where(condition)]), batch_name)

    def to_long(self) -> DataFrame:
        """Return ``(id, feature, value)`` for the non-zero features; empty until the first batch is merged."""
        if not WideLayout.is_saved(self.spark, self.folder):
            return create_local_table(
                self.spark, [], "id bigint, feature string, value double"
            )
        return wide.cells_to_long(self.table.read(), self.layout)

    def to_wide(self) -> wide.WideTable:
        return wide.WideTable.from_cells(self.table.read(), self.layout)


def _ledger_entry_exprs(source: Source) -> tuple[str, str, str]:
    position = f"bigint({quoted(source.order)})"
    content_hash = row_hash(source.columns)
    return (
        f"{literal(source.name)} AS _source",
        f"{position} AS _position",
        f"{content_hash} AS _content",
    )


def _filter_unseen_rows(source: Source, ledger: DataFrame) -> Source:
    stored_hashes = ledger.where(f"_source = {literal(source.name)}").selectExpr(
        "_position", "_content AS _known"
    )
    columns = map(quoted, dict.fromkeys([source.order, *source.columns]))
    incoming = source.rows.selectExpr(*columns, *_ledger_entry_exprs(source))
    new_or_changed = materialize(
        incoming.join(stored_hashes, "_position", "left").where(
            "NOT _known <=> _content"
        )
    )
    if (
        changed := new_or_changed.where("_known IS NOT NULL")
        .select("_position")
        .first()
    ):
        raise InputError(
            f"Row {changed[0]} of {source.name!r} was merged with other values; correct it by a new row."
        )
    return replace(source, rows=new_or_changed)


class LabelStore:
    """Stores one label per customer. Later batches overwrite earlier labels, even with a lower value."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, "id bigint, label int", ["id"])

    def merge(self, labels: DataFrame, batch_name: str) -> bool:
        """Upsert ``labels`` (one per id), ignoring null labels."""
        return self.table.upsert(labels.where("label IS NOT NULL"), batch_name)

    def changes_since(self, batch_name: str) -> DataFrame:
        """Return each stored label with its value before ``batch_name`` was merged and the type of change."""
        previous_labels = self.table.read(before=batch_name).withColumnRenamed(
            "label", "previous_label"
        )
        action = """CASE WHEN previous_label IS NULL THEN 'inserted'
                         WHEN previous_label != label THEN 'updated'
                         ELSE 'unchanged' END"""
        return (
            self.table.read()
            .join(previous_labels, "id", "left")
            .selectExpr("*", f"{action} AS action")
        )
