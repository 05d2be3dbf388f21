"""Source interfaces for the wide-table and cross-tab operators, implemented by tables and workbooks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.numbers import safe_divide
from scoreloom.functions.sql import aliased_columns

# Each source's measures, split into equal-length pages and padded with None.
MeasurePages = Mapping[str, Sequence[Sequence[str | None]]]


@dataclass(frozen=True)
class SourceColumns:
    """The columns of one source that become features."""

    name: str
    prefix: str
    measures_by_dimension: Mapping[str, Sequence[str]]
    measures: Sequence[str]
    # Dimensions that are missing from all sheets of at least one customer.
    partial_dimensions: frozenset[str] = frozenset()


class SourceProfile(NamedTuple):
    """The ``dimension_counts`` DataFrame and the profiling report builders, keyed by report name."""

    dimension_counts: DataFrame
    reports: Mapping[str, Callable[[], DataFrame]]


class CountableSources(Protocol):
    spark: SparkSession

    def dimension_counts(self) -> DataFrame:
        """Return ``(source, dimension, value, n_rows)``, including a row for null even if its count is 0."""


class WideSources(CountableSources, Protocol):
    def refuse_sensitive_columns(self) -> None:
        """Raise if the features would include personal data."""

    def shapes(self) -> list[SourceColumns]:
        """Return the columns of each source, in feature order."""

    def observations(
        self, dimensions: Sequence[tuple[str, str | None]], measure_pages: MeasurePages
    ) -> DataFrame:
        """Unpivot the sources to ``(id, dimension_no, is_present, value, position, page_no, m0, ...)``.

        Each input row with a non-null key yields one row per dimension and page.
        ``dimension_no`` indexes ``dimensions``, a list of (source, name) pairs where a name of None means
        the whole row. ``is_present`` is false where the row's sheet lacks the dimension, and
        ``position`` orders a source's rows. ``measure_pages`` names the ``m`` columns of each page.
        """

    def census(self) -> SourceProfile:
        """Profile the sources by computing their value counts."""


class CrossTabSources(CountableSources, Protocol):
    def measure_statistics(self) -> DataFrame:
        """Return ``(source, measure, n_rows)`` plus the columns of ``measure_aggregates``."""

    def pair_values(self, pairs: DataFrame) -> DataFrame:
        """Return ``(source, first_table_no, row_value, col_value, amounts)`` per source row and dimension pair.

        ``pairs`` has the columns ``(source, first_table_no, row_field, col_field, value_fields)``.
        """


def measure_aggregates(value_expr: str) -> dict[str, str]:
    """Return the SQL aggregates used to summarise and score a measure."""
    return {
        "n_values": f"count({value_expr})",
        "mean_value": f"avg({value_expr})",
        "std_value": f"stddev_samp({value_expr})",
        "min_value": f"min({value_expr})",
        "max_value": f"max({value_expr})",
    }


def aggregate_column_counts(
    counts: DataFrame, is_missing: str, n_values: str = "1L"
) -> DataFrame:
    """Compute row, null and exact distinct counts per column.

    Each row of ``counts`` represents ``n_values`` distinct values.
    """
    null_count = f"sum(if({is_missing}, n_rows, 0))"
    return counts.groupBy("source", "column_name").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            null_count=null_count,
            missing_percentage=safe_divide(f"100 * {null_count}", "sum(n_rows)"),
            distinct_count=f"sum(if({is_missing}, 0, {n_values}))",
        )
    )
