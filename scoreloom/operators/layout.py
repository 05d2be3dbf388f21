"""The feature layout of a wide table, fitted during training and reused for scoring."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import MissingModelError, TooLargeError
from scoreloom.functions.names import make_unique, sanitize_column_names
from scoreloom.operators.features import TOTALS
from scoreloom.operators.source_sets import SourceColumns, WideSources
from scoreloom.operators.vocabulary import VOCABULARY_SCHEMA, Coverage, Vocabulary
from scoreloom.sources import paths
from scoreloom.sources.tables import (
    create_local_table,
    read_small_table,
    write_small_table,
)
from scoreloom.workspace import run_concurrently

UNKNOWN = "Unknown"
FEATURE_SCHEMA = (
    "feature_no int, feature_name string, column_name string, "
    "source string, dimension string, value string, measure string"
)
COVERAGE_SCHEMA = "threshold double, max_values int"


class Feature(NamedTuple):
    """Metadata for one feature. Sums have a measure, flags have no measure, and row statistics have no source."""

    feature_no: int
    feature_name: str
    column_name: str
    source: str | None
    dimension: str | None
    value: str | None
    measure: str | None


def _source_features(source: SourceColumns, vocabulary: Vocabulary) -> Iterator[tuple]:
    """Yield ``(name, source, dimension, value, measure)`` for a source's sum features, then its flag features."""
    if not source.measures_by_dimension:
        for measure in source.measures:
            yield f"{source.prefix}_{measure}", source.name, None, None, measure
    for dimension, measures in source.measures_by_dimension.items():
        for measure in measures:
            for value in vocabulary.buckets(source.name, dimension):
                yield f"{source.prefix}_{measure}_{dimension}_{value}", source.name, dimension, value, measure
    for dimension in source.measures_by_dimension:
        fallback = [UNKNOWN] if dimension in source.partial_dimensions else []
        for value in sorted({*vocabulary.buckets(source.name, dimension), *fallback}):
            yield f"{source.prefix}_{dimension}_{value}", source.name, dimension, value, None


@dataclass(frozen=True)
class WideLayout:
    """The ordered features of a wide table and the vocabulary they are derived from.

    ``feature_name`` embeds dimension values, so names may contain dots and line breaks or differ
    only in case. ``column_name`` is the sanitized name used in stored tables.
    """

    features: Sequence[Feature]
    vocabulary: Vocabulary
    coverage: Coverage = Coverage()

    @classmethod
    def learn(
        cls, sources: WideSources, coverage: Coverage = Coverage(), totals: bool = True
    ) -> WideLayout:
        return cls.arrange(
            sources.shapes(), Vocabulary.learn(sources, coverage), coverage, totals
        )

    @classmethod
    def arrange(
        cls,
        sources: Sequence[SourceColumns],
        vocabulary: Vocabulary,
        coverage: Coverage,
        totals: bool = True,
    ) -> WideLayout:
        entries = [
            entry
            for source in sources
            for entry in _source_features(source, vocabulary)
        ]
        entries += [(name, None, None, None, None) for name in TOTALS if totals]
        if len(entries) > coverage.max_features:
            raise TooLargeError(
                f"These sources give {len(entries):,} features; keep fewer or raise max_features."
            )
        names = make_unique(entry[0] for entry in entries)
        rows = enumerate(zip(names, sanitize_column_names(names), entries))
        return cls(
            [Feature(i, name, column, *entry[1:]) for i, (name, column, entry) in rows],
            vocabulary,
            coverage,
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return (
            len(
                paths.find(
                    spark, folder, "{feature_layout,kept_values,coverage_rule}/_SUCCESS"
                )
            )
            == 3
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WideLayout:
        if not cls.is_saved(spark, folder):
            raise MissingModelError(
                f"{folder} holds no kept values; build the training wide table first."
            )
        feature_rows, vocab_rows, (coverage_row,) = run_concurrently(
            spark,
            lambda: read_small_table(spark, f"{folder}/feature_layout", FEATURE_SCHEMA),
            lambda: read_small_table(spark, f"{folder}/kept_values", VOCABULARY_SCHEMA),
            lambda: read_small_table(spark, f"{folder}/coverage_rule", COVERAGE_SCHEMA),
        )
        return cls(
            sorted(Feature(*row) for row in feature_rows),
            Vocabulary(vocab_rows),
            Coverage(*coverage_row),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        coverage_rows = [(float(self.coverage.threshold), self.coverage.max_values)]
        run_concurrently(
            spark,
            lambda: write_small_table(
                spark, self.features, FEATURE_SCHEMA, f"{folder}/feature_layout"
            ),
            lambda: write_small_table(
                spark, self.vocabulary.rows, VOCABULARY_SCHEMA, f"{folder}/kept_values"
            ),
            lambda: write_small_table(
                spark, coverage_rows, COVERAGE_SCHEMA, f"{folder}/coverage_rule"
            ),
        )

    def source_widths(self) -> dict[str, int]:
        """Return the number of features per source, in feature order."""
        return Counter(
            feature.source for feature in self.features if feature.source is not None
        )

    def display_names(self) -> dict[str, str]:
        return {feature.column_name: feature.feature_name for feature in self.features}


def feature_compatibility(
    spark: SparkSession, training_layout: WideLayout, new_layout: WideLayout
) -> DataFrame:
    """Compare the training features with those of a layout fitted on new data. The result is advisory only."""
    old, new = (
        {feature.feature_name for feature in layout.features}
        for layout in (training_layout, new_layout)
    )
    verdict = "incompatible" if old - new else "superset" if new - old else "exact"
    names_by_status = {"shared": old & new, "missing": old - new, "extra": new - old}
    rows = [
        (name, status, verdict)
        for status, names in names_by_status.items()
        for name in sorted(names)
    ]
    return create_local_table(
        spark, rows, "feature string, status string, verdict string"
    )
