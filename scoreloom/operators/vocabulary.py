"""Select the dimension values that get their own features, and bucket the rest as 'other'."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.functions.numbers import safe_divide
from scoreloom.functions.sql import literal, aliased_columns, window, with_columns
from scoreloom.operators.ordering import top_rows
from scoreloom.operators.source_sets import CountableSources
from scoreloom.operators.source_tables import Source
from scoreloom.sources.tables import collect_small, create_local_table

OTHER_BUCKET = "other"
DIMENSION_KEYS = ["source", "dimension"]
VOCABULARY_SCHEMA = "source string, dimension string, value string, value_rank int, n_rows bigint, cumulative_share double"


@dataclass(frozen=True)
class Coverage:
    """Keep the most frequent values until they cover more than ``threshold`` of the non-null rows.

    Sources that would produce more than ``max_features`` features are rejected rather than truncated.
    """

    threshold: float = 0.95
    max_values: int = 50
    max_features: int = 200_000

    def __post_init__(self):
        if not 0 <= self.threshold <= 1 or self.max_values < 1:
            raise InputError(
                "The coverage threshold lies from 0 to 1, and at least one value is kept."
            )


def _rank_by_frequency(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` values of each dimension, ranked by frequency.

    Null is ranked last rather than filtered out, so this shares a shuffle with the totals aggregation.
    """
    return top_rows(counts, DIMENSION_KEYS, "value IS NULL, n_rows DESC, value", k)


def top_values(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null values of each dimension, breaking ties lexicographically."""
    ranked = _rank_by_frequency(counts.where("value IS NOT NULL"), k)
    return ranked.selectExpr(*DIMENSION_KEYS, "rank AS value_rank", "value", "n_rows")


def select_vocabulary(counts: DataFrame, coverage: Coverage = Coverage()) -> DataFrame:
    """Return one row per dimension with ``n_values``, ``distinct_count`` and the selected values in ``kept``.

    A value is selected if the cumulative share of higher-ranked values is at most the threshold, so the
    top value always qualifies. The comparison uses decimals: hitting the threshold exactly includes one more.
    """
    totals = counts.groupBy(*DIMENSION_KEYS).agg(
        *aliased_columns(
            n_values="sum(if(value IS NULL, 0, n_rows))", distinct_count="count(value)"
        )
    )
    candidates = (
        _rank_by_frequency(counts, coverage.max_values)
        .selectExpr("*", f"sum(n_rows) {window(DIMENSION_KEYS, 'rank')} AS rows_so_far")
        .groupBy(*DIMENSION_KEYS)
        .agg(
            *aliased_columns(
                top="sort_array(collect_list(struct(rank, value, n_rows, rows_so_far)))"
            )
        )
    )
    is_selected = f"v.value IS NOT NULL AND v.rows_so_far - v.n_rows <= {coverage.threshold:.12f}BD * n_values"
    return totals.join(candidates, DIMENSION_KEYS, "full").selectExpr(
        *DIMENSION_KEYS,
        "n_values",
        "distinct_count",
        f"filter(top, v -> {is_selected}) AS kept",
    )


def explode_vocabulary(vocabulary_df: DataFrame) -> DataFrame:
    """Explode the output of ``select_vocabulary`` to one row per value, matching ``VOCABULARY_SCHEMA``."""
    return vocabulary_df.selectExpr(
        *DIMENSION_KEYS, "n_values", "inline(kept)"
    ).selectExpr(
        *DIMENSION_KEYS,
        "value",
        "rank AS value_rank",
        "n_rows",
        "rows_so_far / n_values AS cumulative_share",
    )


def coverage_report(
    vocabulary_df: DataFrame, coverage: Coverage = Coverage()
) -> DataFrame:
    """Report each dimension's vocabulary coverage and the reason any values were excluded."""
    reason = f"""CASE WHEN n_values = 0 THEN 'no_data'
                      WHEN size(kept) = distinct_count THEN 'within_threshold'
                      WHEN size(kept) = {coverage.max_values} THEN 'exceeds_max_top_k'
                      ELSE 'below_coverage_threshold' END"""
    return vocabulary_df.selectExpr(
        *DIMENSION_KEYS,
        "distinct_count",
        "size(kept) AS kept_count",
        f"{safe_divide('array_max(kept.rows_so_far)', 'n_values')} AS coverage",
        f"{reason} AS reason",
    )


class Vocabulary:
    """The selected values of every dimension: at most ``max_values`` each, regardless of data size."""

    def __init__(self, rows: Iterable[Row]):
        self.rows = sorted(
            rows, key=lambda row: (row.source, row.dimension, row.value_rank)
        )
        self._values = {}
        for row in self.rows:
            self._values.setdefault((row.source, row.dimension), []).append(row.value)

    @classmethod
    def from_table(cls, df: DataFrame) -> Vocabulary:
        return cls(collect_small(df, "kept values"))

    @classmethod
    def learn(
        cls, sources: CountableSources, coverage: Coverage = Coverage()
    ) -> Vocabulary:
        return cls.from_table(
            explode_vocabulary(select_vocabulary(sources.dimension_counts(), coverage))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_table(spark, self.rows, VOCABULARY_SCHEMA)

    def values(self, source: str, dimension: str) -> Sequence[str]:
        return self._values.get((source, dimension), [])

    def buckets(self, source: str, dimension: str) -> list[str]:
        """Return the vocabulary values plus 'other', in code-point order. A literal 'other' shares that bucket."""
        return sorted({*self.values(source, dimension), OTHER_BUCKET})

    def bucket(self, source: Source, dimension: str) -> str:
        """Return SQL that keeps in-vocabulary values and maps the rest to 'other'."""
        value = source.text(dimension)
        in_list = ", ".join(map(literal, self.buckets(source.name, dimension)))
        return f"if({value} IN ({in_list}), {value}, '{OTHER_BUCKET}')"


def bucket_rare_values(source: Source, vocabulary: Vocabulary) -> DataFrame:
    """Return the source's rows with rare, unseen and null dimension values replaced by 'other'."""
    return with_columns(
        source.rows,
        **{name: vocabulary.bucket(source, name) for name in source.dimensions},
    )


def vocabulary_drift(
    train: CountableSources, predict: CountableSources, vocabulary: Vocabulary
) -> DataFrame:
    """Report drift between training and prediction data for each dimension.

    Includes vocabulary coverage of both datasets, counts of unseen values, and the number of
    vocabulary values absent from the prediction data.
    """
    value_keys = [*DIMENSION_KEYS, "value"]
    counts = (
        train.dimension_counts()
        .selectExpr(*value_keys, "n_rows AS n_train", "0L AS n_predict")
        .union(predict.dimension_counts().selectExpr(*value_keys, "0L", "n_rows"))
        .groupBy(*value_keys)
        .agg(
            *aliased_columns(
                **{
                    n: f"sum(if(value IS NULL, 0, {n}))"
                    for n in ("n_train", "n_predict")
                }
            )
        )
    )
    vocabulary_df = vocabulary.to_table(train.spark).selectExpr(
        *value_keys, "true AS is_kept"
    )
    return (
        counts.join(F.broadcast(vocabulary_df), value_keys, "left")
        .groupBy(*DIMENSION_KEYS)
        .agg(
            *aliased_columns(
                train_coverage=safe_divide(
                    "sum(if(is_kept, n_train, 0))", "sum(n_train)"
                ),
                predict_coverage=safe_divide(
                    "sum(if(is_kept, n_predict, 0))", "sum(n_predict)"
                ),
                new_values="count_if(n_train = 0 AND n_predict > 0)",
                new_rows="sum(if(n_train = 0, n_predict, 0))",
                vanished_values="int(count_if(is_kept AND n_predict = 0))",
            )
        )
    )
