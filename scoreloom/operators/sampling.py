"""Exact-size random sampling that is independent of partitioning and row order.

Rows are ranked by a seeded hash of their key, which must be unique; integer keys have no hash collisions.
The hash threshold for the requested sample size is found by counting and applied as a filter,
so wide rows are never shuffled and retried tasks select the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from scoreloom.errors import InputError
from scoreloom.functions.sql import literal, aliased_columns, quoted
from scoreloom.operators.ordering import (
    RankInterval,
    hash_range,
    order_statistics,
    quantile_range,
    running_totals,
)

IS_LABELLED = "label IN (0, 1)"
BALANCE_SEED = 42


class SplitSpec(NamedTuple):
    """A named split that takes a fraction of the rows remaining after earlier splits."""

    name: str
    share: float
    seed: int


TREE_SPLITS = (SplitSpec("holdout", 0.2, 2020), SplitSpec("validation", 0.3, 2018))
NETWORK_SPLITS = (SplitSpec("validation", 0.2, 2020),)


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return dict(
        enumerate(df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())
    )


def _seeded_hash_expr(key: str, *seeds: int) -> str:
    return f"xxhash64({', '.join(map(str, seeds))}, {quoted(key)})"


def _choose(
    df: DataFrame,
    hash_expr: str,
    class_counts: Mapping[int, int],
    sample_sizes: Mapping[int, int],
) -> str:
    """Return a SQL predicate matching exactly ``sample_sizes[label]`` of each label's ``class_counts[label]`` rows."""
    intervals = [
        RankInterval(label, -(2**63), 2**63 - 1, class_counts[label], [n])
        for label, n in sample_sizes.items()
        if n
    ]
    thresholds = order_statistics(
        df.selectExpr("int(label) AS group_no", f"{hash_expr} AS value"), intervals
    )
    predicates = [
        f"(label <=> {label} AND {hash_expr} <= {threshold}L)"
        for (label, _), threshold in sorted(thresholds.items())
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def build_split_expr(
    df: DataFrame,
    key: str,
    splits: Sequence[SplitSpec] = TREE_SPLITS,
    default: str = "train",
) -> str:
    """Return a SQL expression that assigns a split name to each row labelled 0 or 1, stratified by label."""
    remaining_df, class_counts, cases = df, count_by_class(df), []
    for split in splits:
        if not 0 <= split.share <= 1:
            raise InputError(f"The share of {split.name!r} must lie from 0 to 1.")
        sample_sizes = {
            label: math.floor(Fraction(str(split.share)) * n + Fraction(1, 2))
            for label, n in class_counts.items()
        }
        predicate = _choose(
            remaining_df, _seeded_hash_expr(key, split.seed), class_counts, sample_sizes
        )
        cases.append(f"WHEN {predicate} THEN {literal(split.name)}")
        remaining_df, class_counts = remaining_df.where(f"NOT {predicate}"), {
            label: n - sample_sizes[label] for label, n in class_counts.items()
        }
    return f"CASE {' '.join(cases)} ELSE {literal(default)} END"


def stratified_split(
    df: DataFrame, key: str, splits: Sequence[SplitSpec] = TREE_SPLITS
) -> DataFrame:
    """Return the rows labelled 0 or 1 with a ``split_name``, defaulting to 'train'. Split sizes round half up."""
    labelled_df = df.where(IS_LABELLED)
    split_expr = build_split_expr(
        labelled_df.selectExpr(quoted(key), "label"), key, splits
    )
    return labelled_df.selectExpr("*", f"{split_expr} AS split_name")


def build_downsample_filter(
    df: DataFrame,
    key: str,
    negatives_per_positive: float = 1.0,
    seed: int = BALANCE_SEED,
) -> str | None:
    """Return a SQL filter keeping all positives and exactly the target number of negatives, or None if not exceeded."""
    if negatives_per_positive < 0:
        raise InputError("The number of negatives per positive cannot be below 0.")
    class_counts = count_by_class(df)
    target_negatives = math.floor(
        Fraction(str(negatives_per_positive)) * class_counts[1]
    )
    if class_counts[0] <= target_negatives:
        return None
    return f"(label <=> 1 OR {_choose(df, _seeded_hash_expr(key, seed), class_counts, {0: target_negatives})})"


def build_shuffle_order(
    key: str, predicate: str | None, seed: int = BALANCE_SEED
) -> str:
    """Return a random SQL sort key for rows kept by ``build_downsample_filter``, or ``key`` if ``predicate`` is None.

    The sampled negatives all have low hash values, so a second hash is needed to mix the classes.
    """
    return quoted(key) if predicate is None else _seeded_hash_expr(key, seed, 1)


def balance_and_shuffle(
    df: DataFrame, key: str, predicate: str | None, seed: int = BALANCE_SEED
) -> DataFrame:
    """Add ``kept`` from a ``build_downsample_filter`` predicate, and randomly number kept rows in ``shuffle_no``.

    If ``predicate`` is None, all rows are kept regardless of label and numbered in order of their integer key.
    """
    order_by = build_shuffle_order(key, predicate, seed)
    range_expr = (
        quantile_range(df, order_by)
        if predicate is None
        else hash_range(df.sparkSession, order_by)
    )
    predicate = predicate or "true"
    numbered_df = running_totals(
        df.where(predicate), [], range_expr, order_by, shuffle_no="1"
    )
    sampled_df = numbered_df.selectExpr(
        *map(quoted, df.columns), "true AS kept", "shuffle_no"
    )
    return sampled_df.union(
        df.where(f"NOT {predicate}").selectExpr("*", "false", "bigint(NULL)")
    )


def balance_report(df: DataFrame, predicate: str) -> DataFrame:
    """Count rows per label, including null, before and after filtering on ``predicate``."""
    return df.groupBy("label").agg(
        *aliased_columns(rows_before="count(*)", rows_after=f"count_if({predicate})")
    )
