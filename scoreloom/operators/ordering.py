"""Exact ranks, running totals and order statistics, computed without moving a whole group into one task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.sql import literal, aliased_columns, quoted, window
from scoreloom.sources.tables import create_local_table
from scoreloom.workspace import materialize, get_max_shuffle_tasks

MAX_RANGES = 8192
SLICES = 4096
DIRECT_ROWS = 4 * SLICES


def top_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``rank``.

    Spark limits each input partition to ``k`` rows per group before the shuffle. That optimization is
    disabled for very large ``k``, in which case the limit is first applied within salted subgroups.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.selectExpr(
            "*", f"pmod(xxhash64(*), {_range_count(spark)}) AS _salt"
        )
        df = _top_k_per_group(salted_df, [*group_cols, "_salt"], order_by, k).drop(
            "_salt", "rank"
        )
    return _top_k_per_group(df, group_cols, order_by, k)


def _top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, k: int
) -> DataFrame:
    return df.selectExpr(
        "*", f"row_number() {window(group_cols, order_by)} AS rank"
    ).where(f"rank <= {k}")


def _range_count(spark: SparkSession) -> int:
    """Return a power-of-two range count that gives each shuffle partition several ranges."""
    return min(1 << (4 * get_max_shuffle_tasks(spark) - 1).bit_length(), MAX_RANGES)


def hash_range(spark: SparkSession, hash_expr: str) -> str:
    """Return SQL mapping a 64-bit hash to an ascending range number. Hashes are uniform, so ranges are balanced."""
    return f"shiftright({hash_expr}, {65 - _range_count(spark).bit_length()})"


def quantile_range(df: DataFrame, column: str) -> str:
    """Return SQL mapping a numeric column to an ascending range number, with similar row counts per range.

    The boundaries are estimated once and embedded as literals, so retried tasks see the same ranges.
    They affect only load balancing, not results.
    """
    n_ranges = _range_count(df.sparkSession)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = df.selectExpr(
        f"percentile_approx({column}, {literal(probabilities)}, {4 * n_ranges})"
    ).first()[0]
    if not boundaries:
        return "0"
    step_sizes = [n_ranges >> shift for shift in range(1, n_ranges.bit_length())]
    binary_search = f"(below, step) -> if({column} > {literal(boundaries)}[below + step - 1], below + step, below)"
    return f"aggregate({literal(step_sizes)}, 0, {binary_search})"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    range_expr: str,
    order_by: str,
    /,
    **weights: str,
) -> DataFrame:
    """Add each weight's running sum per group, ordered by ``order_by``, and its group total as ``{name}_total``.

    ``range_expr``, from ``hash_range`` or ``quantile_range``, must increase with the sort order. Rows are
    sorted and summed only within their range, then offset by the totals of the preceding ranges.
    The only window that spans a whole group processes at most ``MAX_RANGES`` rows.
    """
    range_fields = [
        *(f"{quoted(column)} AS g{i}" for i, column in enumerate(group_cols)),
        f"{range_expr} AS no",
    ]
    ranged_df = df.selectExpr("*", f"struct({', '.join(range_fields)}) AS _range")

    partition_by = (
        f"PARTITION BY {', '.join(f'_range.g{i}' for i in range(len(group_cols)))}"
        if group_cols
        else ""
    )
    offsets_df = ranged_df.groupBy("_range").agg(
        *aliased_columns(**{name: f"sum({weight})" for name, weight in weights.items()})
    )
    offsets_df = offsets_df.selectExpr(
        "_range",
        *(
            f"sum({name}) OVER ({partition_by} ORDER BY _range) - {name} AS _before_{name}"
            for name in weights
        ),
        *(f"sum({name}) OVER ({partition_by}) AS {name}_total" for name in weights),
    )
    # The window already requires a shuffle by range, so the join shares that shuffle.
    return ranged_df.join(offsets_df.hint("shuffle_hash"), "_range").selectExpr(
        *map(quoted, df.columns),
        *(
            f"_before_{name} + sum({weight}) {window(['_range'], order_by)} AS {name}"
            for name, weight in weights.items()
        ),
        *(f"{name}_total" for name in weights),
    )


class RankInterval(NamedTuple):
    """An interval ``[low, high]`` containing ``n_values`` of a group's values, with ``n_before`` values below it.

    ``ranks`` are the 1-based target positions in the group's ascending sort order.
    """

    group_no: int
    low: float
    high: float
    n_values: int
    ranks: list[int]
    n_before: int = 0


def order_statistics(
    df: DataFrame,
    intervals: Sequence[RankInterval],
    log_scale: bool = False,
    slices: int = SLICES,
    direct_rows: int = DIRECT_ROWS,
) -> dict[tuple[int, int], float]:
    """Return the exact value at each target rank of ``df(group_no, value)``, keyed by ``(group_no, rank)``.

    The input is never sorted. Each pass builds an equal-width histogram per interval and keeps the bins
    that contain a target rank, so only counts are shuffled and a trillion rows take about four passes.
    Only the first two passes scan ``df``; later ones read the materialized values of the remaining bins.
    Use ``log_scale`` for long-tailed data such as amounts, which would otherwise leave most bins empty.
    """
    spark = df.sparkSession
    value_type = dict(df.dtypes)["value"]
    schema = f"group_no int, low {value_type}, high {value_type}, n_values bigint, ranks array<bigint>, n_before bigint"
    scale_template = (
        "signum({0}) * log1p(abs(double({0})))" if log_scale else "{0} / 2D"
    )
    scaled_value, scaled_low, scaled_high = map(
        scale_template.format, ("value", "low", "high")
    )
    fraction_expr = (
        f"try_divide({scaled_value} - {scaled_low}, {scaled_high} - {scaled_low})"
    )
    bin_expr = f"if(n_values <= {direct_rows}, value, coalesce(floor({fraction_expr} * {slices}), value))"

    results, intervals = {}, [interval for interval in intervals if interval.ranks]
    for pass_no in itertools.count():
        results |= {
            (interval.group_no, rank): interval.low
            for interval in intervals
            if interval.low == interval.high
            for rank in interval.ranks
        }
        intervals = [
            interval for interval in intervals if interval.low != interval.high
        ]
        if not intervals:
            return results
        intervals_df = create_local_table(
            spark,
            [(i, *interval) for i, interval in enumerate(intervals)],
            f"span_no int, {schema}",
        )
        in_bounds = "value BETWEEN low AND high"
        if pass_no == 1 and any(
            interval.n_values > direct_rows for interval in intervals
        ):
            df = materialize(
                df.join(F.broadcast(intervals_df), "group_no")
                .where(in_bounds)
                .select("group_no", "value")
            )
        target_bins_df = (
            df.join(F.broadcast(intervals_df), "group_no")
            .where(in_bounds)
            .groupBy("span_no", *aliased_columns(slice_no=bin_expr))
            .agg(
                *aliased_columns(
                    smallest="min(value)", largest="max(value)", n="count(*)"
                )
            )
            .join(F.broadcast(intervals_df), "span_no")
            .selectExpr(
                "*",
                f"n_before + sum(n) {window(['span_no'], 'smallest')} - n AS before",
            )
            .selectExpr(
                "group_no",
                "smallest",
                "largest",
                "n",
                "filter(ranks, rank -> rank > before AND rank <= before + n) AS ranks",
                "before",
            )
            .where("size(ranks) > 0")
        )
        intervals = [RankInterval(*row) for row in target_bins_df.collect()]
