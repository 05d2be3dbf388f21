"""Model evaluation metrics for DataFrames with ``label`` and ``score``, grouped by any other columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, groupby
from operator import itemgetter, mul

from pyspark.sql import DataFrame

from scoreloom.functions.numbers import safe_divide
from scoreloom.functions.sql import literal, aliased_columns, window
from scoreloom.operators.ordering import quantile_range, running_totals
from scoreloom.operators.sampling import IS_LABELLED

# Spark orders NaN above every number, so this also excludes NaN.
VALID_SCORE_CONDITION = "score >= 0 AND score <= 1"
CLIP_EPSILON = 1e-15
MEDIUM_FROM, HIGH_FROM = 0.3, 0.7

# These expect one row per distinct score, with class counts and their cumulative sums by descending score.
_AUC = "try_divide(sum(negatives * (tp - positives / 2D)), double(max(tp_total)) * max(fp_total))"
_KS = "max(abs(try_divide(tp, tp_total) - try_divide(fp, fp_total)))"


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Return the rows labelled 0 or 1 with a score in [0, 1]."""
    return scored_df.where(f"{IS_LABELLED} AND {VALID_SCORE_CONDITION}")


def log_loss(label: str, score: str) -> str:
    """Return a SQL expression for per-row log loss, clipping the score to keep the loss finite."""
    clipped = f"least(greatest({score}, {literal(CLIP_EPSILON)}), {literal(1 - CLIP_EPSILON)})"
    return f"-ln(if({label} = 1, {clipped}, 1 - {clipped}))"


def _summed_loss() -> str:
    return f"sum(positives * {log_loss('1', 'score')} + negatives * {log_loss('0', 'score')})"


def band(score: str) -> str:
    """Return a SQL expression that maps a score to its customer value tier."""
    return f"CASE WHEN {score} < {MEDIUM_FROM}D THEN 'low' WHEN {score} < {HIGH_FROM}D THEN 'medium' ELSE 'high' END"


def _counts_by_threshold(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the positives and negatives at or above each distinct score. Tied scores share one row."""
    valid_df = filter_valid_scores(scored_df)
    counts_df = valid_df.groupBy(*group_cols, "score").agg(
        *aliased_columns(
            positives="count_if(label = 1)", negatives="count_if(label = 0)"
        )
    )
    range_expr = f"-{quantile_range(valid_df, 'score')}"
    return running_totals(
        counts_df,
        group_cols,
        range_expr,
        "score DESC",
        tp="positives",
        fp="negatives",
        point_no="1",
    )


def evaluate(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact log loss, AUC and KS per group. AUC and KS are null for single-class groups."""
    summary_df = (
        _counts_by_threshold(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                n_rows="sum(positives + negatives)",
                n_positives="sum(positives)",
                loss=_summed_loss(),
                auc=_AUC,
                ks=_KS,
            )
        )
    )
    return summary_df.selectExpr(
        *group_cols,
        "n_rows",
        "n_positives AS positives",
        "loss / n_rows AS log_loss",
        "auc",
        "ks",
    )


def loss_and_auc(
    counts_df: DataFrame, group_col: str
) -> dict[object, tuple[float, float | None]]:
    """Compute exact mean log loss and AUC for a small number of groups in one pass and one shuffle.

    ``counts_df`` needs ``positives``, ``negatives``, ``score`` and a ``range_no`` that increases with the score.
    Concordant pairs are counted within each range, and only the per-range totals are collected to the driver.
    """
    range_cols = [group_col, "range_no"]
    by_score_df = (
        counts_df.repartition(*range_cols)
        .groupBy(*range_cols, "score")
        .agg(*aliased_columns(positives="sum(positives)", negatives="sum(negatives)"))
    )
    by_range_df = (
        by_score_df.selectExpr(
            "*", f"sum(negatives) {window(range_cols, 'score')} AS below"
        )
        .groupBy(*range_cols)
        .agg(
            *aliased_columns(
                p="sum(positives)",
                n="sum(negatives)",
                pairs="sum(positives * (below - negatives / 2D))",
            ),
            *aliased_columns(loss=_summed_loss()),
        )
    )
    metrics = {}
    for group, group_rows in groupby(sorted(by_range_df.collect()), itemgetter(0)):
        _, _, positives, negatives, pairs, losses = zip(*group_rows)
        n_concordant = sum(pairs) + sum(
            map(mul, positives, accumulate(negatives, initial=0))
        )
        n_pairs = sum(positives) * sum(negatives)
        metrics[group] = sum(losses) / sum(positives + negatives), (
            n_concordant / n_pairs if n_pairs else None
        )
    return metrics


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC curve: the origin plus one point per distinct score, numbered by descending threshold."""
    points_expr = """inline(slice(array(
        struct(point_no, score AS threshold, fp, tp),
        struct(0L AS point_no, double(NULL) AS threshold, 0L AS fp, 0L AS tp)), 1, if(point_no = 1, 2, 1)))"""
    return (
        _counts_by_threshold(scored_df, group_cols)
        .selectExpr(*group_cols, "fp_total", "tp_total", points_expr)
        .selectExpr(
            *group_cols,
            "point_no",
            "threshold",
            "try_divide(fp, fp_total) AS fpr",
            "try_divide(tp, tp_total) AS tpr",
        )
    )


def estimate_auc_ks(
    scored_df: DataFrame, group_cols: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Estimate AUC and KS in one scan, to within about ``2 / n_quantiles`` for any score distribution.

    A quantile sketch approximates each class with ``n_quantiles`` equally weighted scores, and the exact
    formulas are applied to those. Fixed-width bins would fail when scores are concentrated in one bin.
    """
    probabilities = literal([(i + 0.5) / n_quantiles for i in range(n_quantiles)])
    quantiles_df = (
        filter_valid_scores(scored_df)
        .groupBy(*group_cols, "label")
        .agg(
            *aliased_columns(
                n="count(*)",
                scores=f"percentile_approx(score, {probabilities}, {4 * n_quantiles})",
            )
        )
    )
    counts_df = (
        quantiles_df.selectExpr("*", "posexplode(scores) AS (pos, score)")
        .groupBy(*group_cols, "score")
        .agg(
            *aliased_columns(
                positives="count_if(label = 1)",
                negatives="count_if(label = 0)",
                n_rows="sum(if(pos = 0, n, 0))",
                n_positives="sum(if(pos = 0 AND label = 1, n, 0))",
            )
        )
    )
    running_window = window(group_cols, "score DESC")
    group_window = window(group_cols)
    thresholds_df = counts_df.selectExpr(
        "*",
        f"sum(positives) {running_window} AS tp",
        f"sum(negatives) {running_window} AS fp",
        f"sum(positives) {group_window} AS tp_total",
        f"sum(negatives) {group_window} AS fp_total",
    )
    summary_df = thresholds_df.groupBy(*group_cols).agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            n_positives="sum(n_positives)",
            auc_estimate=_AUC,
            ks_estimate=_KS,
        )
    )
    return summary_df.withColumnRenamed("n_positives", "positives")


def score_summary(scored_df: DataFrame, score: str) -> DataFrame:
    """Return one row with the row count and the minimum, maximum and mean score."""
    return scored_df.agg(
        *aliased_columns(
            n_rows="count(*)",
            min_score=f"min({score})",
            max_score=f"max({score})",
            mean_score=f"avg({score})",
        )
    )


def score_bands(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the size, score statistics and observed positive rate per value tier, plus an 'all' rollup."""
    tiers_df = (
        scored_df.where(VALID_SCORE_CONDITION)
        .groupBy(*group_cols, *aliased_columns(tier=band("score")))
        .agg(
            *aliased_columns(
                n="count(*)",
                low="min(score)",
                high="max(score)",
                total="sum(score)",
                positives="count_if(label = 1)",
                labelled=f"count_if({IS_LABELLED})",
            )
        )
    )
    return (
        tiers_df.selectExpr("*", f"sum(n) {window(group_cols)} AS group_rows")
        .selectExpr("*", "explode(array(tier, 'all')) AS band")
        .groupBy(*group_cols, "band")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                share="sum(n) / max(group_rows)",
                min_score="min(low)",
                max_score="max(high)",
                mean_score="sum(total) / sum(n)",
                positive_rate=safe_divide("sum(positives)", "sum(labelled)", None),
            )
        )
    )
