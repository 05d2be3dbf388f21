"""DuckDB SQL reference implementations of the exact ``evaluation`` queries."""

from scoreloom.queries.bank_sql import (
    CONFUSION_COUNTS,
    DEFAULT_CONFUSION_COUNTS,
    DEMOGRAPHIC_PARITY,
    EQUAL_OPPORTUNITY,
    EQUALIZED_ODDS,
    PREDICTIVE_PARITY,
    SAVED_TREES,
    VALID_SCORES,
    score_band_expr,
    parity_ratio,
    quality_metrics_sql,
    share,
)

_BRANCH_COUNTS = f"""{VALID_SCORES},
branches AS (
    SELECT model_name, coalesce(belong_brno::VARCHAR, 'Unknown') AS group_value, {DEFAULT_CONFUSION_COUNTS}
    FROM usable GROUP BY ALL)"""

EVALUATION_REPORT = (
    f"WITH {VALID_SCORES} {quality_metrics_sql('usable', 'model_name, split_name')}"
)

ROC_CURVE = f"""
WITH {VALID_SCORES},
points AS (
    SELECT DISTINCT model_name, split_name, dense_rank() OVER falling AS point_no, score AS threshold,
           sum(1 - label) OVER falling / nullif(sum(1 - label) OVER whole, 0) AS fpr,
           sum(label) OVER falling / nullif(sum(label) OVER whole, 0) AS tpr
    FROM usable
    WINDOW whole AS (PARTITION BY model_name, split_name),
           falling AS (PARTITION BY model_name, split_name ORDER BY score DESC))
SELECT * FROM points
UNION ALL SELECT model_name, split_name, 0, NULL, 0 * fpr, 0 * tpr FROM points WHERE point_no = 1"""

SCORE_BANDS = f"""
WITH banded AS (
    SELECT *, unnest(['all', {score_band_expr("score")}]) AS band
    FROM (SELECT *, count(*) OVER (PARTITION BY model_name) AS model_rows
          FROM past_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1))
SELECT model_name, band, count(*) AS n_rows, count(*) / max(model_rows) AS share, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, avg(label) FILTER (label IN (0, 1)) AS positive_rate
FROM banded GROUP BY model_name, band"""

THRESHOLD_SWEEP = f"""
WITH {VALID_SCORES},
segments AS (
    SELECT model_name, cutoff_percent, coalesce(segment, 'Unknown') AS group_value, {CONFUSION_COUNTS}
    FROM (SELECT *, cutoff_percent / 100 AS cutoff
          FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_percent FROM usable))
    GROUP BY ALL)
SELECT model_name, cutoff_percent, sum(s.tp)::BIGINT AS tp, sum(s.fp)::BIGINT AS fp, sum(s.fn)::BIGINT AS fn,
       sum(s.tn)::BIGINT AS tn, {share("sum(s.tp)", "sum(s.tp + s.fp)")} AS precision_rate,
       {share("sum(s.tp)", "sum(s.tp + s.fn)")} AS recall_rate,
       {DEMOGRAPHIC_PARITY} AS demographic_parity, {EQUAL_OPPORTUNITY} AS equal_opportunity
FROM segments s GROUP BY model_name, cutoff_percent"""

GROUP_STATISTICS = f"""
WITH {VALID_SCORES}
SELECT model_name, coalesce(belong_brno::VARCHAR, 'Unknown') AS group_value, count(*) AS total_samples,
       count(*) FILTER (label = 1) AS positive_true, count(*) FILTER (score >= 0.5) AS positive_pred,
       avg(label) AS positive_rate_true, avg((score >= 0.5)::INT) AS positive_rate_pred, avg(score) AS mean_pred_proba
FROM usable GROUP BY ALL"""

FAIRNESS_METRICS = f"""
WITH {_BRANCH_COUNTS}
SELECT model_name, unnest(['Demographic Parity', 'Equal Opportunity', 'Equalized Odds', 'Predictive Parity']) AS metric,
       unnest([{DEMOGRAPHIC_PARITY}, {EQUAL_OPPORTUNITY}, {EQUALIZED_ODDS}, {PREDICTIVE_PARITY}]) AS score
FROM branches GROUP BY model_name"""

FAIRNESS_WARNINGS = f"""
WITH {_BRANCH_COUNTS}
SELECT model_name, sum(tp + fp + fn + tn)::BIGINT AS n_rows, sum(tp + fn)::BIGINT AS positives,
       sum(tp + fp)::BIGINT AS predicted_positives, count(*) AS n_groups,
       count(*) FILTER (tp + fn > 0) AS groups_with_positives, positives < 10 AS few_positives,
       positives >= 10 AND positives / n_rows < 0.01 AS low_positive_rate, groups_with_positives < 2 AS few_groups,
       predicted_positives = 0 AS none_predicted, predicted_positives = n_rows AS all_predicted
FROM branches GROUP BY model_name"""

FAIRNESS_BY_ATTRIBUTE = f"""
WITH {VALID_SCORES},
counted AS (
    SELECT model_name, attribute, coalesce(member_of, 'Unknown') AS group_value, {DEFAULT_CONFUSION_COUNTS}
    FROM (SELECT *, unnest(['belong_brno', 'segment', 'district']) AS attribute,
                 unnest([belong_brno::VARCHAR, segment, district]) AS member_of FROM usable)
    GROUP BY ALL),
rates AS (
    SELECT model_name, attribute, group_value, unnest(['selection', 'tpr', 'fpr', 'precision']) AS rate_name,
           unnest([tp + fp, tp, fp, tp]) / nullif(unnest([tp + fp + fn + tn, tp + fn, fp + tn, tp + fp]), 0) AS rate
    FROM counted)
SELECT model_name, attribute, rate_name, count(rate) AS n_groups,
       first(group_value ORDER BY rate, group_value) FILTER (rate IS NOT NULL) AS lowest_group,
       min(rate) AS lowest_rate,
       first(group_value ORDER BY rate DESC, group_value) FILTER (rate IS NOT NULL) AS highest_group,
       max(rate) AS highest_rate, {parity_ratio("rate")} AS parity
FROM rates GROUP BY model_name, attribute, rate_name"""

FAIRNESS_AUDIT = f"""
WITH RECURSIVE {SAVED_TREES},
homes AS (
    SELECT cusno AS id, arg_min(belong_brno, row_no)::VARCHAR AS branch
    FROM remit_channel WHERE folder = 'train' AND belong_brno IS NOT NULL GROUP BY cusno),
branches AS (
    SELECT coalesce(branch, 'Unknown') AS group_value, {DEFAULT_CONFUSION_COUNTS}
    FROM scored LEFT JOIN homes USING (id) WHERE folder = 'train' AND label IN (0, 1) GROUP BY ALL)
SELECT *, (SELECT {DEMOGRAPHIC_PARITY} FROM branches) AS demographic_parity,
       (SELECT {EQUAL_OPPORTUNITY} FROM branches) AS equal_opportunity,
       (SELECT {EQUALIZED_ODDS} FROM branches) AS equalized_odds,
       (SELECT {PREDICTIVE_PARITY} FROM branches) AS predictive_parity
FROM branches"""
