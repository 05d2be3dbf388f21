"""DuckDB SQL batch queries that compute the final results of ``streams`` from the full tables."""

from scoreloom.queries.bank_sql import (
    DEFAULT_CONFUSION_COUNTS,
    DEMOGRAPHIC_PARITY,
    EQUAL_OPPORTUNITY,
    SAVED_TREES,
    SOURCE_CELLS,
    VALID_SCORES,
    score_band_expr,
    number,
)

STREAM_CUSTOMER_SUMS = f"""
WITH {SOURCE_CELLS},
arrived AS (
    SELECT * REPLACE (
        CASE WHEN channel IN (SELECT value FROM kept WHERE source = 'remit_channel' AND dimension = 'channel')
             THEN channel ELSE 'other' END AS channel),
        row_no = min(row_no) OVER (PARTITION BY cusno) AS is_earliest
    FROM remit_channel WHERE folder = 'predict' AND cusno IS NOT NULL)
SELECT cusno AS id, channel, count(*) AS n_rows, coalesce(sum(txn_count), 0)::BIGINT AS txn_count,
       coalesce(sum({number("amount")}), 0) AS amount, coalesce(sum({number("fee")}), 0) AS fee,
       bool_or(is_earliest) AS is_first
FROM arrived GROUP BY ALL"""

STREAM_SCORING = f"""
WITH RECURSIVE {SAVED_TREES}
SELECT id, row_no, round(score, 4) AS predicted_prob, {score_band_expr("round(score, 4)")} AS band,
       count(*) OVER (PARTITION BY id) AS n_scored
FROM scored WHERE folder = 'predict' AND id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY id)"""

STREAM_FAIRNESS_MONITOR = f"""
WITH {VALID_SCORES},
segments AS (
    SELECT model_name, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start,
           coalesce(segment, 'Unknown') AS group_value, count(*) AS n, sum(score) AS score_sum, {DEFAULT_CONFUSION_COUNTS}
    FROM usable WHERE scored_at IS NOT NULL GROUP BY ALL)
SELECT model_name, month_start, sum(n)::BIGINT AS n_rows, sum(score_sum) / sum(n) AS mean_score, count(*) AS n_groups,
       {DEMOGRAPHIC_PARITY} AS demographic_parity, {EQUAL_OPPORTUNITY} AS equal_opportunity
FROM segments GROUP BY model_name, month_start"""

STREAM_MISSING_VALUES = f"""
WITH filled AS (
    SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_day, count(*) AS total_values,
           count(COLUMNS(* EXCLUDE (row_no, folder, loaded_at)))
    FROM (SELECT * REPLACE ({number("amount")} AS amount, {number("fee")} AS fee) FROM remit_channel)
    GROUP BY load_day)
SELECT load_day, column_name, total_values, total_values - n AS null_count,
       100 * null_count / total_values AS missing_percentage
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (load_day, total_values)) INTO NAME column_name VALUE n)"""
