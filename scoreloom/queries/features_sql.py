"""DuckDB SQL reference implementations of the ``features`` queries."""

from scoreloom.queries.bank import SOURCES
from scoreloom.queries.bank_sql import SOURCE_CELLS, vocabulary_cte, number, share

_TOTAL_FEATURE_NAMES = (
    "'total_sum', 'total_mean', 'total_std', 'total_max', 'total_min'"
)


def _features_cte(predicate: str, vocab_table: str = "kept") -> str:
    """Build CTEs for per-customer sums and flags, including zeros, over ``dimension_cells`` matching ``predicate``."""
    return f"""
buckets AS (SELECT source, dimension, value FROM {vocab_table} UNION SELECT source, dimension, 'other' FROM dimensions),
bucketed AS (
    SELECT source, row_no, id, dimension, coalesce(k.value, 'other') AS value
    FROM dimension_cells LEFT JOIN {vocab_table} k USING (source, dimension, value) WHERE id IS NOT NULL AND {predicate}),
firsts AS (SELECT source, id, dimension, arg_min(value, row_no) AS first_value FROM bucketed GROUP BY ALL),
sums AS (
    SELECT source, id, dimension, value, measure, sum(amount) AS total
    FROM bucketed JOIN measure_cells USING (source, row_no) GROUP BY ALL),
features(id, feature, value) AS (
    SELECT id, concat_ws('_', source, measure, dimension, value), coalesce(total, 0)
    FROM firsts JOIN buckets USING (source, dimension) JOIN measures USING (source)
    LEFT JOIN sums USING (source, id, dimension, value, measure)
    UNION ALL
    SELECT id, concat_ws('_', source, dimension, value), (value = first_value)::DOUBLE
    FROM firsts JOIN buckets USING (source, dimension))"""


TRAINING_FEATURES = f"""{SOURCE_CELLS}, {_features_cte("folder = 'train'")}"""

_WITH_TOTALS = f"""
SELECT * FROM (
    SELECT * FROM features
    UNION ALL
    SELECT id, unnest([{_TOTAL_FEATURE_NAMES}]), unnest([sum(value), avg(value), stddev_samp(value), max(value), min(value)])
    FROM features GROUP BY id)
WHERE value != 0"""

TRAINING_WIDE_TABLE = f"WITH {TRAINING_FEATURES} {_WITH_TOTALS}"

SCORING_WIDE_TABLE = (
    f"""WITH {SOURCE_CELLS}, {_features_cte("folder = 'predict'")} {_WITH_TOTALS}"""
)

_CHANNEL_FILTER = "source = 'remit_channel' AND folder = 'train'"

WIDE_TABLE_INCREMENTAL_MERGE = f"""
WITH {SOURCE_CELLS},
first_delivery AS (
    SELECT row_no FROM remit_channel WHERE folder = 'train'
    QUALIFY rank() OVER (ORDER BY date_trunc('quarter', make_timestamp(epoch_us(loaded_at)))) = 1),
{vocabulary_cte("first_kept", f"{_CHANNEL_FILTER} AND row_no IN (FROM first_delivery)")},
{_features_cte(_CHANNEL_FILTER, "first_kept")}
SELECT * FROM features WHERE value != 0"""

DIMENSION_VOCABULARY = f"WITH {SOURCE_CELLS} SELECT * FROM kept"

COVERAGE_REPORT = f"""
WITH {SOURCE_CELLS},
counted AS (
    SELECT source, dimension, count(DISTINCT value) AS n FROM dimension_cells WHERE folder = 'train' GROUP BY ALL),
covered AS (SELECT source, dimension, count(*)::INT AS n_kept, max(cumulative_share) AS share FROM kept GROUP BY ALL)
SELECT source, dimension, coalesce(n, 0) AS distinct_count, coalesce(n_kept, 0) AS kept_count,
       coalesce(share, 0) AS coverage,
       CASE WHEN n_kept IS NULL THEN 'no_data' WHEN n_kept = 50 AND n > 50 THEN 'exceeds_max_top_k'
            WHEN n_kept < n THEN 'below_coverage_threshold' ELSE 'within_threshold' END AS reason
FROM dimensions LEFT JOIN counted USING (source, dimension) LEFT JOIN covered USING (source, dimension)"""

VOCABULARY_DRIFT = f"""
WITH {SOURCE_CELLS},
counted AS (
    SELECT source, dimension, value,
           count(*) FILTER (folder = 'train') AS old, count(*) FILTER (folder = 'predict') AS new
    FROM dimension_cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT source, dimension,
       coalesce(sum(old) FILTER (value_rank > 0) / nullif(sum(old), 0), 0) AS train_coverage,
       coalesce(sum(new) FILTER (value_rank > 0) / nullif(sum(new), 0), 0) AS predict_coverage,
       count(*) FILTER (old = 0 AND new > 0) AS new_values,
       coalesce(sum(new) FILTER (old = 0), 0)::BIGINT AS new_rows,
       count(*) FILTER (value_rank > 0 AND new = 0)::INT AS vanished_values
FROM dimensions LEFT JOIN counted USING (source, dimension) LEFT JOIN kept USING (source, dimension, value)
GROUP BY ALL"""

_BUCKETED_COLUMNS = ", ".join(
    f"CASE WHEN {name} IN (SELECT value FROM kept WHERE source = 'remit_party' AND dimension = '{name}') "
    f"THEN {name} ELSE 'other' END AS {name}"
    for name in SOURCES["remit_party"][1]
)

BUCKET_RARE_VALUES = f"WITH {SOURCE_CELLS} SELECT row_no, folder, cusno, {_BUCKETED_COLUMNS} FROM remit_party"

CUSTOMER_CHANNEL_PIVOT = f"""
WITH {TRAINING_FEATURES}
SELECT id, value AS channel, coalesce(total, 0) AS amount
FROM firsts JOIN buckets USING (source, dimension)
LEFT JOIN (SELECT * FROM sums WHERE measure = 'amount') USING (source, id, dimension, value)
WHERE source = 'remit_channel' AND dimension = 'channel'"""

FIRST_CATEGORY = f"""
WITH {TRAINING_FEATURES}
SELECT source, id, dimension, first_value AS value, concat_ws('_', source, dimension, first_value) AS flag
FROM firsts"""


def _customer_total_sql(source: str, measure: str, alias: str) -> str:
    key = SOURCES[source][0]
    return f"""(SELECT {key} AS id, coalesce(sum({number(measure)}), 0) AS {alias}
    FROM {source} WHERE folder = 'train' AND {key} IS NOT NULL GROUP BY ALL)"""


MERGE_SOURCE_TOTALS = f"""
SELECT *, list_count([channel_amount, party_amount, period_amount, yearly_amount])::INT AS n_sources
FROM {_customer_total_sql("remit_channel", "amount", "channel_amount")}
FULL JOIN {_customer_total_sql("remit_party", "amount", "party_amount")} USING (id)
FULL JOIN {_customer_total_sql("period_amounts", "cur_amount", "period_amount")} USING (id)
FULL JOIN {_customer_total_sql("yearly_amounts", "amount", "yearly_amount")} USING (id)"""

SOURCE_MATCH_RATES = f"""
WITH {SOURCE_CELLS},
steps(step_no, source) AS (VALUES {", ".join(map(str, enumerate(SOURCES, 1)))}),
counted AS (
    SELECT *,
           (SELECT count(*) FROM source_customers c WHERE c.step_no = s.step_no) AS source_ids,
           (SELECT count(DISTINCT id) FROM source_customers c WHERE c.step_no < s.step_no) AS ids_before,
           (SELECT count(DISTINCT id) FROM source_customers own JOIN source_customers earlier USING (id)
            WHERE own.step_no = s.step_no AND earlier.step_no < s.step_no) AS matched_ids,
           (SELECT count(DISTINCT id) FROM source_customers c WHERE c.step_no <= s.step_no) AS ids_after
    FROM steps s)
SELECT *, CASE step_no WHEN 1 THEN 1.0 ELSE {share("matched_ids", "ids_before")} END AS match_rate FROM counted"""

ROW_STATISTICS = """
SELECT row_no, id, coalesce(list_sum(numbers), 0) AS total_sum, list_avg(numbers) AS total_mean,
       list_stddev_samp(numbers) AS total_std, list_max(numbers) AS total_max, list_min(numbers) AS total_min
FROM (
    SELECT row_no, id, [x FOR x IN [
        cnt_ebank, cnt_counter, cnt_app, cnt_other, amt_ebank, amt_counter, amt_app, amt_other, amt_home, amt_abroad,
        cur_deposit, prev_deposit, cur_loan, amt_year, fee_paid, has_card::DOUBLE, has_trade::DOUBLE
    ] IF NOT isnan(x)] AS numbers
    FROM feature_rows)"""

FEATURE_DICTIONARY = """
WITH counted AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM feature_rows WHERE folder = 'train')
    ON COLUMNS(*) INTO NAME column_name VALUE n),
typed AS (
    SELECT column_name AS feature_name,
           CASE WHEN column_name = 'branch_no' THEN 'category'
                WHEN column_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'BOOLEAN') THEN 'continuous'
                WHEN column_type != 'VARCHAR' THEN 'other'
                WHEN n <= 10 THEN 'category' ELSE 'text' END AS feature_type,
           CASE column_type WHEN 'VARCHAR' THEN n END AS distinct_count
    FROM (DESCRIBE feature_rows) JOIN counted USING (column_name)
    WHERE column_name NOT IN ('row_no', 'folder', 'label'))
SELECT *, feature_type IN ('continuous', 'category') AND feature_name != 'id' AS in_model FROM typed"""


def _feature_names_sql(vocab_table: str) -> str:
    buckets = f"(SELECT source, dimension, value FROM {vocab_table} UNION SELECT source, dimension, 'other' FROM dimensions)"
    return f"""(
    SELECT concat_ws('_', source, dimension, value) AS feature FROM {buckets}
    UNION SELECT concat_ws('_', source, measure, dimension, value) FROM {buckets} JOIN measures USING (source)
    UNION SELECT unnest([{_TOTAL_FEATURE_NAMES}]))"""


FEATURE_COMPATIBILITY = f"""
WITH {SOURCE_CELLS}, {vocabulary_cte("newly_kept", "folder = 'predict'")},
compared AS (
    SELECT feature, CASE WHEN fresh.feature IS NULL THEN 'missing' WHEN trained.feature IS NULL THEN 'extra'
                         ELSE 'shared' END AS status
    FROM {_feature_names_sql("kept")} trained FULL JOIN {_feature_names_sql("newly_kept")} fresh USING (feature))
SELECT *, CASE WHEN bool_or(status = 'missing') OVER () THEN 'incompatible'
               WHEN bool_or(status = 'extra') OVER () THEN 'superset' ELSE 'exact' END AS verdict
FROM compared"""
