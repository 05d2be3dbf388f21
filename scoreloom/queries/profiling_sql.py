"""DuckDB SQL equivalents of the ``profiling`` queries that return exact results."""

from scoreloom.queries.bank import SOURCES
from scoreloom.queries.bank_sql import SOURCE_CELLS, number, share, union_all


def _column_profile_sql(source: str, column: str) -> str:
    is_text = f"typeof(min({column})) = 'VARCHAR'"
    sample_values = "coalesce(list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL), [])[1:10]"
    return f"""
    SELECT '{source}' AS source, '{column}' AS column_name,
           CASE WHEN {is_text} THEN 'string' ELSE lower(typeof(min({column}))) END AS data_type,
           count(*) AS n_rows, count(*) - count(value) AS null_count,
           {share("100 * null_count", "n_rows")} AS missing_percentage, count(DISTINCT value) AS distinct_count,
           CASE WHEN {is_text} THEN {sample_values}::VARCHAR[] ELSE [] END AS text_samples,
           CASE WHEN {is_text} THEN [] ELSE TRY_CAST({sample_values} AS DOUBLE[]) END AS number_samples
    FROM (SELECT {column},
                 CASE WHEN typeof({column}) = 'VARCHAR' OR {column}::VARCHAR NOT LIKE '%nan'
                      THEN {column} END AS value
          FROM {source} WHERE folder = 'train')"""


SOURCE_PROFILE_REPORT = union_all(
    _column_profile_sql(name, column)
    for name, (key, dimensions, measures) in SOURCES.items()
    for column in (key, *dimensions, *measures)
)

_TRAIN_MEASURES = "measures LEFT JOIN (FROM measure_cells WHERE folder = 'train') USING (source, measure)"

NUMERIC_SUMMARY = f"""
WITH {SOURCE_CELLS}
SELECT source, measure, count(amount) AS n_values, avg(amount) AS mean_value, stddev_samp(amount) AS std_value,
       min(amount) AS min_value, quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50,
       quantile_cont(amount, 0.75) AS q75, max(amount) AS max_value
FROM {_TRAIN_MEASURES} GROUP BY ALL"""

TOP_VALUES = f"""
WITH {SOURCE_CELLS}
SELECT source, dimension,
       (row_number() OVER (PARTITION BY source, dimension ORDER BY count(*) DESC, value))::INT AS value_rank,
       value, count(*) AS n_rows
FROM dimension_cells WHERE folder = 'train' AND value IS NOT NULL
GROUP BY source, dimension, value QUALIFY value_rank <= 10"""


def _rank_scores_sql(scores_sql: str, tiebreak_column: str) -> str:
    return f"""(
    SELECT *, (row_number() OVER (PARTITION BY source ORDER BY score DESC, {tiebreak_column}))::INT AS score_rank,
           score_rank <= 3 AND score > 0 AS selected
    FROM ({scores_sql}))"""


_DIMENSION_SCORES = f"""
    SELECT source, dimension, count(DISTINCT value) AS distinct_count,
           {share("count(value)", "count(row_no)")} AS filled_share,
           CASE WHEN distinct_count <= 1 OR distinct_count > 0.9 * count(row_no) THEN 0
                ELSE ln(distinct_count) * filled_share END AS score
    FROM dimensions LEFT JOIN (FROM dimension_cells WHERE folder = 'train') USING (source, dimension)
    GROUP BY source, dimension"""

_MEASURE_SCORES = f"""
    SELECT source, measure, filled_share,
           CASE WHEN filled_share < 0.1 OR spread = 0 THEN 0
                ELSE 0.4 * filled_share * CASE WHEN cv <= 1 THEN 1 - abs(cv - 0.5) ELSE 0.5 END
                   + 0.3 * least(log10(abs(mean) + 1), 15) / 15 + 0.3 * least(log10(spread + 1), 10) / 10 END AS score
    FROM (SELECT source, measure, {share("count(amount)", "count(row_no)")} AS filled_share, avg(amount) AS mean,
                 max(amount) - min(amount) AS spread, {share("stddev_samp(amount)", "abs(avg(amount))")} AS cv
          FROM {_TRAIN_MEASURES} GROUP BY source, measure)"""

DIMENSION_SCORES = f"WITH {SOURCE_CELLS} SELECT * FROM {_rank_scores_sql(_DIMENSION_SCORES, 'dimension')}"

MEASURE_SCORES = (
    f"WITH {SOURCE_CELLS} SELECT * FROM {_rank_scores_sql(_MEASURE_SCORES, 'measure')}"
)

_ZERO_FILLED = """
shown AS (
    SELECT * FROM (SELECT DISTINCT source, table_no, row_value FROM cells)
    QUALIFY row_number() OVER (PARTITION BY source, table_no ORDER BY row_value) <= 20),
filled AS (
    SELECT source, table_no, row_value, col_value, coalesce(total, 0) AS total
    FROM shown JOIN (SELECT DISTINCT source, table_no, col_value FROM cells) USING (source, table_no)
    LEFT JOIN cells USING (source, table_no, row_value, col_value))"""

CROSS_TAB = f"""
WITH cells AS (
    SELECT 'remit_party' AS source, 1 AS table_no, coalesce(country, 'nan') AS row_value,
           coalesce(purpose, 'nan') AS col_value, sum({number("amount")}) AS total
    FROM remit_party WHERE folder = 'train' GROUP BY ALL),
{_ZERO_FILLED}
SELECT row_value, col_value, total FROM filled"""

_AUTO_CROSS_TAB_CTES = f"""{SOURCE_CELLS},
best_dimensions AS (SELECT * FROM {_rank_scores_sql(_DIMENSION_SCORES, "dimension")} WHERE selected),
best_measures AS (SELECT * FROM {_rank_scores_sql(_MEASURE_SCORES, "measure")} WHERE selected),
chosen AS (
    SELECT source, (row_number() OVER best_first)::INT AS table_no,
           r.dimension AS row_field, c.dimension AS col_field, measure AS value_field
    FROM best_dimensions r JOIN best_dimensions c USING (source) JOIN best_measures m USING (source)
    WHERE r.score_rank < c.score_rank
    WINDOW best_first AS (PARTITION BY source ORDER BY r.score_rank, c.score_rank, m.score_rank)),
row_labels AS MATERIALIZED (
    SELECT source, row_no, map(list(dimension), list(coalesce(value, 'nan'))) AS label
    FROM dimension_cells WHERE folder = 'train' GROUP BY ALL),
row_amounts AS MATERIALIZED (SELECT * FROM row_labels JOIN measure_cells USING (source, row_no)),
cells AS (
    SELECT t.source, table_no, label[row_field] AS row_value, label[col_field] AS col_value, sum(amount) AS total
    FROM chosen t JOIN row_amounts m ON m.source = t.source AND m.measure = value_field
    GROUP BY ALL),
{_ZERO_FILLED}"""

AUTO_CROSS_TAB_REPORT = f"WITH {_AUTO_CROSS_TAB_CTES} SELECT * FROM chosen JOIN filled USING (source, table_no)"

CROSS_TAB_INDEX = f"""
WITH {_AUTO_CROSS_TAB_CTES}
SELECT source, table_no, value_field, row_field, col_field, count(DISTINCT row_value)::INT AS n_rows,
       count(DISTINCT col_value) AS n_columns
FROM chosen JOIN filled USING (source, table_no) GROUP BY ALL"""
