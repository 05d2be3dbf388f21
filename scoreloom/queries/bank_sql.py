"""Common table expressions over the bank tables, shared by the ``*_sql`` modules.

Those modules provide a plain DuckDB SQL reference implementation of each exact query and are not
designed to scale. Tests validate the Spark queries against them; no job uses them.
"""

from scoreloom.queries.bank import SOURCES


def number(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END"


def union_all(selects) -> str:
    return "\n    UNION ALL ".join(selects)


def parity_ratio(rate: str) -> str:
    return f"CASE WHEN max({rate}) = 0 THEN 1.0 ELSE min({rate}) / max({rate}) END"


def share(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} = 0 THEN 0.0 ELSE ({numerator})::DOUBLE / ({denominator}) END"


def vocabulary_cte(cte_name: str, predicate: str) -> str:
    """Build a CTE that selects each dimension's vocabulary from the ``dimension_cells`` matching ``predicate``."""
    return f"""{cte_name} AS (
    SELECT source, dimension, value, value_rank, n_rows, so_far / total AS cumulative_share
    FROM (
        SELECT *, (row_number() OVER commonest)::INT AS value_rank, sum(n_rows) OVER commonest AS so_far,
               sum(n_rows) OVER (PARTITION BY source, dimension) AS total
        FROM (SELECT source, dimension, value, count(*) AS n_rows
              FROM dimension_cells WHERE value IS NOT NULL AND {predicate} GROUP BY ALL)
        WINDOW commonest AS (PARTITION BY source, dimension ORDER BY n_rows DESC, value))
    WHERE value_rank <= 50 AND 100 * (so_far - n_rows) <= 95 * total)"""


def quality_metrics_sql(scores_table: str, group_columns: str) -> str:
    """Build a query for log loss, rank-sum AUC and KS over a table with ``label`` and ``score`` columns."""
    return f"""
SELECT {group_columns}, count(*) AS n_rows, sum(label)::BIGINT AS positives,
       avg(-ln(CASE label WHEN 1 THEN clipped ELSE 1 - clipped END)) AS log_loss,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
       max(abs(tpr - fpr)) AS ks
FROM (
    SELECT *, least(greatest(score, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE) AS clipped,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           sum(label) OVER falling / nullif(sum(label) OVER whole, 0) AS tpr,
           sum(1 - label) OVER falling / nullif(sum(1 - label) OVER whole, 0) AS fpr
    FROM {scores_table}
    WINDOW whole AS (PARTITION BY {group_columns}), rising AS (PARTITION BY {group_columns} ORDER BY score),
           falling AS (PARTITION BY {group_columns} ORDER BY score DESC))
GROUP BY {group_columns}"""


_DIMENSIONS = [
    (name, key, column)
    for name, (key, columns, _) in SOURCES.items()
    for column in columns
]
_MEASURES = [
    (name, column) for name, (_, _, columns) in SOURCES.items() for column in columns
]
_DIMENSION_CELLS = union_all(
    f"SELECT '{name}', folder, row_no, {key}, '{column}', {column}::VARCHAR FROM {name}"
    for name, key, column in _DIMENSIONS
)
_MEASURE_CELLS = union_all(
    f"SELECT '{name}', folder, row_no, '{column}', {number(column)} FROM {name}"
    for name, column in _MEASURES
)
_CUSTOMERS = union_all(
    f"SELECT DISTINCT {step_no}, {key} FROM {name} WHERE folder = 'train' AND {key} IS NOT NULL"
    for step_no, (name, (key, _, _)) in enumerate(SOURCES.items(), 1)
)

SOURCE_CELLS = f"""
dimensions(source, dimension) AS (VALUES {", ".join(str((name, column)) for name, _, column in _DIMENSIONS)}),
measures(source, measure) AS (VALUES {", ".join(map(str, _MEASURES))}),
dimension_cells(source, folder, row_no, id, dimension, value) AS ({_DIMENSION_CELLS}),
measure_cells(source, folder, row_no, measure, amount) AS ({_MEASURE_CELLS}),
source_customers(step_no, id) AS ({_CUSTOMERS}),
{vocabulary_cte("kept", "folder = 'train'")}"""

LISTED_LABELS = r"""
listed AS (
    SELECT * FROM (
        SELECT sheet_name, local_payroll,
               TRY_CAST(regexp_extract(trim(ci_no, ' '), '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS id
        FROM payroll_labels)
    WHERE id IS NOT NULL)"""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Requires WITH RECURSIVE. ``x`` is the tree model input and ``network_x`` is the neural network input.
SAVED_TREES = f"""
row_cells AS (
    UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR
             FROM (SELECT * REPLACE (has_card::INT AS has_card, has_trade::INT AS has_trade) FROM feature_rows))
    ON COLUMNS(* EXCLUDE (row_no)) INTO NAME source_column VALUE text),
inputs AS (
    SELECT row_no, feature_no, coalesce(parsed, -1) AS x,
           coalesce(parsed, CASE WHEN source_column = 'staff_count' AND text IS NOT NULL THEN 0 END, -1) AS network_x
    FROM (
        SELECT row_no, feature_no, source_column, text,
               CASE WHEN feature_type = 'category' THEN (coalesce(nullif(text, ''), '-1') = category_value)::DOUBLE
                    WHEN regexp_full_match(trim(text, ' '), '{_DECIMAL_PATTERN}') THEN TRY_CAST(text AS DOUBLE) END AS parsed
        FROM (SELECT row_no, unnest((SELECT list(f) FROM model_features f), recursive := true) FROM feature_rows)
        LEFT JOIN row_cells USING (row_no, source_column))),
splits AS (
    SELECT n.*, feature_name,
           CASE feature_type WHEN 'category' THEN printf('%s != ''%s''', source_column, category_value)
                ELSE printf('%s <= %.4f', feature_name, threshold) END AS left_rule,
           CASE feature_type WHEN 'category' THEN printf('%s == ''%s''', source_column, category_value)
                ELSE printf('%s > %.4f', feature_name, threshold) END AS right_rule
    FROM model_nodes n JOIN model_features USING (feature_no) WHERE leaf_no < 0),
paths(node_id, rules, names, turns) AS (
    SELECT node_id, []::VARCHAR[], []::VARCHAR[], '' FROM model_nodes WHERE is_root
    UNION ALL
    SELECT unnest([left_id, right_id]), list_append(rules, unnest([left_rule, right_rule])),
           list_append(names, feature_name), turns || unnest(['L', 'R'])
    FROM paths JOIN splits USING (node_id)),
leaves AS (
    SELECT *, 'gbdt_leaf_' || tree_no || '_' || leaf_no AS leaf_feature,
           (row_number() OVER (ORDER BY tree_no, leaf_no) - 1)::INT AS position
    FROM model_nodes JOIN paths USING (node_id) WHERE leaf_no >= 0),
walk(row_no, node_id) AS (
    SELECT row_no, unnest((SELECT list(node_id) FROM model_nodes WHERE is_root)) FROM feature_rows
    UNION ALL
    SELECT row_no, CASE WHEN x <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN splits USING (node_id) JOIN inputs USING (row_no, feature_no)),
reached AS (SELECT * FROM walk JOIN leaves USING (node_id)),
scored AS (
    SELECT * FROM feature_rows JOIN (
        SELECT row_no, 1 / (1 + exp(-(max(intercept) + list_sum(list(coefficient ORDER BY tree_no))))) AS score
        FROM reached GROUP BY row_no)
    USING (row_no))"""

VALID_SCORES = """
usable AS (SELECT * FROM past_scores WHERE label IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND score >= cutoff) AS tp, count(*) FILTER (label = 0 AND score >= cutoff) AS fp,
    count(*) FILTER (label = 1 AND score < cutoff) AS fn, count(*) FILTER (label = 0 AND score < cutoff) AS tn"""
DEFAULT_CONFUSION_COUNTS = CONFUSION_COUNTS.replace("cutoff", "0.5")

DEMOGRAPHIC_PARITY = parity_ratio(share("tp + fp", "tp + fp + fn + tn"))
EQUAL_OPPORTUNITY = parity_ratio(share("tp", "tp + fn"))
EQUALIZED_ODDS = f"({EQUAL_OPPORTUNITY} + {parity_ratio(share('fp', 'fp + tn'))}) / 2"
PREDICTIVE_PARITY = parity_ratio(share("tp", "tp + fp"))


def score_band_expr(score: str) -> str:
    return f"CASE WHEN {score} < 0.3::DOUBLE THEN 'low' WHEN {score} < 0.7::DOUBLE THEN 'medium' ELSE 'high' END"
