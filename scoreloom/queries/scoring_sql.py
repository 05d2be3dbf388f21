"""DuckDB SQL equivalents of the ``scoring`` queries, except those that need SHAP values."""

from scoreloom.queries.bank import CATEGORICAL_COLUMNS
from scoreloom.queries.bank_sql import SAVED_TREES, quality_metrics_sql, union_all

_CATEGORY_CELLS = union_all(
    f"SELECT row_no, folder, {i}, '{name}_' || coalesce(nullif({name}::VARCHAR, ''), '-1') FROM feature_rows"
    for i, name in enumerate(CATEGORICAL_COLUMNS)
)

ONE_HOT_CATEGORIES = f"""
WITH cells(row_no, folder, column_no, flag) AS ({_CATEGORY_CELLS}),
held AS (
    SELECT row_no, list(flag) AS own,
           (SELECT list(flag ORDER BY column_no, flag)
            FROM (SELECT DISTINCT column_no, flag FROM cells WHERE folder = 'train')) AS names
    FROM cells GROUP BY row_no)
SELECT row_no, [list_contains(own, name)::INT FOR name IN names] AS flags,
       [name FOR name IN names IF list_contains(own, name)] AS active
FROM held"""

MODEL_INPUT_VECTORS = f"""
WITH RECURSIVE {SAVED_TREES}
SELECT row_no, id, list(x ORDER BY feature_no) AS inputs FROM inputs JOIN feature_rows USING (row_no) GROUP BY ALL"""

LEAF_ENCODING = f"""
WITH RECURSIVE {SAVED_TREES}
SELECT row_no, list(leaf_no ORDER BY tree_no) AS leaves, list(leaf_feature ORDER BY tree_no) AS leaf_features,
       list(position ORDER BY tree_no) AS positions
FROM reached GROUP BY row_no"""

BATCH_SCORING = f"""
WITH RECURSIVE {SAVED_TREES}
SELECT row_no, id, round(score, 4) AS predicted_prob FROM scored WHERE folder = 'predict'"""


def _layer_cte(layer_no: int, activation_template: str) -> str:
    z = "(u.bias + list_dot_product(u.weights, outputs))"
    return f"""layer{layer_no} AS (
    SELECT row_no, [{activation_template.format(z=z)} FOR u IN units] AS outputs
    FROM (SELECT *, (SELECT list(u ORDER BY unit_no) FROM network_units u WHERE layer_no = {layer_no}) AS units
          FROM layer{layer_no - 1}))"""


_HIDDEN_ACTIVATION = "greatest(0, u.norm_scale * ({z} - u.norm_mean) / sqrt(u.norm_var + 0.00001) + u.norm_shift)"
_SAVED_NETWORK = f"""
layer0 AS (SELECT row_no, list(network_x ORDER BY feature_no) AS outputs FROM inputs GROUP BY row_no),
{_layer_cte(1, _HIDDEN_ACTIVATION)}, {_layer_cte(2, _HIDDEN_ACTIVATION)}, {_layer_cte(3, _HIDDEN_ACTIVATION)}, {_layer_cte(4, "1 / (1 + exp(-{z}))")},
network_scored AS (
    SELECT row_no, id, folder, label, outputs[1] AS score FROM layer4 JOIN feature_rows USING (row_no))"""

NEURAL_SCORING = f"""
WITH RECURSIVE {SAVED_TREES}, {_SAVED_NETWORK}
SELECT row_no, id, score AS predicted_prob FROM network_scored WHERE folder = 'predict'"""

MODEL_COMPARISON = f"""
WITH RECURSIVE {SAVED_TREES}, {_SAVED_NETWORK},
both_models AS (
    SELECT * FROM (SELECT 'trees' AS model_name, folder, label, score FROM scored
                   UNION ALL SELECT 'network', folder, label, score FROM network_scored)
    WHERE folder = 'train' AND label IN (0, 1))
{quality_metrics_sql("both_models", "model_name")}"""

PRIORITY_CUSTOMERS = f"""
WITH RECURSIVE {SAVED_TREES},
latest AS (
    SELECT id, coalesce(branch_no::VARCHAR, 'Unknown') AS branch, round(score, 4) AS predicted_prob
    FROM scored WHERE folder = 'predict' AND id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY id))
SELECT *, row_number() OVER (PARTITION BY branch ORDER BY predicted_prob DESC, id) AS branch_rank,
       count(*) OVER (PARTITION BY branch) AS branch_customers
FROM latest QUALIFY predicted_prob >= 0.7::DOUBLE"""

TOP_LEAF_REPORT = f"""
WITH RECURSIVE {SAVED_TREES},
captured AS (
    SELECT node_id, count(*) AS n, avg(label) AS positive_rate
    FROM reached JOIN feature_rows USING (row_no) WHERE folder = 'train' AND label IN (0, 1) GROUP BY node_id),
ranked AS (
    SELECT *, (row_number() OVER (ORDER BY abs(coefficient) DESC, tree_no, leaf_no))::INT AS weight_rank FROM leaves)
SELECT leaf_feature, coefficient, weight_rank,
       CASE WHEN weight_rank <= 5 THEN array_to_string(rules, '; ') END AS rules,
       coalesce(n, 0) AS n_rows, positive_rate
FROM ranked LEFT JOIN captured USING (node_id)"""

RULE_COVERAGE = f"""
WITH RECURSIVE {SAVED_TREES},
steps AS (
    SELECT *, unnest(rules) AS rule, unnest(names) AS feature_name, generate_subscripts(rules, 1)::INT AS step_no
    FROM leaves),
passed AS (
    SELECT s.tree_no, s.turns[:step_no] AS way, count(*) AS n, avg(label) AS positive_rate
    FROM walk JOIN steps s USING (node_id) JOIN feature_rows USING (row_no)
    WHERE folder = 'train' AND label IN (0, 1) GROUP BY ALL)
SELECT s.tree_no, leaf_no, step_no, feature_name, rule, coalesce(n, 0) AS n_rows, positive_rate
FROM steps s LEFT JOIN passed p ON p.tree_no = s.tree_no AND way = turns[:step_no]"""

TOP_RULES = f"""
WITH RECURSIVE {SAVED_TREES},
met AS (
    SELECT row_no, unnest(rules[1:3]) AS rule, 3 * tree_no + generate_subscripts(rules[1:3], 1) AS turn
    FROM reached WHERE tree_no < 3)
SELECT row_no, id, (row_number() OVER (PARTITION BY row_no ORDER BY min(turn)))::INT AS rule_no, rule
FROM met JOIN feature_rows USING (row_no) WHERE folder = 'predict'
GROUP BY row_no, id, rule QUALIFY rule_no <= 5"""
