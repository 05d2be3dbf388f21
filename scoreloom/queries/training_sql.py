"""DuckDB SQL equivalent of the only ``training`` query that does not fit a model."""

from scoreloom.queries.bank_sql import SAVED_TREES

EARLY_STOPPING_CURVE = f"""
WITH RECURSIVE {SAVED_TREES},
losses AS (
    SELECT round_no, avg(-ln(CASE label WHEN 1 THEN p ELSE 1 - p END)) AS log_loss
    FROM (
        SELECT tree_no + 1 AS round_no, label,
               1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY row_no ORDER BY tree_no))) AS p
        FROM reached JOIN feature_rows USING (row_no) WHERE folder = 'train' AND label IN (0, 1))
    GROUP BY round_no),
progress AS (SELECT *, (min([log_loss, round_no]) OVER (ORDER BY round_no))[2] AS best_so_far FROM losses),
ending AS (
    SELECT round_no, best_so_far FROM progress
    WHERE round_no - best_so_far >= 5 OR round_no = (SELECT max(round_no) FROM losses) ORDER BY round_no LIMIT 1)
SELECT round_no, log_loss, round_no <= (SELECT round_no FROM ending) AS searched,
       round_no = (SELECT best_so_far FROM ending) AS is_best
FROM losses"""
