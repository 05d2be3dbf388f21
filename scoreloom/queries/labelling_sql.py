"""DuckDB SQL reference implementations of the ``labelling`` queries."""

from scoreloom.queries.bank_sql import LISTED_LABELS, SOURCE_CELLS
from scoreloom.queries.features_sql import TRAINING_FEATURES


def _sheet_labels_sql(sheet_name: str) -> str:
    return f"(SELECT id, max(local_payroll) AS listed_label FROM listed WHERE sheet_name = '{sheet_name}' GROUP BY id)"


CLEAN_LABELS = f"""
WITH {LISTED_LABELS}
SELECT sheet_name, id, max(local_payroll) AS label, count(*) AS n_rows,
       count(DISTINCT local_payroll) > 1 AS conflicting
FROM listed GROUP BY ALL"""

LABEL_MATCH_RATE = f"""
WITH {SOURCE_CELLS}, {LISTED_LABELS},
labelled AS (
    SELECT coalesce(listed_label, 0) AS label, sheet.id IS NOT NULL AS matched
    FROM (SELECT DISTINCT id FROM source_customers) LEFT JOIN {_sheet_labels_sql("2024Raw")} sheet USING (id))
SELECT label, count(*) AS n_customers, count(*) FILTER (matched) AS n_matched,
       count(*) / (SELECT count(*) FROM labelled) AS label_share,
       (SELECT avg(matched::INT) FROM labelled) AS match_rate
FROM labelled GROUP BY label"""

LABEL_TRAINING_TABLE = f"""
WITH {TRAINING_FEATURES}, {LISTED_LABELS}
SELECT id, coalesce(listed_label, 0) AS label, sheet.id IS NOT NULL AS matched, total_sum
FROM (SELECT id, sum(value) AS total_sum FROM features GROUP BY id) LEFT JOIN {_sheet_labels_sql("2024Raw")} sheet USING (id)"""

LABEL_CORRECTIONS_MERGE = f"""
WITH {LISTED_LABELS},
merged AS (
    SELECT id, coalesce(corrected.listed_label, stored.listed_label) AS label, stored.listed_label AS previous_label
    FROM {_sheet_labels_sql("2024Raw")} stored FULL JOIN {_sheet_labels_sql("Corrections")} corrected USING (id))
SELECT *, CASE WHEN previous_label IS NULL THEN 'inserted' WHEN label = previous_label THEN 'unchanged'
               ELSE 'updated' END AS action
FROM merged WHERE label IS NOT NULL"""
