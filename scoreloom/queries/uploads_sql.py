"""DuckDB SQL equivalent of the only ``uploads`` query that needs no file decoding."""

from scoreloom.queries.bank_sql import number

CSV_EXPORT_ROUND_TRIP = f"""
SELECT row_no, nullif(folder, '') AS folder, id, label, {number("cur_deposit")} AS cur_deposit, has_card,
       nullif(staff_count, '') AS staff_count, nullif(segment, '') AS segment, nullif(memo, '') AS memo, opened_on
FROM feature_rows"""
