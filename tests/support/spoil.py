"""Write a copy of the bank tables with about half of the nullable values replaced by nulls or edge cases."""

from tests.support.duck import connect

TABLES_TO_CORRUPT = (
    "remit_channel",
    "remit_party",
    "period_amounts",
    "yearly_amounts",
    "payroll_labels",
    "feature_rows",
    "past_scores",
)
TABLES_TO_COPY = ("model_features", "model_nodes", "network_units")
NON_NULL_COLUMNS = (
    "row_no",
    "folder",
    "loaded_at",
    "sheet_name",
    "model_name",
    "split_name",
)

# Synthetic test values that collide with sentinels, break quoting or sort differently in UTF-16.
EDGE_CASE_VALUES = {
    "VARCHAR": [
        "",
        " ",
        "other",
        "Unknown",
        "nan",
        "-1",
        "NULL",
        "a'b",
        '"q"',
        "a\\b",
        "`",
        "a.b",
        "${x}",
        "%s",
        "\r",
        "x\r\ny",
        "\0z",
        "ｚ",
        "🧾",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "ß",
        "SS",
        "1e5",
        " 7 ",
        "+.5",
    ],
    "DOUBLE": ["nan", "-0.0", "0", "1", "-1", "0.5", "0.05", "1e12"],
    "BIGINT": ["0", "-1", "7", "999999999999"],
    "INTEGER": ["0", "1", "2", "-1"],
}


def write_corrupted_tables(data_dir, output_dir) -> None:
    conn = connect(data_dir)
    for sql_type, values in EDGE_CASE_VALUES.items():
        conn.execute(f"SET VARIABLE awkward_{sql_type} = ?::{sql_type}[]", [values])

    def build_corruption_expr(column: str, sql_type: str) -> str:
        if column in NON_NULL_COLUMNS:
            return column
        hash_expr = f"hash(t, '{column}')"
        edge_case_expr = column
        if sql_type in EDGE_CASE_VALUES:
            edge_case_expr = f"getvariable('awkward_{sql_type}')[1 + ({hash_expr} // 10 % {len(EDGE_CASE_VALUES[sql_type])})::INT]"
        return f"CASE WHEN {hash_expr} % 10 < 2 THEN NULL WHEN {hash_expr} % 10 < 5 THEN {edge_case_expr} ELSE {column} END AS {column}"

    for table in TABLES_TO_CORRUPT:
        select_list = ", ".join(
            build_corruption_expr(*column[:2])
            for column in conn.sql(f"DESCRIBE {table}").fetchall()
        )
        conn.sql(f"SELECT {select_list} FROM {table} t").write_parquet(
            f"{output_dir}/{table}.parquet"
        )
    for table in TABLES_TO_COPY:
        conn.sql(f"FROM {table}").write_parquet(f"{output_dir}/{table}.parquet")
