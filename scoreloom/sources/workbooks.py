"""Read workbooks into Spark DataFrames.

``read_workbooks`` returns *sheet rows*: one row per worksheet row, holding the sheet's column names in
``columns`` and the row's non-missing ``cells``, so most queries need no join with the header.
``text_columns`` lists columns whose data is text or of mixed types, and ``number_columns`` those that are
all numeric, all boolean or empty. ``ordinal`` is the zero-based index of a data row within its sheet.
``texts`` holds the row's text values by column position, and the header row holds the corresponding
``names``. Sheets with identical column metadata share the same ``layout`` hash.
Row 1 is the header and is present for every sheet. An unreadable file produces one row with ``error`` set.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from scoreloom.errors import InputError
from scoreloom.functions.names import WORKBOOK_SUFFIX
from scoreloom.functions.sql import literal, quoted
from scoreloom.sources.sheet_rows import (
    SHEET_ROW_SCHEMA,
    sheet_by_sheet,
    whole_workbook,
)
from scoreloom.sources.uploads import FILE_COLUMNS, decode_by_size, decode_files

# Workbooks above this size are decoded sheet by sheet.
LARGE_BYTES = 2**19
IS_WORKBOOK = f"endswith(file_name, '{WORKBOOK_SUFFIX}')"
IS_HEADER = "row_no = 1"
IS_DATA = "row_no > 1"

# SQL type -> (required cell kind, SQL template that parses the cell's text).
_CELL_READERS = {
    "bigint": (
        "number",
        "if(try_cast({0} AS decimal(38, 18)) % 1 = 0, try_cast(try_cast({0} AS decimal(38, 0)) AS bigint), NULL)",
    ),
    "double": ("number", "try_cast({0} AS double)"),
    "boolean": ("boolean", "{0} = 'true'"),
    "date": ("date", "try_cast({0} AS date)"),
}


def read_workbooks(files_df: DataFrame, in_place: bool = False) -> DataFrame:
    """Decode the workbooks in ``files_df`` into sheet rows.

    With ``in_place``, files are not repartitioned to balance the load; only sheets of large workbooks are shuffled.
    """
    decode_whole = partial(
        decode_files, decode=whole_workbook, schema=SHEET_ROW_SCHEMA, in_place=in_place
    )
    return decode_by_size(
        files_df.where(IS_WORKBOOK), LARGE_BYTES, decode_whole, sheet_by_sheet
    )


def get_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, each with the reason."""
    return decoded_df.where("error IS NOT NULL").selectExpr(
        *FILE_COLUMNS, "error AS reason"
    )


def explode_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Return one row per non-missing cell, including header cells."""
    row_key_columns = ("file_id", "sheet_no", "sheet_name", "row_no")
    cells_df = sheet_rows_df.selectExpr(*row_key_columns, "inline(cells)")
    return cells_df.selectExpr(*row_key_columns, "col_no", "kind", "text AS cell_text")


def cell(name: str) -> str:
    """Build SQL that looks up a row's cell by column name, or null if missing. ``name`` is a SQL expression."""
    return f"get(cells, int(array_position(cells.name, {name})) - 1)"


def select_cells_expr(names: str) -> str:
    """Build SQL that selects a row's ``(name, kind, text)`` for each column in an array of distinct ``names``.

    Missing cells have a null kind and text. A placeholder for each name is sorted together with the cells,
    directly before its matching cell, which avoids scanning a wide row once per column.
    """
    array_type = "array<struct<name: string, kind: string, text: string>>"
    placeholders_expr = f"CAST(arrays_zip({names}, array(), array()) AS {array_type})"
    cells_expr = f"CAST(arrays_zip(cells.name, cells.kind, cells.text) AS {array_type})"
    predicate = """if(
        entry.kind IS NULL,
        NOT get(sorted, at + 1).name <=> entry.name,
        get(sorted, at - 1).name <=> entry.name AND get(sorted, at - 1).kind IS NULL
    )"""
    filter_lambda = f"sorted -> filter(sorted, (entry, at) -> {predicate})"
    return f"transform(array(sort_array(concat({placeholders_expr}, {cells_expr}))), {filter_lambda})[0]"


def build_sheet_filter(sheet_name: str | None) -> str:
    """Build a SQL predicate matching the named sheet, or the first sheet if no name is given."""
    return f"sheet_name = {literal(sheet_name)}" if sheet_name else "sheet_no = 1"


def stack_sheets(
    sheet_rows_df: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Combine the data rows of all sheets into one typed DataFrame, matching columns by name.

    ``columns`` maps each output column to ``(source column name, type)``. String columns accept any
    cell's text; for other types, cells of a mismatched kind become null. No shuffle is required.
    """
    cast_exprs = []
    for alias, (name, sql_type) in columns.items():
        cell_expr = cell(literal(name))
        if sql_type == "string":
            value_expr = f"{cell_expr}.text"
        elif sql_type in _CELL_READERS:
            kind, cast_template = _CELL_READERS[sql_type]
            value_expr = f"if({cell_expr}.kind = '{kind}', {cast_template.format(f'{cell_expr}.text')}, NULL)"
        else:
            raise InputError(
                f"A sheet column can be string or one of {list(_CELL_READERS)}, not {sql_type!r}."
            )
        cast_exprs.append(f"{value_expr} AS {quoted(alias)}")
    return sheet_rows_df.where(IS_DATA).selectExpr(
        "file_id", "sheet_no", "row_no", *cast_exprs
    )
