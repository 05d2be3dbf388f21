"""Helpers for building test workbooks and uploads, and for reading CSV output without Spark."""

import csv
import io
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from scoreloom.sources.tables import create_local_table
from scoreloom.sources.uploads import UPLOAD_SCHEMA

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Styles 1 and 2 are date formats; style 3 is a number format with date characters in a quoted literal.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def _cell_xml(address: str, value) -> str:
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _column_letters(col: int) -> str:
    return _column_letters(col // 26 - 1) + chr(65 + col % 26) if col >= 0 else ""


def _sheet_data_xml(rows) -> str:
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            _cell_xml(f"{_column_letters(col)}{row_no}", value)
            for col, value in enumerate(row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )


def _relationships_xml(relationships) -> str:
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def build_workbook(
    sheets: dict, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook. ``sheets`` maps each sheet name to a list of rows or to raw row XML.

    Worksheet parts are numbered in reverse tab order, so readers must resolve them through the relationships.
    """
    parts = {
        f"worksheets/sheet{len(sheets) - i}.xml": name for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{i}"/>' for i, name in enumerate(sheets)
    )
    relationships = [(f"s{i}", "worksheet", part) for i, part in enumerate(parts)]
    relationships += [
        ("st", "styles", "styles.xml"),
        ("sh", "sharedStrings", "/xl/strings.xml"),
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            _relationships_xml([("w", "officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _relationships_xml(relationships)
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for part, name in parts.items():
            rows_xml = (
                sheets[name]
                if isinstance(sheets[name], str)
                else _sheet_data_xml(sheets[name])
            )
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def create_uploads_df(spark, files, first_id: int = 1):
    """Create an uploads DataFrame from ``(folder, file_name, bytes)`` tuples."""
    uploaded_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (file_id, folder, name, uploaded_at, data)
        for file_id, (folder, name, data) in enumerate(files, first_id)
    ]
    return create_local_table(spark, rows, UPLOAD_SCHEMA)


def read_csv_folder(path) -> list[dict]:
    records = []
    for part_file in sorted(Path(str(path).removeprefix("file:")).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as stream:
            records += csv.DictReader(stream)
    return records
