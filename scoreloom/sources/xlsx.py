"""Parse the cells of an Office Open XML workbook. Runs on executors; Spark has no built-in XLSX data source."""

from __future__ import annotations

import io
import posixpath
import re
import shutil
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from xml.etree.ElementTree import Element, ParseError, XMLPullParser, fromstring
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

from scoreloom.functions.names import column_name, make_unique
from scoreloom.sources.shared_strings import SharedStrings

# Built-in date and time number formats, including East Asian ones (ECMA-376, 18.8.30).
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

STREAM_ABOVE_BYTES = 2**20
STREAM_BYTES = 2**16
# The XLSX column limit (column XFD).
MAX_COLUMNS = 2**14

# Quoted text, bracketed modifiers and escaped characters are ignored when detecting date formats.
_FORMAT_LITERAL_RE = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# OOXML escape sequence for a control character, or for an underscore that would otherwise start an escape.
_ESCAPED_CHARACTER_RE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
# Exceptions raised by truncated, corrupt, encrypted or incomplete archives.
_CORRUPTION_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    struct.error,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)


def read_rows(data: bytes, only_sheet: int | None = None) -> Iterator[tuple]:
    """Yield ``(sheet_no, sheet_name, columns, row_no, cells)``, where each cell is ``(col_no, name, kind, text)``.

    Empty rows are skipped, except for row 1, which is yielded for every sheet.
    Raises ValueError if the workbook is corrupt. The message never includes file content.
    """
    with _wrap_corruption_errors("archive"):
        workbook = _Workbook(ZipFile(io.BytesIO(data)))
        workbook.read_shared_parts()
    for sheet_no, (sheet_name, path) in enumerate(workbook.sheets, 1):
        if only_sheet in (None, sheet_no):
            with _wrap_corruption_errors(f"sheet {sheet_no}"):
                for row in _assign_column_names(workbook.rows(path)):
                    yield sheet_no, sheet_name, *row


def split_sheets(data: bytes) -> Iterator[bytes]:
    """Yield one archive per sheet, in order, holding only what ``read_rows`` needs to read that sheet.

    Sheets are located through the zip directory and copied without being parsed.
    """
    with _wrap_corruption_errors("archive"):
        workbook = _Workbook(ZipFile(io.BytesIO(data)))
        base_archive = _copy_archive_parts(b"", workbook.archive, workbook.shared_parts)
    for sheet_no, (_, path) in enumerate(workbook.sheets, 1):
        with _wrap_corruption_errors(f"sheet {sheet_no}"):
            yield _copy_archive_parts(base_archive, workbook.archive, [path])


def _copy_archive_parts(
    base_archive: bytes, source_zip: ZipFile, paths: list[str]
) -> bytes:
    with ZipFile(
        buffer := io.BytesIO(base_archive), "a", ZIP_DEFLATED, compresslevel=1
    ) as target_zip:
        for path in paths:
            with source_zip.open(path) as source, target_zip.open(
                path, "w", force_zip64=True
            ) as target:
                shutil.copyfileobj(source, target)
    return buffer.getvalue()


@contextmanager
def _wrap_corruption_errors(part: str) -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise ValueError(f"damaged {part} ({type(error).__name__})") from error


def _assign_column_names(
    rows: Iterator[tuple[int, list[tuple[int, str, str]]]],
) -> Iterator[tuple]:
    columns, names = [], {}
    for row_no, cells in rows:
        if row_no == 1:
            columns = make_unique(
                column_name(text) or f"unnamed {col_no}" for col_no, _, text in cells
            )
            names = {cell[0]: name for cell, name in zip(cells, columns)}
        if cells:
            yield columns, row_no, [
                (col_no, names.get(col_no) or f"unnamed {col_no}", kind, text)
                for col_no, kind, text in cells
            ]
    if not columns:
        yield [], 1, []


class _Workbook:
    """An XLSX archive with the sheet list, styles and shared strings needed to decode its cells."""

    def __init__(self, archive: ZipFile):
        self.archive = archive
        workbook_path = dict(self._links("").values())["officeDocument"]
        relationships = self._links(workbook_path)
        part_paths = dict(relationships.values())
        root = fromstring(archive.read(workbook_path))
        self.sheets = []
        for sheet in _find_children(root, "sheets"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            self.sheets.append((attributes["name"], relationships[attributes["id"]][1]))
        if not self.sheets:
            raise ValueError("no sheets")
        self.from_1904 = any(
            element.get("date1904") in ("1", "true") for element in root
        )
        self._styles = part_paths.get("styles")
        self._strings = part_paths.get("sharedStrings")
        self.shared_parts = [
            _get_rels_path(""),
            workbook_path,
            _get_rels_path(workbook_path),
            *filter(None, [self._styles, self._strings]),
        ]

    def read_shared_parts(self) -> None:
        self.date_styles = self._date_styles(self._styles) if self._styles else set()
        self.strings = SharedStrings(
            map(_parse_rich_text, self._elements(self._strings, "si"))
            if self._strings
            else []
        )

    def rows(self, path: str) -> Iterator[tuple[int, list[tuple[int, str, str]]]]:
        row_no = 0
        for row in self._elements(path, "row"):
            row_no = int(row.get("r", row_no + 1))
            namespace = _get_namespace(row)
            cells, col_no, value_tag = [], 0, namespace + "v"
            for cell in row.findall(namespace + "c"):
                address, prev_col_no = cell.get("r"), col_no
                col_no = _parse_column_number(address) if address else prev_col_no + 1
                if not (prev_col_no < col_no <= MAX_COLUMNS and 0 < row_no < 2**31):
                    raise ValueError("impossible cell address")
                kind, text = self._value(cell, cell.findtext(value_tag))
                if text:
                    cells.append((col_no, kind, text))
            yield row_no, cells

    def _value(self, cell: Element, text: str | None) -> tuple[str, str | None]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "text", "".join(map(_parse_rich_text, cell))
        if not text or cell_type == "e":
            return "missing", None
        if cell_type == "n":
            iso_date = (
                self._date(text) if cell.get("s", "0") in self.date_styles else None
            )
            return ("date", iso_date) if iso_date else ("number", text)
        if cell_type == "b":
            return "boolean", "true" if text in ("1", "true") else "false"
        if cell_type == "d":
            return "date", text.partition("T")[0]
        return "text", self.strings[int(text)] if cell_type == "s" else text

    def _date(self, serial: str) -> str | None:
        """Convert a date serial to an ISO date. The 1900 date system wrongly treats 1900 as a leap year."""
        try:
            days = int(float(serial) // 1)
            epoch = (
                date(1904, 1, 1)
                if self.from_1904
                else date(1899, 12, 31 if 0 < days < 60 else 30)
            )
            return (epoch + timedelta(days)).isoformat()
        except OverflowError:
            return None

    def _date_styles(self, path: str) -> set[str]:
        styles = fromstring(self.archive.read(path))
        is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
        for custom_format in _find_children(styles, "numFmts"):
            format_code = _FORMAT_LITERAL_RE.sub(
                "", custom_format.get("formatCode", "")
            )
            is_date[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[ymdhs]", format_code, re.IGNORECASE)
            )
        format_ids = (
            int(style.get("numFmtId", 0)) for style in _find_children(styles, "cellXfs")
        )
        return {
            str(style_no)
            for style_no, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping of id -> (type, path in the archive)."""
        folder = posixpath.dirname(part)
        return {
            relationship.attrib["Id"]: (
                relationship.attrib["Type"].rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in fromstring(self.archive.read(_get_rels_path(part)))
        }

    def _elements(self, path: str, tag: str) -> Iterator[Element]:
        """Yield a part's elements with the given tag. Large parts are streamed, discarding elements after use."""
        if self.archive.getinfo(path).file_size <= STREAM_ABOVE_BYTES:
            root = fromstring(self.archive.read(path))
            yield from root.iter(_get_namespace(root) + tag)
            return
        parser, root, parent = XMLPullParser(["start"]), None, None
        with self.archive.open(path) as stream:
            while chunk := stream.read(STREAM_BYTES):
                parser.feed(chunk)
                for _, element in parser.read_events():
                    root = element if root is None else root
                if parent is None and root is not None:
                    parent = root.find(f".//{_get_namespace(root)}{tag}/..")
                if parent is not None:
                    # The last child may not be fully parsed yet.
                    yield from (
                        child
                        for child in parent[:-1]
                        if child.tag == _get_namespace(root) + tag
                    )
                    del parent[:-1]
        parser.close()
        root = next(parser.read_events())[1] if root is None else root
        yield from root.iter(_get_namespace(root) + tag)


def _get_rels_path(part: str) -> str:
    folder, name = posixpath.split(part)
    return posixpath.join(folder, "_rels", name + ".rels")


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.rfind("}") + 1]


def _find_children(root: Element, tag: str) -> list[Element]:
    """Return the children of the ``tag`` element directly under ``root``."""
    return [
        child
        for section in root.findall(_get_namespace(root) + tag)
        for child in section
    ]


def _parse_rich_text(element: Element) -> str:
    """Concatenate rich text runs into a plain string, skipping phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext(_get_namespace(child) + "t", "")
    return (
        _ESCAPED_CHARACTER_RE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(address: str) -> int:
    col_no = 0
    for letter in address.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no
