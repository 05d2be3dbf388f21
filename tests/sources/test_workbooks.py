import random
import tracemalloc
from datetime import date

import pytest

from scoreloom.queries import bank
from scoreloom.sources import shared_strings, sheet_rows, workbooks
from scoreloom.sources.sheet_rows import stream_sheet
from scoreloom.sources.uploads import BATCH_ROWS, read_upload_folder
from scoreloom.sources.xlsx import read_rows, split_sheets
from tests.support.compare import assert_same_rows
from tests.support.files import create_uploads_df, build_workbook


def parse_cells(rows_xml: str, **workbook_kwargs) -> list[tuple]:
    rows = read_rows(build_workbook({"S": rows_xml}, **workbook_kwargs))
    return [
        (row_no, col_no, cell_type, text)
        for *_, row_no, cells in rows
        for col_no, _, cell_type, text in cells
    ]


def test_parses_all_cell_types():
    strings_xml = "<si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>guide</t></rPh></si><si><t/></si><si><t>a_x000D_b</t></si>"
    actual = parse_cells(
        """<row r="3">
            <c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="e"><v>#N/A</v></c><c r="D3" s="1"/>
            <c r="E3" t="str"><f>A3</f><v>result</v></c><c r="F3" s="3"><f>1+1</f><v>2.50</v></c>
            <c r="AB3" s="2"><v>45351.75</v></c><c t="b"><v>0</v></c>
        </row><row><c t="d"><v>2024-05-06T10:00:00</v></c><c t="s"><v>2</v></c><c s="1"><v>1E+30</v></c></row>""",
        shared_strings=strings_xml,
    )
    assert actual == [
        (3, 1, "text", "rich "),
        (3, 5, "text", "result"),
        (3, 6, "number", "2.50"),
        (3, 28, "date", "2024-02-29"),
        (3, 29, "boolean", "false"),
        (4, 1, "date", "2024-05-06"),
        (4, 2, "text", "a\rb"),
        (4, 3, "number", "1E+30"),
    ]


def test_streaming_read_matches_in_memory_read(monkeypatch):
    data = build_workbook(
        {"S": [["ci", " ", "CI"], [1, "x", True, date(2024, 1, 1)]]},
        "<si><t>unused</t></si>",
    )
    expected = list(read_rows(data))
    assert [name for _, name, _, _ in expected[1][-1]] == [
        "ci",
        "unnamed 2",
        "ci__2",
        "unnamed 4",
    ]
    monkeypatch.setattr("scoreloom.sources.xlsx.STREAM_ABOVE_BYTES", 0)
    assert list(read_rows(data)) == expected
    monkeypatch.setattr("scoreloom.sources.xlsx.STREAM_BYTES", 7)
    assert list(read_rows(data)) == expected


def test_parses_1900_and_1904_date_systems():
    rows_xml = '<row><c s="1"><v>1</v></c><c s="1"><v>61</v></c></row>'
    assert [cell[3] for cell in parse_cells(rows_xml)] == ["1900-01-01", "1900-03-01"]
    assert [
        cell[3]
        for cell in parse_cells(rows_xml, properties='<workbookPr date1904="1"/>')
    ] == ["1904-01-02", "1904-03-02"]


def test_corrupt_workbook_reads_correctly_or_raises_value_error():
    # Synthetic data: a valid workbook that is truncated, or has one byte flipped, at many offsets.
    valid_data = build_workbook({"S": [["ci"], [1]]})
    for offset in range(0, len(valid_data), 3):
        for corrupt_data in (
            valid_data[:offset],
            valid_data[:offset]
            + bytes([valid_data[offset] ^ 0xFF])
            + valid_data[offset + 1 :],
        ):
            try:
                assert list(read_rows(corrupt_data)) == list(read_rows(valid_data))
            except ValueError as error:
                assert str(error).startswith("damaged")


@pytest.mark.parametrize(
    "large_bytes", [workbooks.LARGE_BYTES, -1], ids=["whole", "by sheet"]
)
def test_error_in_later_sheet_rejects_entire_file_without_affecting_others(
    spark, monkeypatch, large_bytes
):
    monkeypatch.setattr(workbooks, "LARGE_BYTES", large_bytes)
    long_sheet = [["ci"], *([i] for i in range(BATCH_ROWS + 5))]
    # Synthetic data: the second sheet of the first file has an unclosed XML tag.
    files = [
        (
            "train",
            "late fault.xlsx",
            build_workbook({"long": long_sheet, "broken": "<row>"}),
        ),
        ("train", "sound.xlsx", build_workbook({"long": long_sheet, "empty": []})),
        ("train", "empty.xlsx", b""),
        ("train", "other.XLSX", b"not looked at"),
    ]
    df = workbooks.read_workbooks(create_uploads_df(spark, files))
    assert_same_rows(
        workbooks.explode_cells(df).groupBy("file_id").count(), [(2, BATCH_ROWS + 6)]
    )
    assert_same_rows(
        workbooks.get_unreadable_files(df).select("file_id", "reason"),
        [(1, "damaged sheet 2 (ParseError)"), (3, "damaged archive (BadZipFile)")],
    )


def test_per_sheet_read_matches_whole_file_read(spark, dirty_dir, monkeypatch):
    uploads_df = bank.read_uploads(spark, dirty_dir)
    expected = workbooks.read_workbooks(uploads_df).toArrow()
    monkeypatch.setattr(workbooks, "LARGE_BYTES", 1)
    monkeypatch.setattr("scoreloom.operators.joins.BROADCAST_BYTES", 0)
    assert expected["error"].null_count < len(expected)
    assert_same_rows(workbooks.read_workbooks(uploads_df), expected)


def test_large_file_uses_one_task_per_sheet_with_only_that_sheets_data(spark):
    data = build_workbook({f"S{i}": [["ci"], [i]] for i in range(5)})
    with pytest.raises(ValueError, match="sheet 1"):
        list(read_rows(list(split_sheets(data))[1]))
    paths = sheet_rows.sheet_by_sheet(
        create_uploads_df(spark, [("train", "a.xlsx", data)]), 8
    ).inputFiles()
    decoded_df = spark.read.parquet(*(path for path in paths if "/rows/" in path))
    assert decoded_df.selectExpr(
        "count(DISTINCT _metadata.file_path)", "count(DISTINCT sheet_no)"
    ).first() == (5, 5)


def test_peak_memory_is_bounded_as_sheet_grows(monkeypatch):
    monkeypatch.setattr("scoreloom.sources.xlsx.STREAM_ABOVE_BYTES", 0)
    peak_bytes = []
    for n_rows in (3000, 24_000):
        data = build_workbook(
            {"S": [["ci", "note"], *([i, f"note {i}"] for i in range(n_rows))]}
        )
        tracemalloc.start()
        assert sum(map(len, stream_sheet(data, 1))) == n_rows + 2
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def build_shared_strings_workbook(positions, n_strings: int) -> bytes:
    """Build a workbook with one row for each shared string index in ``positions``."""
    rows_xml = "".join(
        f'<row><c t="s"><v>{position}</v></c></row>' for position in positions
    )
    return build_workbook(
        {"S": rows_xml},
        "".join(f"<si><t>备注 🧾 {i}</t></si>" for i in range(n_strings)),
    )


@pytest.fixture
def few_open_strings(monkeypatch):
    monkeypatch.setattr("scoreloom.sources.xlsx.STREAM_ABOVE_BYTES", 0)
    monkeypatch.setattr(shared_strings, "PLAIN_STRINGS", 100)
    monkeypatch.setattr(shared_strings, "OPEN_PAGES", 2)


def test_paged_shared_strings_support_random_access(spark, few_open_strings):
    positions = random.Random(0).sample(range(1000), 1000) * 2
    cells_df = workbooks.explode_cells(
        workbooks.read_workbooks(
            create_uploads_df(
                spark, [("t", "a.xlsx", build_shared_strings_workbook(positions, 1000))]
            )
        )
    )
    expected = [
        (row_no, f"备注 🧾 {position}") for row_no, position in enumerate(positions, 1)
    ]
    assert_same_rows(cells_df.select("row_no", "cell_text"), expected)


@pytest.mark.parametrize(
    "position, n_strings",
    [(-1, 5), (5, 5), (100, 100), (228, 228), (300, 300), (10**30, 300)],
)
def test_out_of_range_shared_string_index_raises(few_open_strings, position, n_strings):
    # Synthetic data: a cell that references a nonexistent shared string.
    with pytest.raises(ValueError, match="damaged sheet 1"):
        list(read_rows(build_shared_strings_workbook([position], n_strings)))


def test_shared_strings_memory_scales_with_file_size(few_open_strings):
    peak_bytes, file_sizes = [], []
    for n_rows in (6000, 36_000):
        data = build_shared_strings_workbook(range(n_rows), n_rows)
        tracemalloc.start()
        assert sum(map(len, stream_sheet(data, 1))) == n_rows + 1
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        file_sizes.append(len(data))
        tracemalloc.stop()
    assert peak_bytes[1] - peak_bytes[0] < 2 * (file_sizes[1] - file_sizes[0])


def test_stack_sheets_unions_by_name_and_nulls_type_mismatches(spark):
    sheets = {
        "one": [
            [" Count ", "Day"],
            [12, date(2024, 1, 2)],
            ["007", 45000],
            [1.5, "soon"],
            [1.2e17, None],
        ],
        "two": [["Note", "COUNT"], [True, 3.0]],
    }
    columns = {
        "n": ("count", "bigint"),
        "day": ("day", "date"),
        "note": ("note", "string"),
    }
    df = workbooks.read_workbooks(
        create_uploads_df(spark, [("train", "a.xlsx", build_workbook(sheets))])
    )
    assert_same_rows(
        workbooks.stack_sheets(df, columns),
        [
            (1, 1, 2, 12, date(2024, 1, 2), None),
            (1, 1, 3, None, None, None),
            (1, 1, 4, None, None, None),
            (1, 1, 5, 12 * 10**16, None, None),
            (1, 2, 2, 3, None, "true"),
        ],
    )


def test_read_upload_folder_preserves_file_names_and_skips_subfolders(spark, tmp_path):
    name = "渠道 a+b 100%.xlsx"
    (tmp_path / name).write_bytes(build_workbook({"S": [["ci"], [7]]}))
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old.xlsx").write_bytes(
        build_workbook({"S": [["ci"], [8]]})
    )
    df = workbooks.read_workbooks(
        read_upload_folder(spark, str(tmp_path), "train")
    ).where(workbooks.IS_DATA)
    assert_same_rows(
        df.selectExpr("folder", "file_name", "cells[0].text"), [("train", name, "7")]
    )


def test_select_cells_returns_every_requested_column_even_if_empty(spark):
    sheets = {
        "S": [["b", "a", "c"], [1, "x", 2], [None, "y"], [None, None, 3]],
        "empty": [],
    }
    df = workbooks.read_workbooks(
        create_uploads_df(spark, [("train", "a.xlsx", build_workbook(sheets))])
    )
    cells_expr = workbooks.select_cells_expr("array('c', 'b', 'absent')")
    assert_same_rows(
        df.where(workbooks.IS_DATA).selectExpr("row_no", f"inline({cells_expr})"),
        [
            (2, "b", "number", "1"),
            (2, "c", "number", "2"),
            (2, "absent", None, None),
            (3, "b", None, None),
            (3, "c", None, None),
            (3, "absent", None, None),
            (4, "b", None, None),
            (4, "c", "number", "3"),
            (4, "absent", None, None),
        ],
    )
    headers_df = df.where(workbooks.IS_HEADER).selectExpr(
        "sheet_no", f"size({workbooks.select_cells_expr('columns')})"
    )
    assert_same_rows(headers_df, [(1, 3), (2, 0)])
