"""Tests that compare the workbook and CSV queries with pure-Python reference implementations."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from scoreloom.queries import (
    evaluation,
    features,
    labelling,
    profiling,
    streams,
    uploads,
)
from tests.support import plain_workbooks as plain
from tests.support.compare import assert_same_rows
from tests.support.plain_workbooks import (
    group_by_source,
    parse_customer_id,
    select_sheets,
)


@pytest.fixture(scope="module")
def files(dirty_dir):
    return plain.load_files(dirty_dir)


@pytest.fixture(scope="module")
def accepted(files):
    return select_sheets(files, folder="train", status="accepted")


@pytest.fixture
def check(spark, dirty_dir):
    def assert_query_result(query, expected):
        assert expected
        assert_same_rows(query(spark, dirty_dir), expected)

    return assert_query_result


def test_workbook_cells(check, files):
    sheets = select_sheets(files, folder="train")
    check(
        uploads.workbook_cells,
        [
            (s.file["file_id"], s.no, s.title, *position, *cell)
            for s in sheets
            for position, cell in s.cells.items()
        ],
    )


def test_workbook_intake_report(check, files):
    expected = []
    for file in files:
        is_parsed = file["status"] not in ("ignored", "unreadable")
        counts = (
            (len(file["sheets"]), sum(len(sheet.rows) for sheet in file["sheets"]))
            if is_parsed
            else (None, None)
        )
        expected.append(
            (
                file["file_id"],
                file["folder"],
                file["file_name"],
                file["status"],
                *counts,
            )
        )
    check(uploads.workbook_intake_report, expected)


def test_sensitive_header_scan(check, files):
    check(
        uploads.sensitive_header_scan,
        [
            (s.file["file_id"], s.no, *finding)
            for s in select_sheets(files)
            for finding in s.findings()
        ],
    )


def test_sheet_keys(check, files):
    check(
        uploads.sheet_keys,
        [
            (
                s.file["file_id"],
                s.no,
                s.method,
                s.key,
                len(s.rows),
                len({s.id(row_no) for row_no in s.rows} - {None}),
            )
            for s in select_sheets(files)
            if s.names
        ],
    )


def test_sheet_column_roles(check, files):
    check(
        uploads.sheet_column_roles,
        [
            (
                s.file["file_id"],
                s.no,
                col_no,
                name,
                f"{s.file['prefix']}_{name}",
                s.kind(name),
                s.roles[name],
            )
            for s in select_sheets(files)
            for col_no, name in s.columns.items()
        ],
    )


def test_union_source_sheets(check, files):
    parsers = {
        ("bigint", "number"): lambda text: (
            int(float(text)) if float(text).is_integer() else None
        ),
        ("double", "number"): float,
        ("date", "date"): date.fromisoformat,
        ("boolean", "boolean"): "true".__eq__,
    }

    def cast_cell(cells, name, sql_type):
        cell_type, text = cells.get(name, (None, None))
        return (
            text
            if sql_type == "string"
            else parsers.get((sql_type, cell_type), lambda _: None)(text)
        )

    check(
        uploads.union_source_sheets,
        [
            (
                s.file["file_id"],
                s.no,
                row_no,
                *(
                    cast_cell(cells, *column)
                    for column in uploads.CHANNEL_COLUMNS.values()
                ),
            )
            for s in select_sheets(
                files, folder="train", file_name=uploads.CHANNEL_WORKBOOK
            )
            for row_no, cells in s.rows.items()
        ],
    )


def test_label_sheet_extract(check, files):
    labels_by_customer = defaultdict(list)
    for sheet in select_sheets(files, folder="label"):
        for row_no in sheet.rows if sheet.title == "2024Raw" else ():
            labels_by_customer[parse_customer_id(sheet.text(row_no, "ci no."))].append(
                sheet.text(row_no, "local payroll") or ""
            )
    check(
        uploads.label_sheet_extract,
        [
            (
                customer_id,
                max(
                    (int(text) for text in texts if re.fullmatch("-?[0-9]+", text)),
                    default=None,
                ),
                len(texts),
            )
            for customer_id, texts in labels_by_customer.items()
            if customer_id is not None
        ],
    )


def test_workbook_overview(check, files):
    expected = []
    for sheet in select_sheets(files, folder="train"):
        shapes = [(len(s.rows), len(s.names)) for s in sheet.file["sheets"]]
        expected.append(
            (
                sheet.file["file_id"],
                sheet.no,
                sheet.title,
                *shapes[sheet.no - 1],
                len(shapes),
                *map(sum, zip(*shapes)),
            )
        )
    check(uploads.workbook_overview, expected)


def test_missing_value_report(check, files):
    expected = []
    for source, sheets in group_by_source(select_sheets(files, folder="train")).items():
        column_stats = []
        for name in {name for sheet in sheets for name in sheet.names}:
            values = [
                sheet.text(row_no, name)
                for sheet in sheets
                if name in sheet.names
                for row_no in sheet.rows
            ]
            column_stats.append(
                (
                    name,
                    len(values),
                    values.count(None),
                    100 * values.count(None) / max(len(values), 1),
                )
            )
        column_stats.sort(key=lambda stats: (-stats[3], stats[0]))
        expected += [
            (source, *stats, rank) for rank, stats in enumerate(column_stats, 1)
        ]
    check(uploads.missing_value_report, expected)


def test_workbook_field_profile(check, accepted):
    expected = []
    for source, sheets in group_by_source(accepted).items():
        for name in {name for sheet in sheets for name in sheet.names}:
            cells = [
                row.get(name)
                for sheet in sheets
                if name in sheet.names
                for row in sheet.rows.values()
            ]
            cell_types, values = (
                sorted({cell[i] for cell in cells if cell}) for i in (0, 1)
            )
            n_missing = cells.count(None)
            missing_pct = 100 * n_missing / max(len(cells), 1)
            expected.append(
                (
                    source,
                    name,
                    cell_types,
                    len(cells),
                    n_missing,
                    missing_pct,
                    len(values),
                    values[:10],
                )
            )
    check(uploads.workbook_field_profile, expected)


def test_field_catalog(check, accepted):
    expected = []
    for name in {name for sheet in accepted for name in sheet.names}:
        sheets = [sheet for sheet in accepted if name in sheet.names]
        cells = [
            (*row[name], sheet.roles[name])
            for sheet in sheets
            for row in sheet.rows.values()
            if name in row
        ]
        expected.append(
            (
                name,
                sorted(group_by_source(sheets)),
                len(sheets),
                sorted({cell_type for cell_type, _, _ in cells}),
                sorted({text for _, text, _ in cells})[:5],
                sorted({text for _, text, role in cells if role == "dimension"})[:100],
            )
        )
    check(uploads.field_catalog, expected)


def test_workbooks_to_wide_table(check, accepted):
    check(
        features.workbooks_to_wide_table,
        plain.build_wide_feature_rows(accepted, accepted),
    )


def test_workbooks_to_scoring_table(check, files, accepted):
    check(
        features.workbooks_to_scoring_table,
        plain.build_wide_feature_rows(
            accepted, select_sheets(files, folder="predict", status="accepted")
        ),
    )


def test_workbook_cross_tab_report(check, accepted):
    check(profiling.workbook_cross_tab_report, plain.build_cross_tab_rows(accepted))


def test_workbook_column_summary(check, accepted):
    check(profiling.workbook_column_summary, plain.build_column_summary_rows(accepted))


def test_workbooks_to_training_set(spark, dirty_dir, accepted):
    label_by_customer = {
        row.id: row.label
        for row in uploads.label_sheet_extract(spark, dirty_dir).collect()
    }
    rows = labelling.workbooks_to_training_set(spark, dirty_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (
                customer_id,
                label_by_customer.get(customer_id) or 0,
                customer_id in label_by_customer,
                value,
            )
            for customer_id, name, value in plain.build_wide_feature_rows(
                accepted, accepted
            )
            if name == "total_sum"
        ],
    )
    n_positives = sum(row.label == 1 for row in rows)
    assert Counter(row.label for row in rows if row.kept) == {
        0: n_positives,
        1: n_positives,
    }
    assert sorted(row.shuffle_no for row in rows if row.kept) == list(
        range(1, 2 * n_positives + 1)
    )


def test_attach_sensitive_attribute(check, files, dirty_dir):
    groups = {}
    for sheet in select_sheets(
        files, folder="train", file_name=uploads.CHANNEL_WORKBOOK
    ):
        for row_no in sorted(sheet.rows) if sheet.no == 1 else ():
            if sheet.id(row_no) is not None and sheet.text(row_no, "belong_brno"):
                groups.setdefault(sheet.id(row_no), sheet.text(row_no, "belong_brno"))
    rows = pq.read_table(
        f"{dirty_dir}/feature_rows.parquet", filters=[("folder", "=", "train")]
    ).to_pylist()
    expected = [
        (
            row["row_no"],
            row["id"],
            groups.get(row["id"], "Unknown"),
            row["id"] in groups,
        )
        for row in rows
    ]
    check(evaluation.attach_sensitive_attribute, expected)


def test_stream_workbook_intake(check, files):
    counts_by_source = defaultdict(list)
    for file in filter(lambda file: file["status"] != "ignored", files):
        rows = [
            cells for sheet in file["sheets"] or [] for cells in sheet.rows.values()
        ]
        file_counts = (
            1,
            int(file["sheets"] is None),
            len(file["sheets"] or []),
            len(rows),
            sum(map(len, rows)),
        )
        counts_by_source[file["folder"], file["file_name"]].append(file_counts)
    check(
        streams.stream_workbook_intake,
        [
            (*source, *map(sum, zip(*counts)))
            for source, counts in counts_by_source.items()
        ],
    )


def parse_csv_files(files):
    for file in filter(lambda file: file["folder"] == "handoff", files):
        for encoding in ("utf-8", "gbk"):
            try:
                text = file["file_bytes"].decode(encoding).removeprefix("\ufeff")
            except UnicodeDecodeError:
                continue
            header, *records = [
                record for record in csv.reader(io.StringIO(text, newline="")) if record
            ]
            valid_records = {
                record_no: dict(zip(header, record))
                for record_no, record in enumerate(records, 1)
                if len(record) <= len(header)
            }
            yield file["file_id"], encoding, header, valid_records
            break


def try_parse(parser, text):
    try:
        return parser(text)
    except (TypeError, ValueError):
        return None


def test_csv_handoff_read(check, files):
    check(
        uploads.csv_handoff_read,
        [
            (
                file_id,
                record_no,
                encoding,
                try_parse(int, r.get("Id")),
                try_parse(int, r.get("Label")),
                try_parse(float, r.get("总金额")),
            )
            + (r.get("segment") or None, r.get("memo") or None)
            for file_id, encoding, _, records in parse_csv_files(files)
            for record_no, r in records.items()
        ],
    )


def test_csv_schema_inference(check, files):
    def infer_type(values):
        parsers = {
            "bigint": int,
            "double": float,
            "boolean": lambda text: ["true", "false"].index(text.strip().lower()),
        }
        matching_types = (
            name
            for name, parser in parsers.items()
            if all(try_parse(parser, text) is not None for text in values)
        )
        return next(matching_types, "string") if values else "empty"

    columns, values_by_column = [], defaultdict(list)
    for file_id, _, header, records in parse_csv_files(files):
        for col_no, name in enumerate(header, 1):
            values = [record[name] for record in records.values() if record.get(name)]
            columns.append((file_id, col_no, name, len(values), infer_type(values)))
            values_by_column[name] += values
    check(
        uploads.csv_schema_inference,
        [(*column, infer_type(values_by_column[column[2]])) for column in columns],
    )
