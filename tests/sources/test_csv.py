import csv
import io
import random
from datetime import date

import pytest

from scoreloom.operators.csv_types import infer_column_types
from scoreloom.sources import csv_uploads
from scoreloom.sources.csv_chunks import split_on_record_boundaries, parse_records
from scoreloom.sources.csv_scan import read_csv
from scoreloom.sources.csv_tables import export_csv, read_written_csv
from tests.support.compare import assert_same_rows
from tests.support.files import read_csv_folder, create_uploads_df


def test_round_trip_preserves_edge_case_strings(spark, table, folder):
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NULL",
        "NaN",
        "货",
        "🧾",
        "\ufeff",
        "'",
        "x",
    ]
    rng = random.Random(1)
    texts = [
        *tokens,
        "y" * 100_000,
        *("".join(rng.choices(tokens, k=4)) for _ in range(2000)),
    ]
    df = table(
        "first string, no int, last string",
        [(text, i, text) for i, text in enumerate(texts)],
    )
    export_csv(df, folder)
    assert_same_rows(read_written_csv(spark, folder, df.schema), df.collect())
    assert sorted(record["first"] for record in read_csv_folder(folder)) == sorted(
        texts
    )


def test_round_trip_preserves_precision_and_overwrites_existing_files(
    spark, table, folder
):
    schema = "id bigint, amount double, note string, day date"
    export_csv(table(schema, [(1, 1.0, "stale", None)]), folder)
    rows = [
        (2**63 - 1, 0.1 + 0.2, " a ", date(1500, 1, 1)),
        (-(2**63), 5e-324, None, date(2024, 2, 29)),
    ]
    export_csv(table(schema, [*rows, (None, float("nan"), "", None)]), folder)
    assert_same_rows(
        read_written_csv(spark, folder, schema), [*rows, (None,) * 4], tolerance=0
    )


def test_reads_utf8_and_gbk_files(spark, tmp_path):
    text = 'Id,渠道\n1,"网银\n柜台"\n'
    (tmp_path / "utf8.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "gbk.csv").write_bytes(text.encode("gbk"))
    expected = [{"Id": 1, "渠道": "网银\n柜台"}]
    assert read_csv(spark, str(tmp_path / "utf8.csv")).toArrow().to_pylist() == expected
    assert read_csv(spark, str(tmp_path / "gbk.csv")).toArrow().to_pylist() == expected


@pytest.fixture(scope="module")
def records(spark):
    # Synthetic data: the third file is neither valid UTF-8 nor GBK, and one record has too many fields.
    files = [
        "\ufeffId,金额,flag\r\n\r\n 007 ,1e2,TRUE\r\n1,2,false,extra\r\n99999999999999999999\r\n".encode(),
        '金额,Id,flag,spare\n"1,5",8,1,\n'.encode("gbk"),
        b"Id\n\xff\xff",
        b"",
    ]
    return csv_uploads.read_csv_uploads(
        create_uploads_df(spark, [("handoff", "rows.csv", data) for data in files])
    )


def test_casts_valid_records_and_rejects_malformed_records(records):
    columns = {
        "id": ("Id", "bigint"),
        "amount": ("金额", "double"),
        "flag": ("flag", "boolean"),
        "x": ("x", "string"),
    }
    assert_same_rows(
        csv_uploads.cast_records(records, columns),
        [
            (1, 1, "utf-8", 7, 100.0, True, None),
            (1, 3, "utf-8", None, None, None, None),
            (2, 1, "gbk", 8, None, None, None),
        ],
    )
    assert_same_rows(
        csv_uploads.get_rejected_records(records).select(
            "file_id", "record_no", "reason"
        ),
        [(1, 2, "4 fields under a header of 3"), (3, None, "neither UTF-8 nor GBK")],
    )


def test_infers_types_per_file_and_across_files(records):
    assert_same_rows(
        infer_column_types(records),
        [
            (1, 1, "Id", 2, "double", "double"),
            (1, 2, "金额", 1, "double", "string"),
            (1, 3, "flag", 1, "boolean", "string"),
            (2, 1, "金额", 1, "string", "string"),
            (2, 2, "Id", 1, "bigint", "double"),
            (2, 3, "flag", 1, "bigint", "string"),
            (2, 4, "spare", 0, "empty", "empty"),
        ],
    )


def test_long_upload_is_read_or_rejected_atomically(spark):
    body = "no\n" + "".join(f"{i}é\n" for i in range(25_000))
    uploads_df = create_uploads_df(
        spark,
        [
            ("handoff", "a.csv", body.encode()),
            ("handoff", "b.csv", body.encode() + b"\xff"),
        ],
    )
    assert dict(
        csv_uploads.read_csv_uploads(uploads_df).groupBy("file_id").count().collect()
    ) == {1: 25_001, 2: 1}


def generate_edge_case_csv(seed: int) -> str:
    # Synthetic data: stray, doubled and unclosed quotes, blank lines and mixed line endings.
    tokens = [",", '"', '""', "\n", "\r", "\r\n", "\n\n", " ", "货", "x", "\\"]
    return "".join(random.Random(seed).choices(tokens, k=3000))


def parse_with_stdlib(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def test_chunks_preserve_record_boundaries_and_numbering():
    for seed in range(300):
        text = generate_edge_case_csv(seed)
        chunks = list(split_on_record_boundaries(text.encode(), seed))
        numbered_records = [
            pair
            for offset, chunk in chunks
            for pair in enumerate(parse_records(chunk, "utf-8"), offset)
        ]
        assert len(chunks) > 1 and numbered_records == list(
            enumerate(parse_with_stdlib(text))
        )


def test_large_uploads_are_split_across_partitions_and_parsed_correctly(
    spark, monkeypatch
):
    monkeypatch.setattr(csv_uploads, "PART_BYTES", 100)
    valid_cases = [
        ('"I\nd",渠道\n' + "\ufeffkept,1\n" * 400, "utf-8-sig", "utf-8"),
        (generate_edge_case_csv(1), "gbk", "gbk"),
        (
            generate_edge_case_csv(2) + '\n"never closed\n' + "x\n" * 99,
            "utf-8",
            "utf-8",
        ),
        ("\n" * 500, "utf-8", "utf-8"),
        ("small\n1", "utf-8", "utf-8"),
    ]
    # Synthetic data: the last file ends with a byte that is invalid in both UTF-8 and GBK.
    files = [
        *(text.encode(codec) for text, codec, _ in valid_cases),
        b"no\n" * 500 + b"\xff",
    ]
    expected = [(len(files), "neither UTF-8 nor GBK", None, None, None, None)]
    for file_id, (text, _, encoding) in enumerate(valid_cases, 1):
        header, *data_rows = parse_with_stdlib(text) or [[]]
        expected += [
            (file_id, None, encoding, i, header, fields)
            for i, fields in enumerate([[], *data_rows])
        ]

    result_df = csv_uploads.read_csv_uploads(
        create_uploads_df(spark, [("handoff", "a.csv", data) for data in files])
    )
    assert_same_rows(result_df.drop("folder", "file_name"), expected)
    partitions = {
        partition
        for file_id, partition in result_df.selectExpr(
            "file_id", "spark_partition_id()"
        ).collect()
        if file_id == 1
    }
    assert len(partitions) >= 8
