import csv
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scoreloom.errors import InputError
from scoreloom.sources import csv_scan
from scoreloom.sources.csv_chunks import build_chunks
from scoreloom.sources.csv_scan import read_csv, scan_csv
from tests.support.compare import assert_same_rows


def parse_csv_records(text: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def ends_inside_quotes(text: str) -> bool:
    return parse_csv_records(f"{text}end")[-1] != ["end"]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('",\r\nx', max_size=14))
def test_chunk_tracks_quote_state(body):
    text = f"{body}\n"
    (chunk,) = next(
        build_chunks(
            [pa.record_batch([["f"], [0], [text.encode()]], ["a", "b", "c"])], 99
        )
    ).to_pylist()
    assert (chunk["opens"], chunk["stays_open"]) == (
        ends_inside_quotes(text),
        ends_inside_quotes(f'"\n{text}'),
    )
    assert parse_csv_records(chunk["opening"].decode()) == parse_csv_records(text)[:1]
    continuation = text[: chunk["n_owed"]]
    remainder = text[chunk["n_owed"] :]
    assert [
        parse_csv_records(f'"\n{continuation}')[0],
        *parse_csv_records(remainder),
    ] == parse_csv_records(f'"\n{text}')


def test_detects_encoding_columns_and_line_endings_per_file(spark, tmp_path):
    files = {
        "a.csv": 'Id,档次,amount\n1,高端,2\n\n2,"two\r\nlines"\n'.encode("utf-8-sig"),
        "b 高.csv": '\r\n档次,Id,"odd\nname",Id\r\n高端,3,5" disk,x,,\r\n癨,4, ,'.encode(
            "gbk"
        ),
        "c.csv": b"amount,Id\r1.5,5\rNaN,6\r",
        "header only.csv": b"Id,unused",
        "empty.csv": b"",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    scan = scan_csv(spark, str(tmp_path), {"Id": "id"})
    assert scan.inferred_types() == {
        "id": "bigint",
        "档次": "string",
        "amount": "double",
        "odd\nname": "string",
        "id__2": "string",
        "unused": "string",
    }
    assert_same_rows(
        scan.table(scan.inferred_types(), with_origin=True).drop("_file", "unused"),
        [
            ("utf-8", 1, "高端", 2.0, None, None),
            ("utf-8", 2, "two\r\nlines", None, None, None),
            ("gbk", 3, "高端", None, '5" disk', "x"),
            ("gbk", 4, "癨", None, " ", None),
            ("utf-8", 5, None, 1.5, None, None),
            ("utf-8", 6, None, None, None, None),
        ],
    )


def test_parses_records_spanning_split_and_chunk_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_scan, "CHUNK_BYTES", 23)
    monkeypatch.setattr("scoreloom.operators.joins.BROADCAST_BYTES", 0)
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.files.maxPartitionBytes", "6000")
    fields = [
        "",
        "plain",
        'in"side',
        '"a,b"',
        '"\n"',
        '""""',
        '"x\r\n""\n,y"',
        '"closed"late"',
    ]
    fields.append('"' + "line\n" * 20 + '"')
    header = '"a header of\n' + "many\n" * 12 + 'lines",b,c\n'
    body = "".join(
        ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(400)
    )
    # The first record's GBK bytes are also valid UTF-8, so the encoding can only be detected from the last line.
    texts = {
        "utf-8": f"{header}茅,1,2\n{body}",
        "gbk": f"{header}茅,1,2\n{body}高端,3,4",
    }
    for encoding, text in texts.items():
        (tmp_path / f"{encoding}.csv").write_bytes(text.encode(encoding))

    expected = [
        (codec, [field or None for field in record])
        for codec in texts
        for record in parse_csv_records(texts[codec])[1:]
    ]
    assert_same_rows(
        scan_csv(session, str(tmp_path)).records.select("encoding", "fields"), expected
    )


def test_large_multiline_csv_is_parsed_in_parallel(spark, tmp_path):
    lines = (f'{i},"some, ""quoted""\ntext {i}"' for i in range(300_000))
    (tmp_path / "large.csv").write_text("\n".join(["no,memo", *lines]))
    df = read_csv(spark, str(tmp_path), "no int, memo string")
    valid_df = df.where("memo = concat('some, \"quoted\"\\ntext ', no)").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [n for _, n in valid_df.groupBy("task").count().collect()]
    assert (
        sum(partition_sizes) == df.count() == 300_000 and max(partition_sizes) < 150_000
    )
    assert "- Exchange" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("data", "error", "reason"),
    [
        (b"a\n\xff\xff", InputError, "is neither UTF-8 nor GBK"),
        (b'a\n"open\nfor ever', InputError, "has a quote that is never closed"),
        (b"a\n1,2", PythonException, "has a record with more values"),
    ],
)
def test_error_includes_malformed_file_name(spark, tmp_path, data, error, reason):
    # Synthetic data: a malformed file alongside a valid one.
    (tmp_path / "faulty.csv").write_bytes(data)
    (tmp_path / "sound.csv").write_bytes(b"a\n1")
    with pytest.raises(error, match=f"faulty.csv {reason}"):
        read_csv(spark, str(tmp_path))
