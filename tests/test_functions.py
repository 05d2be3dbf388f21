from datetime import UTC, date, datetime

from scoreloom.functions import names
from scoreloom.functions.dates import utc_date
from scoreloom.functions.numbers import customer_number, parse_decimal
from scoreloom.functions.sql import literal, quoted


def evaluate_expression(table, sql_type, build_expr, values):
    rows = (
        table(f"x {sql_type}", [(value,) for value in values])
        .selectExpr(build_expr("x"))
        .collect()
    )
    return [row[0] for row in rows]


def test_parses_customer_numbers(table):
    cases = {
        "007": 7,
        "12.0": 12,
        "000": 0,
        " +5 ": 5,
        "-3.0": -3,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
        "9223372036854775808": None,
        "A12": None,
        "12.5": None,
        "12.00": None,
        "12.0.0": None,
        "１２": None,
        "1e3": None,
        "7\n": None,
        "\t7": None,
        "": None,
        ".0": None,
        None: None,
    }
    assert evaluate_expression(table, "string", customer_number, cases) == list(
        cases.values()
    )


def test_parses_decimal_numbers(table):
    cases = {
        " 5 ": 5.0,
        "-.5": -0.5,
        "2.": 2.0,
        "1E+2": 100.0,
        "1,200": None,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "0x10": None,
        ".": None,
        "": None,
    }
    assert evaluate_expression(table, "string", parse_decimal, cases) == list(
        cases.values()
    )


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    strings = [
        "it's",
        "a\\b",
        "\\u0041",
        "${java.home}",
        "two\nlines\x00",
        "`",
        "100%_",
        "🧾公营",
        "",
    ]
    numbers = [0.1, -1e-300, 1e22, float("inf")]
    row = (
        spark.range(1)
        .selectExpr(
            f"{literal(strings)} AS {quoted('a.`b`')}",
            literal(numbers),
            literal(-(2**63)),
        )
        .first()
    )
    assert (row["a.`b`"], row[1], row[2]) == (strings, numbers, -(2**63))


def test_utc_date_ignores_session_time_zone(table):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        None,
    ]
    assert evaluate_expression(table, "timestamp", utc_date, timestamps) == [
        date(2024, 3, 31),
        date(1969, 12, 31),
        None,
    ]


def test_source_prefix_preserves_case_and_chinese_characters(table):
    assert evaluate_expression(
        table, "string", names.source_prefix, ["年报-A.xlsx (3).xlsx"]
    ) == ["年报_A__3_"]


def test_classifies_sensitive_headers():
    cases = {
        "Phone Number": "phone",
        "客戶姓名": "name",
        "customer_name": "name",
        "city address": "address",
    }
    assert {header: names.sensitive_classes(header) for header in cases} == {
        h: [c] for h, c in cases.items()
    }
    assert names.sensitive_classes("account address") == ["address", "account"]
    assert not any(
        map(names.sensitive_classes, ["cusno", "账户客户编号", "Account_CI", "amount"])
    )


def test_key_detection_matches_whole_words():
    assert names.detect_key(["City", "Special", "Payer_CusNo", "ci"]) == "Payer_CusNo"
    assert names.detect_key(["city", "ci2"]) is None


def test_sanitized_column_names_are_unique_ignoring_case():
    assert names.sanitize_column_names(["a.b", "A b", "a_b__2", "网银\n"]) == [
        "a_b__1",
        "A_b__2__1",
        "a_b__2__2",
        "网银_",
    ]
