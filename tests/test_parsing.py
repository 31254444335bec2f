"""Test that the date, number and JSON row parsers accept only their documented formats."""

from __future__ import annotations

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from parcel_ledger.functions.cells import cells_from_json, is_json_row
from parcel_ledger.functions.files import billing_period
from parcel_ledger.functions.parsing import parse_date, parse_decimal, parse_integer
from tests.builders import make_df

DAY = date(2025, 8, 23)
DATES = {
    **dict.fromkeys(["2025-08-23", "2025-08-23 00:00:00", "2025-08-23T\nx"], DAY),
    **dict.fromkeys(["8/23/2025", "08/23/2025", "20250823"], DAY),
    "2/29/2024": date(2024, 2, 29),
    "0001-01-01": date.min,
    "99991231": date.max,
    "1582-10-10": date(1582, 10, 10),
    **dict.fromkeys(
        [None, "45892", "2025", "2025-02-30", "2/29/2025", "23/8/2025", "8/23/25"]
    ),
    **dict.fromkeys(
        ["2025-8-23", "2025-08-23\n", "2025-08-23x", "\t20250823", "8/23/2025 0:00"]
    ),
    **dict.fromkeys(["0000-01-01", "1/1/0000", "00000101", "２０２５0823"]),
}
INTEGERS = {
    "+7": 7,
    "0" * 30 + "7": 7,
    "-2147483648": -(2**31),
    **dict.fromkeys([None, "2147483648", "1.0", "1e1", "7\t", "7\n", "-", "٧"]),
}
DECIMALS = {
    ".75": Decimal("0.75"),
    "5.": 5,
    "+5.E2": 500,
    "1e-05": Decimal("0.00001"),
    "-0.0000005": Decimal("-0.000001"),
    "-0.0000004": 0,
    "999999999999.9999994": Decimal("999999999999.999999"),
    "0" * 100 + "1." + "1" * 3000: Decimal("1.111111"),
    **dict.fromkeys(["0e99", "1e-99999999", "1e-99999999999"], 0),
    **dict.fromkeys(["999999999999.9999995", "1e12", "1e2147483647", "9" * 100]),
    **dict.fromkeys(
        [None, "1,234.50", "(3.50)", "NaN", "Infinity", ".", "e5", "1e", "4\t", "1d"]
    ),
}
PERIODS = {
    "inv_082325.xlsx": "082325",
    "20250823.xlsx": "20250823",
    "a.b_999999.xlsx": "999999",
    **dict.fromkeys(
        ["a_1234567.xlsx", "a_082325_v2.xlsx", "a-082325.xlsx", "a_082325.v2.xlsx"]
    ),
}


def parse_all(spark, parse_fn, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parse_fn(col("text"))).collect())


@pytest.fixture(params=["true", "false"])
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (parse_date, DATES),
        (parse_integer, INTEGERS),
        (parse_decimal, DECIMALS),
        (billing_period, PERIODS),
    ],
)
def test_parsers_return_expected_values(spark, ansi_mode, function, cases):
    assert parse_all(spark, function, cases) == cases


def expected_decimal(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if abs(Decimal(text)) >= Decimal("999999999999.9999995"):
        return None
    return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)


NUMBER_LIKE = st.from_regex(
    r"[+-]?[0-9]{0,13}\.?[0-9]{0,9}([eE][+-]?[0-9]{0,2})?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(NUMBER_LIKE, min_size=30, max_size=60))
def test_parse_decimal_matches_python_decimal(spark, texts):
    assert parse_all(spark, parse_decimal, texts) == {
        text: expected_decimal(text) for text in texts
    }


def test_json_rows_must_be_strict_arrays_of_strings_and_nulls(spark):
    rows = [
        [],
        [None],
        ["", " a ", None, 'q"\\\n\U0001f4e6'],
        ['\n"' * 50_000] + [None] * 50_000,
    ]
    valid = [json.dumps(row) for row in rows] + [' [ "\\/" ,\nnull ] ']
    invalid = [
        "",
        "null",
        "{}",
        '"a"',
        "[",
        '["a",]',
        "[1]",
        "[true]",
        '[["a"]]',
        "['a']",
    ]
    invalid += [
        '["a"] x',
        '["a"]["b"]',
        '["line\nbreak"]',
        '["\\x"]',
        "[NULL]",
        "[null null]",
    ]
    is_valid = parse_all(spark, is_json_row, valid + invalid)
    assert [text for text in valid + invalid if is_valid[text]] == valid
    assert parse_all(spark, cells_from_json, valid) == {
        text: json.loads(text) for text in valid
    }
