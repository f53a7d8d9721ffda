from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcel_ledger.functions.parsing import (
    WHITESPACE_CHARS,
    enumerate_date_strings,
    is_date_between,
    glob_to_like_pattern,
    parse_date,
    parse_number,
    standardize_date,
)


def assert_maps(spark, expression, expected: dict, input_type: str = "string") -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {input_type}"
    )
    assert dict(input_df.select("value", expression).collect()) == expected


def test_parse_date_accepts_iso_and_month_first_formats(spark):
    date_strings = [
        "2024-01-05",
        "2024-1-5",
        " 2024-01-05 ",
        "01/05/2024",
        "1/5/2024",
        "1/05/2024 ",
    ]
    assert_maps(
        spark,
        parse_date("value"),
        dict.fromkeys(date_strings, date(2024, 1, 5))
        | {"2/29/2024": date(2024, 2, 29)},
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_dates = ["13/01/2024", "02/30/2024", "2023-02-29", "0000-01-01"]
    unsupported_formats = [
        None,
        "",
        "1/5/24",
        "20240115",
        "2024-01",
        "2024-01-15 10:00:00",
        "2024-01-15\n",
        "٢٠٢٤-01-15",
    ]
    assert_maps(
        spark, parse_date("value"), dict.fromkeys(invalid_dates + unsupported_formats)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dates(), min_size=30, max_size=60))
def test_enumerated_date_strings_round_trip(spark, days):
    assert_maps(
        spark,
        parse_date("value"),
        {text: day for day in days for text in enumerate_date_strings(day, day)},
    )


def test_standardize_date_preserves_unparseable_values_and_is_idempotent(spark):
    expected = {"8/5/2024": "2024-08-05", " N/A ": " N/A ", "": "", None: None}
    assert_maps(spark, standardize_date("value"), expected)
    assert_maps(
        spark, standardize_date("value"), {text: text for text in expected.values()}
    )


def test_standardize_date_accepts_date_type_column(spark):
    assert_maps(
        spark, standardize_date("value"), {date(2024, 8, 5): "2024-08-05"}, "date"
    )


def test_is_date_between_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="cannot start"):
        is_date_between("text", date(2025, 7, 9), date(2025, 7, 5))


@pytest.mark.parametrize("length", [1, 11, 31, 32, 100, 200, 401])
def test_is_date_between_fast_path_matches_parse_date_filter(spark, length):
    start_date = date(2025, 12, 28)
    end_date = date(2025, 12, 27) + timedelta(length)
    date_strings = enumerate_date_strings(date(2025, 11, 1), date(2026, 11, 30))
    rows = [
        (template.format(text),)
        for text in date_strings
        for template in ("{}", " {}  ", "{}x", "1{}", "\t{}")
    ]
    df = spark.createDataFrame(rows, "text string")
    expected = df.filter(parse_date("text").between(start_date, end_date)).collect()
    assert (
        expected
        and df.filter(is_date_between("text", start_date, end_date)).collect()
        == expected
    )


def test_parse_number_rounds_half_up(spark):
    expected = {
        "12.34": "12.34",
        " -3 ": "-3",
        "1.2345": "1.235",
        "-1.2345": "-1.235",
        "+.5": "0.5",
        "1E2": "100",
    }
    assert_maps(
        spark,
        parse_number("value"),
        {amount: Decimal(value) for amount, value in expected.items()},
    )


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid_amounts = [
        None,
        "",
        " ",
        ".",
        "N/A",
        "$5.00",
        "1,012.34",
        "(4.10)",
        "\t1",
        "NaN",
        "1e15",
        "1e99999999",
    ]
    assert_maps(spark, parse_number("value"), dict.fromkeys(invalid_amounts))


def test_parse_number_handles_extreme_exponents_without_hanging(spark):
    zeros = [
        "1e-999",
        "1e-1000",
        "0e1000",
        "0e50",
        "-0.0E+7",
        " 1e-99999999 ",
        "1e-" + "9" * 30,
    ]
    expected = dict.fromkeys(zeros, "0") | {"5e-4": "0.001"}
    expected |= {f"1{'0' * 2000}e-2000": "1", f"0.{'0' * 1999}25e2000": "2.5"}
    assert_maps(
        spark,
        parse_number("value"),
        {amount: Decimal(value) for amount, value in expected.items()},
    )


def test_only_ascii_whitespace_is_stripped(spark):
    assert_maps(
        spark,
        F.btrim("value", F.lit(WHITESPACE_CHARS)),
        {" \t\n\r\f\va b\v": "a b", "\xa0a": "\xa0a"},
    )


def test_glob_to_like_pattern_escapes_sql_wildcards(spark):
    expected = {
        "a_1%.csv": True,
        "a_%.csv": True,
        "aX1%.csv": False,
        "a_1X.csv": False,
        "A_1%.csv": False,
    }
    assert_maps(spark, F.col("value").like(glob_to_like_pattern("a_*%.cs?")), expected)
