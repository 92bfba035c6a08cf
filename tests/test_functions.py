"""Tests for column functions against known values and an independently computed calendar."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from hamgam.functions.jalali import (
    jalali_month,
    jalali_parts,
    jalali_stamp,
    jalali_to_iso,
    parse_jalali,
)
from hamgam.functions.json_values import (
    is_json_object,
    json_integer,
    json_string,
    parse_json_object,
    to_json_object,
)
from hamgam.functions.money import exact_sum, multiply_price, whole
from hamgam.functions.text import comparable_name, format_message, to_integer
from hamgam.functions.words import amount_words


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column function maps each key of `expected` to its value."""

    def assert_column_results(column_fn, value_type: str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {value_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect())
            == expected
        )

    return assert_column_results


def test_jalali_conversion_matches_reference_calendar_for_all_years(spark):
    """Check the first and last day of every month from year 1 on, and that the next day number is invalid."""
    cases, month_start = [], date(622, 3, 21)
    for year in range(1, 9378):
        for month, days_in_month in enumerate(
            [31] * 6 + [30] * 5 + [29 + (year % 33 in (1, 5, 9, 13, 17, 22, 26, 30))], 1
        ):
            cases += [
                (f"{year}/{month}/{day}", month_start + timedelta(day - 1))
                for day in (1, days_in_month)
            ]
            cases.append((f"{year}/{month}/{days_in_month + 1}", None))
            month_start += timedelta(days_in_month)
    assert ("1403/12/30", date(2025, 3, 20)) in cases

    calendar_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*cases, strict=True))), ["text", "day"])
    )
    assert calendar_df.filter(~parse_jalali("text").eqNullSafe(col("day"))).isEmpty()
    assert (
        calendar_df.dropna()
        .filter(concat_ws("/", *jalali_parts("day")) != col("text"))
        .isEmpty()
    )


def test_parses_user_entered_jalali_dates(check):
    valid = {
        "1402/05/10": "2023-08-01T00:00:00",
        "1375-3-15": "1996-06-04T00:00:00",
        " ۱۳۵۷ /١١/\t22\n": "1979-02-11T00:00:00",
        "0001/01/01": "0622-03-21T00:00:00",
        "2023/01/01": "2644-03-21T00:00:00",
    }
    invalid = [
        None,
        "",
        "____/__/__",
        "0000/00/00",
        "1402/05-10",
        "1402/5/10 08:00",
        "1402/13/1",
        "9378/1/1",
        "9" * 30 + "/1/1",
    ]
    check(jalali_to_iso, "string", valid | dict.fromkeys(invalid))


def test_jalali_formatting_ignores_time_zone_and_truncates_seconds(check):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 59)
    check(
        jalali_stamp,
        "timestamp_ntz",
        {dst_gap_timestamp: "12_19_1403 02:30", None: None},
    )
    check(
        jalali_stamp,
        "date",
        {date(2025, 3, 20): "12_30_1403 00:00", date(622, 3, 20): None},
    )
    check(
        jalali_stamp,
        "string",
        {"2023-08-01T09:05:00": "05_10_1402 09:05", "yesterday-ish": None},
    )
    check(jalali_month, "date", {date(2025, 3, 21): "1404/01", None: None})


def test_converts_amounts_to_words(check):
    expected = {
        0: "صفر",
        19: "نوزده",
        110: "صد و ده",
        12345: "دوازده هزار و سیصد و چهل و پنج",
        -1000: "منفی یک هزار",
        2 * 10**9 + 1: "دو میلیارد و یک",
        10**14 + 20 * 10**6: "صد تریلیون و بیست میلیون",
    }
    check(
        amount_words,
        "bigint",
        expected | dict.fromkeys([None, 10**15, -(10**15), -(2**63)]),
    )


def test_to_integer_accepts_only_ascii_integers_in_bigint_range(check):
    valid = {"7": 7, " +007\r\n": 7, "-9223372036854775808": -(2**63)}
    invalid = [
        None,
        "",
        "1.0",
        "1e3",
        "۳",
        "1 2",
        "- 1",
        "7L",
        "9223372036854775808",
        "\f7",
    ]
    check(to_integer, "string", valid | dict.fromkeys(invalid))


def test_parses_only_well_formed_json_objects(check):
    # Synthetic malformed response bodies.
    malformed = [
        '{"id": 7',
        '{"id": 7} x',
        '{"id": 7}}',
        '{"id": 7}{}',
        "{'id': 7}",
        '{"id": 7,}',
        '{"id": 07}',
        '{"a": NaN}',
        '{"id":7},"meta":{"a":1}',
        '{"id":7}] {"a":1}',
    ]
    non_objects = [
        None,
        "",
        "7",
        "[]",
        "null",
        '"{}"',
        '{"id": 7}, "x": 1',
        '{"id": 7}, {}',
        '{"a": {"id": 7}',
    ]
    expected = {" {}\n": True} | dict.fromkeys(malformed + non_objects, False)
    check(lambda text: is_json_object(parse_json_object(text)), "string", expected)


def test_json_extraction_does_not_coerce_types(check):
    valid = {'{"id": -7}': -7, '{"id": 1, "id": 2}': 2}
    invalid = [
        '{"id": 7.0}',
        '{"id": 7e0}',
        '{"id": "7"}',
        '{"id": true}',
        '{"id": 9223372036854775808}',
        '{"Id": 7}',
    ]
    check(
        lambda text: json_integer(parse_json_object(text), "$.id"),
        "string",
        valid | dict.fromkeys(invalid),
    )
    check(
        lambda text: json_string(parse_json_object(text), "$.a"),
        "string",
        {'{"a": ""}': "", '{"a": 5}': None},
    )


def test_json_serialization_preserves_nulls_and_empty_lists(check):
    check(
        lambda name: to_json_object({"name": name, "tags": [], "n": 1}),
        "string",
        {None: '{"name":null,"tags":[],"n":1}'},
    )


def test_money_truncates_toward_zero_and_overflows_to_null(spark, check):
    check(
        whole,
        "decimal(38,2)",
        {
            Decimal("9.99"): 9,
            Decimal("-9.99"): -9,
            None: 0,
            Decimal("9" * 36): 10**36 - 1,
        },
    )
    check(
        lambda price: multiply_price(price, lit(1000)),
        "decimal(38,2)",
        {Decimal("2.9"): 2000, Decimal("9" * 36): None},
    )

    max_decimal = Decimal("9" * 38)
    rows = [
        ("fits", max_decimal),
        ("too large", max_decimal),
        ("too large", Decimal(1)),
        ("lost", None),
        ("lost", Decimal(1)),
    ]
    sums_df = (
        spark.createDataFrame(rows, "name string, value decimal(38,0)")
        .groupBy("name")
        .agg(exact_sum("value"))
    )
    assert dict(sums_df.collect()) == {
        "fits": max_decimal,
        "too large": None,
        "lost": None,
    }


def test_format_message_handles_nulls_and_braces(check):
    check(
        lambda value: format_message("'{}' is 100%", value),
        "string",
        {None: "'None' is 100%", "{}": "'{}' is 100%"},
    )


def test_names_are_normalized_across_keyboard_layouts(check):
    check(
        comparable_name,
        "string",
        {"علي كريم\N{ZERO WIDTH NON-JOINER}پور": "علیکریمپور", "ÉLI Z": "Éliz"},
    )
