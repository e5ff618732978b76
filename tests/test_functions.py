"""Tests for column expressions, validated against plain Python results."""

import math
from datetime import date, datetime
from fractions import Fraction
from urllib.parse import quote

from pyspark.sql import functions as F

from rollbook.functions.coordinates import floor_coordinate
from rollbook.functions.dates import age_on, truncate_to_interval, written_date
from rollbook.functions.json import read_json
from rollbook.functions.numbers import ceil_div, rounded_ratio
from rollbook.functions.text import folder_name, lower_case, path_segment


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def assert_maps(spark, expected, data_type, expression):
    assert (
        dict(zip(expected, evaluate(spark, expected, data_type, expression)))
        == expected
    )


def test_rounded_ratio_is_exact_near_rounding_ties(spark):
    def round_half_up(numerator, denominator):
        return math.copysign(
            math.floor(abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2))
            / 100,
            numerator,
        )

    pairs = [(n, 200) for n in range(-7000, 7000, 7)] + [
        (10**15 + offset, 2 * 10**17) for offset in (-1, 0, 1)
    ]
    expected = {pair: round_half_up(*pair) for pair in [*pairs, (2**63 - 1, 1)]} | {
        (5, 0): None
    }
    assert_maps(
        spark,
        expected,
        "struct<a: bigint, b: bigint>",
        lambda pair: rounded_ratio(pair.a, pair.b),
    )


def test_ceil_div_rounds_up(spark):
    expected = {0: 0, 1: 1, 100: 1, 101: 2, -101: -1, 10**18 + 1: 10**16 + 1}
    assert_maps(spark, expected, "bigint", lambda amount: ceil_div(amount, 100))


def test_dates_are_parsed_without_time_zone_conversion(spark, as_on_a_cluster):
    expected = {
        "1970-03-01T00:30:00.000Z": date(1970, 3, 1),
        "1980-02-29T23:59:00-11:00": date(1980, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["1981-02-29", "1990-1-1", "1990", "0000-01-01", " 1990-01-01", "", None]
        ),
    }
    assert_maps(spark, expected, "string", written_date)


def test_truncate_to_interval_ignores_daylight_saving(spark, as_on_a_cluster):
    expected = {datetime(2024, 3, 10, 2, 34, 59, 999): datetime(2024, 3, 10, 2, 30)}
    assert_maps(
        spark,
        expected,
        "timestamp_ntz",
        lambda timestamp: truncate_to_interval(timestamp, 5),
    )


def test_age_increments_on_birthday(spark):
    expected = {date(2023, 2, 28): 22, date(2023, 3, 1): 23, date(2024, 2, 29): 24}
    assert_maps(
        spark, expected, "date", lambda day: age_on(day, F.lit(date(2000, 2, 29)))
    )


def test_path_segments_escape_all_but_unreserved_characters(spark):
    texts = ["".join(map(chr, range(128))), "Zoë 😀", "%7E", ""]
    assert_maps(
        spark, {text: quote(text, safe="") for text in texts}, "string", path_segment
    )


def test_lower_case_follows_unicode_case_mapping(spark):
    assert_maps(
        spark,
        {text: text.lower() for text in ["MALE ", "ΆΝΔΡΑΣ", "İI", "ЖЕН", ""]},
        "string",
        lower_case,
    )


def test_folder_names_are_short_path_safe_and_unique(spark):
    values = [
        "A",
        "a",
        "A/",
        "A ",
        "..",
        "",
        "unknown",
        "Ω",
        "x" * 999,
        "x" * 998,
        None,
    ]
    names = evaluate(spark, values, "string", folder_name)
    assert len({name.lower() for name in names}) == len(values)
    assert all(
        name.isascii() and len(name) < 100 and not set(name) & set("/. ")
        for name in names
    )


def test_floor_coordinate_parses_without_precision_loss(spark):
    tiny_fraction = "0" * 400 + "1"
    expected = {
        "-0.5": -1,
        "-0.000": 0,
        f"-0.{tiny_fraction}": -1,
        "89." + "9" * 40: 89,
        "0" * 30 + "90.0": 90,
        "-90": -90,
        **dict.fromkeys(
            [
                f"90.{tiny_fraction}",
                "-2147483648",
                "9" * 30,
                "+1",
                "1.",
                ".5",
                "1e1",
                " 1",
                "1\n",
                "NaN",
                None,
            ]
        ),
    }
    assert_maps(spark, expected, "string", lambda text: floor_coordinate(text, 90))


def test_read_json_accepts_only_strict_json(spark):
    # Intentionally malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 1}',
        '{"a": 1},2',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 1',
        "",
    ]
    expected = {
        ' {"\\u0061": 1}\n': 1,
        '{"A": 1}': None,
        '{"a": 1, "b": NaN}': None,
        **dict.fromkeys(malformed),
    }
    assert_maps(spark, expected, "string", lambda text: read_json(text, "a int")["a"])
