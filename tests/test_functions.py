"""Tests for column expressions. The malformed numbers, dates and JSON are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df
from cohortkit.functions import dates, display, numeric, parsing
from cohortkit.functions.sql import double, quoted, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(func, cases: dict, dtype: str = "string") -> None:
        df = create_local_df(
            spark, [(value,) for value in cases], f"value {dtype}"
        ).repartition(1)
        assert dict(df.select("value", func(F.col("value"))).collect()) == cases

    return assert_cases


def test_whole_number_accepts_only_exact_integers_in_bigint_range(check):
    accepted = {
        "7": 7,
        " +007.00 ": 7,
        "4.5e+01": 45,
        "1200e-2": 12,
        "-3.": -3,
        "-0.0": 0,
        "0e999999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "7." + "0" * 60: 7,
    }
    rejected = [
        "45.5",
        "0.5",
        "1e-999999999",
        "1e999999999",
        "7.00000000000000000000001",
    ]
    rejected += [
        "9223372036854775808",
        "20d",
        "1,200",
        "NaN",
        "",
        " ",
        "7\n",
        "\t7",
        "٧",
        None,
    ]
    check(parsing.whole_number, accepted | dict.fromkeys(rejected))


def test_finite_number_accepts_only_finite_decimals(check):
    accepted = {"1.5": 1.5, " -.5e1 ": -5.0, "1e308": 1e308, "3": 3.0}
    rejected = [
        "1e309",
        "inf",
        "Infinity",
        "NaN",
        "30d",
        "1f",
        "0x1p3",
        "1_000",
        ".",
        "e5",
        None,
    ]
    check(parsing.finite_number, accepted | dict.fromkeys(rejected))


def test_narrowest_type(check):
    cases = {
        " +7 ": "bigint",
        "7.0": "double",
        "1e3": "double",
        "9" * 20: "double",
        None: None,
    }
    check(parsing.narrowest_type, cases | dict.fromkeys(["inf", "30d", " "], "string"))


def test_csv_fields(check):
    cases = {
        "a,,b ,": ["a", "", "b ", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"""",\\,"\\"': ['"', "\\", "\\"],
        'a 5" nail,b': ['a 5" nail', "b"],
        '"' + 'x"",' * 20_000 + '",1': ['x",' * 20_000, "1"],
        'a,"open': None,
        '"open"",b': None,
    }
    check(parsing.csv_fields, cases)


def test_json_object_requires_single_well_formed_object(check):
    accepted = {
        ' {"a": 1}\n': "1",
        '{"a": 1, "a": "2"}': "2",
        '{"a": 1, "a": null}': "absent",
        '{"A": 1, "b": {"a": 2}}': "absent",
        '{"\\u0061": 3, "_seal": 4}': "3",
    }
    rejected = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]',
        '{"a": 1,}',
    ]
    rejected += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1',
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]

    def extract_field_a(body):
        parsed = parsing.json_object(body, ["a"])
        return F.when(parsed.isNotNull(), F.coalesce(parsed["a"], F.lit("absent")))

    check(extract_field_a, accepted | dict.fromkeys(rejected))


def test_dates_are_parsed_day_first(check):
    date_strings = ["04/09/2024", " 4/9/2024 ", "4-09-2024", "2024-09-04"]
    accepted = dict.fromkeys(date_strings, date(2024, 9, 4))
    rejected = [
        "11/25/2018",
        "31/02/2019",
        "07/03/16",
        "4/9-2024",
        "2024-9-4",
        "2024/09/04",
    ]
    rejected += [
        "04/09/2024\n",
        "2024-09-04 10:00",
        "01/01/0000",
        "0/1/2020",
        "soon",
        "",
        None,
    ]
    check(dates.parse_day_first, accepted | dict.fromkeys(rejected))


def test_strict_parsing_raises_on_invalid_dates_but_allows_blanks_and_nulls(check):
    def parse_strict(value):
        return dates.parse_day_first(value, strict=True)

    check(parse_strict, {"29/02/2024": date(2024, 2, 29), " ": None, None: None})
    with pytest.raises(Exception, match="Unreadable date: '29/02/2023'"):
        check(parse_strict, {"29/02/2023": None})


def test_utc_date_ignores_session_time_zone(check):
    cases = {86_399: date(1970, 1, 1), 86_400: date(1970, 1, 2), -1: date(1969, 12, 31)}
    check(lambda seconds: dates.utc_date(F.timestamp_seconds(seconds)), cases, "bigint")


def test_rounding_is_half_even_on_scaled_double(check):
    cases = {0.125: "0.12", 1.015: "1.01", 0.375: "0.38", -0.001: "0.0", None: None}
    check(
        lambda value: numeric.round_half_even(value, 2).cast("string"), cases, "double"
    )


def test_percent_is_zero_for_zero_or_null_total(check):
    check(
        lambda total: numeric.percent(F.lit(1), total),
        {8: 12.5, 0: 0.0, None: 0.0},
        "bigint",
    )


def test_row_sum_skips_nulls_and_handles_overflow(spark):
    df = create_local_df(
        spark, [(1, 2), (None, 2), (None, None), (2**63 - 1, 1)], "a long, b long"
    )
    assert [row[0] for row in df.select(numeric.row_sum("ab")).collect()] == [
        3,
        2,
        0,
        None,
    ]
    intermediate_overflow_df = create_local_df(
        spark, [(2**63 - 1, 1, -5)], "a long, b long, c long"
    )
    assert (
        intermediate_overflow_df.select(numeric.row_sum("abc")).first()[0] == 2**63 - 5
    )


def test_display_label_formatting(check):
    check(display.count_label, {12_345: "12,345", 7: "7"}, "bigint")
    check(display.dollar_label, {1480.5: "$1,480", -11.5: "$-12", -0.4: "$0"}, "double")
    check(display.thousands_label, {82_500.0: "$82k", 1_234_600.0: "$1235k"}, "double")
    check(display.percent_label, {48.0: "48.0%", 0.25: "0.2%", -0.01: "0.0%"}, "double")


def test_sql_literals_round_trip(spark):
    numbers = [0.1 + 0.2, 5e-324, -math.inf, None]
    name = "it's a `b`.\\n"
    literals = [*map(double, numbers), f"{text(name)} AS {quoted(name)}"]
    row = spark.range(1).selectExpr(*literals).first()
    assert list(row) == [*numbers, name] and row[name] == name
