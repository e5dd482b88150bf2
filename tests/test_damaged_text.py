"""Fuzz tests comparing the parsers with Python's standard library on corrupted synthetic text."""

import csv
import json
import math
import random
import re
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df
from cohortkit.functions.dates import parse_day_first
from cohortkit.functions.parsing import csv_fields
from cohortkit.operators.requests import validate
from cohortkit.schema import FEATURES, MONEY_FEATURES
from tests.compare import assert_same_rows, collect_sorted_rows


def generate_corrupted_variants(
    text: str, alphabet: str, count: int = 20_000
) -> list[str]:
    """Return variants of `text` with up to three characters inserted, replaced or removed."""
    rng, variants = random.Random(1), []
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(["", *alphabet])
        variants.append("".join(characters))
    return variants


def expected_feature(name: str, value: object) -> float | int | None:
    if isinstance(value, str):
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
        ):
            return None
    elif type(value) not in (int, Decimal):
        return None
    number = Decimal(value)
    if name in MONEY_FEATURES:
        return float(number) if math.isfinite(number) else None
    return int(number) if -(2**63) <= number < 2**63 and number == int(number) else None


def expected_request(body: str) -> tuple:
    try:
        payload = json.loads(body, parse_float=Decimal)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return (*[None] * len(FEATURES), "body")
    values = {name: expected_feature(name, payload.get(name)) for name in FEATURES}
    invalid_fields = sorted(name for name in FEATURES if values[name] is None)
    return (*values.values(), ",".join(invalid_fields) or None)


def test_request_validation_matches_strict_json_parser(spark):
    profile = dict(
        zip(FEATURES, [1, "3", 20.0, " 45 ", -10, "1.2e3", 1200.5, "75000.25"])
    )
    body = json.dumps({**profile, "extra": {"age": [1, None, "x"]}})
    bodies = generate_corrupted_variants(body, "{}[]\",:\\'.-+eE019 \t\nd/")
    requests_df = create_local_df(
        spark, enumerate(bodies), "request_id long, body string"
    )
    expected = [
        (request_id, *expected_request(body)) for request_id, body in enumerate(bodies)
    ]
    assert_same_rows(
        collect_sorted_rows(validate(requests_df, ["request_id"])), expected
    )


FLAT_PROFILE = dict(zip(FEATURES, [0, "3", 20.0, 45, -10, 1200, 1200.5, "75000.25"]))
FLAT_BODY = json.dumps({"note": "a, b: }", **FLAT_PROFILE, "vip": True, "id": None})


def test_flat_bodies_with_plain_numbers_bypass_json_parser(spark, monkeypatch):
    def raise_on_parse(_, keys):
        fields = ", ".join(f"{key} string" for key in keys)
        return F.raise_error("The parser was used").cast(f"struct<{fields}>")

    monkeypatch.setattr("cohortkit.operators.requests.json_object", raise_on_parse)
    bodies = [FLAT_BODY, json.dumps(FLAT_PROFILE, indent=2, sort_keys=True)]
    bodies.append(
        json.dumps({name: str(value) for name, value in FLAT_PROFILE.items()})
    )
    result_df = validate(create_local_df(spark, zip(bodies), "body string"), [])
    assert collect_sorted_rows(result_df) == [expected_request(FLAT_BODY)] * 3
    with pytest.raises(Exception, match="The parser was used"):
        validate(create_local_df(spark, [("{}",)], "body string"), []).collect()


def test_flat_body_validation_matches_strict_json_parser(spark):
    bodies = generate_corrupted_variants(FLAT_BODY, "{}[]\",:\\'.-+eE019 \t\n\fd/٧")
    values = [
        "7",
        '"7"',
        "7.5",
        "7e1",
        "null",
        "true",
        '""',
        "[7]",
        "9" * 18,
        "9" * 19,
        "9" * 400,
    ]
    keys = ["age", "income", "\\u0061ge", "Age", "ages"]
    bodies += [
        f'{FLAT_BODY[:-1]}, "{key}": {value}}}' for key in keys for value in values
    ]
    bodies += [
        "",
        "{}",
        "1,2,3,4,5,6,7,8,}",
        FLAT_BODY * 2,
        FLAT_BODY[:-1] + ",",
        f"[{FLAT_BODY}]",
    ]
    bodies.append(json.dumps({f"key_{i}": i for i in range(20_000)} | FLAT_PROFILE))
    rows = [*enumerate(bodies), (-1, None), (None, FLAT_BODY), (None, FLAT_BODY)]
    requests_df = create_local_df(
        spark, rows, "request_id long, body string"
    ).repartition(4)
    expected = [
        (request_id, *expected_request(body or "")) for request_id, body in rows
    ]
    assert_same_rows(
        collect_sorted_rows(validate(requests_df, ["request_id"])), expected
    )


def test_quoted_and_unquoted_numbers_are_validated_without_precision_loss(spark):
    expected_ages = {
        "45.00000000000000001": None,
        "1e-400": None,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808.0": None,
        "-4.5E+1": -45,
    }
    note = json.dumps('a \\": 1.5, ' * 20_000)
    cases = [
        (quote + text + quote, age)
        for text, age in expected_ages.items()
        for quote in ("", '"')
    ]
    bodies = [
        f'{{"note": {note}, "x": [0.5, {{"y": 1e2}}], "age" :\n{text}}}'
        for text, _ in cases
    ]
    requests_df = create_local_df(
        spark, enumerate(bodies), "request_id long, body string"
    )
    actual = dict(
        validate(requests_df, ["request_id"]).select("request_id", "age").collect()
    )
    assert actual == {request_id: age for request_id, (_, age) in enumerate(cases)}


def test_csv_parsing_matches_stdlib_reader(spark):
    lines = generate_corrupted_variants('1,"a, b",,"say ""hi""", c ,""', '",\\ x')
    # An unclosed quote makes csv.reader consume the next line as part of the same record.
    records = [list(csv.reader([line, "next"])) for line in lines]
    expected = [
        (line_number, rows[0] if rows[1:] else None)
        for line_number, rows in enumerate(records)
    ]
    df = create_local_df(spark, enumerate(lines), "number long, line string")
    assert_same_rows(
        collect_sorted_rows(df.select("number", csv_fields(F.col("line")))), expected
    )


def expected_date(text: str) -> date | None:
    for pattern in (
        r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})",
        r"(?P<day>\d\d?)-(?P<month>\d\d?)-(?P<year>\d{4})",
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    ):
        if match := re.fullmatch(pattern, text.strip(" ")):
            with suppress(ValueError):
                return date(
                    **{part: int(digits) for part, digits in match.groupdict().items()}
                )
    return None


def test_parses_only_valid_dates_in_supported_formats(spark):
    originals = ("29/02/2024", "31-1-1900", "2019-12-31")
    texts = {
        text
        for original in originals
        for text in generate_corrupted_variants(original, "0123/- \t", 5000)
    }
    df = create_local_df(spark, zip(texts), "text string")
    actual = dict(df.select("text", parse_day_first(F.col("text"))).collect())
    assert actual == {text: expected_date(text) for text in texts}
