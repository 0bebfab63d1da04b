"""Tests for decoding page bodies. The malformed JSON and edge-case values are synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paceline.audits.payloads import key_profile
from paceline.functions.payload import record_shapes
from paceline.ingest.pages import decode, read_records, rejected_values
from paceline.schemas import RAW_PAGES_SCHEMA
from paceline.sources.paging import Response, count_records
from tests.builders import parse_utc, make_df, page
from tests.compare import assert_rows, collect_rows

MISTYPED = object()

# Maps each body to its expected record count, or None if it is not a JSON array of objects.
BODIES = {
    "[]": 0,
    " [\t\r\n] \n": 0,
    "[{}, {}]": 2,
    '[{"id": 1, "id": 2, "x": {"a": 1, "a": 2}}]': 1,
    '[{"name": "a\\"b\\": 1},{", "b": ": 2"}]': 1,
    None: None,
    "": None,
    "null": None,
    "{}": None,
    '{"id": 1}': None,
    "[1]": None,
    '[""]': None,
    "[{}, null]": None,
    "[[]]": None,
    "[[{}]]": None,
    "[{}": None,
    "[{},]": None,
    "[]]": None,
    "[] x": None,
    "[],[]": None,
    "[]\f": None,
    "[{'id': 1}]": None,
    '[{"id": 01}]': None,
    '[{"distance": 1.}]': None,
    '[{"distance": +1}]': None,
    '[{"distance": NaN}]': None,
    '[{"other": Infinity}]': None,
    '[{"type": "a\\qb"}]': None,
    '[{"other": "a\nb"}]': None,
    "<html></html>": None,
    '[{"id":1}]],"x":[1': None,
    '[]],"sealed":true} <html>': None,
    "[{}],[{}]]}": None,
    "[{1.5: 2}]": None,
    f'[{{"other": {"9" * 5000}, "more": [0.{"1" * 2000}]}}]': 1,
}

# Raw JSON values and their expected parsed values, grouped by key.
VALUES = {
    "id": {
        "9223372036854775807": 2**63 - 1,
        '"-9223372036854775808"': -(2**63),
        "null": None,
        "9223372036854775808": MISTYPED,
        "12.0": MISTYPED,
        "1e3": MISTYPED,
        '" 12"': MISTYPED,
        '"12\\n"': MISTYPED,
        '"+12"': MISTYPED,
        '"١٢"': MISTYPED,
        '""': MISTYPED,
        '"null"': MISTYPED,
        "true": MISTYPED,
    },
    "distance": {
        "1234567890.1234567895": Decimal("1234567890.123456790"),
        "-0.0000000005": Decimal("-0.000000001"),
        "0.10000000049999999999999": Decimal("0.1"),
        "2e23": Decimal("2e23"),
        '"1.5E+3"': 1500,
        "0e50": 0,
        "1e-999999999": 0,
        "9" * 29 + ".9999999994": Decimal("9" * 29 + ".999999999"),
        "9" * 29 + ".9999999995": MISTYPED,
        "1e999999999": MISTYPED,
        '"1,5"': MISTYPED,
        '".5"': MISTYPED,
        '"5d"': MISTYPED,
        '"NaN"': MISTYPED,
        "[5]": MISTYPED,
        '{"km": 5, "km": 6}': MISTYPED,
    },
    "start_date": {
        '"2025-06-01T12:00:00Z"': parse_utc("2025-06-01 12:00"),
        '"2025-06-01T12:00:00.000001+05:30"': parse_utc("2025-06-01 06:30:00.000001"),
        '"2024-02-29T23:59:59.5-01:00"': parse_utc("2024-03-01 00:59:59.5"),
        '"2025-06-01T12:00:00.1234567Z"': MISTYPED,
        '"2025-02-29T12:00:00Z"': MISTYPED,
        '"2025-06-01T24:00:00Z"': MISTYPED,
        '"2025-06-01T12:00:60Z"': MISTYPED,
        '"2025-06-01T12:00:00"': MISTYPED,
        '"2025-06-01 12:00:00Z"': MISTYPED,
        "1748779200": MISTYPED,
    },
    "type": {
        '" Run\\u00e9\\n"': " Runé\n",
        '""': "",
        "1.50": "1.50",
        "true": "true",
        "null": None,
    },
}


def make_pages_df(spark, bodies):
    return make_df(
        spark, RAW_PAGES_SCHEMA, [page(1, n, body) for n, body in enumerate(bodies)]
    )


@pytest.mark.parametrize("keys", [["id", "distance", "type"], ["type"]])
def test_decode_accepts_only_well_formed_json_arrays_of_objects(spark, keys):
    assert (
        dict(
            collect_rows(
                decode(make_pages_df(spark, BODIES), keys), "body", "record_count"
            )
        )
        == BODIES
    )


def test_paged_source_validation_matches_decoder():
    assert {body: count_records(Response(200, body)) for body in BODIES} == BODIES


def test_decoder_matches_python_parser_on_fuzzed_bodies(spark):
    rng, bodies = random.Random(1), set()
    valid_body = (
        r'[{"id": 12, "type": "a\"b", "distance": -1.5e3, "x": [{"id": null}]}, {}]'
    )
    while len(bodies) < 8000:
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", *'[]{}",:\\ \n\x0b0.e-/'])
            body = (
                body[:position]
                + replacement
                + body[position + rng.choice([0, 1, 1, 4, 99]) :]
            )
        bodies.add(body)
    shape_count = F.array_size(record_shapes(F.col("body")))
    counts = decode(make_pages_df(spark, bodies)).select(
        "body", "record_count", shape_count
    )
    for body, decoded_count, profiled_count in collect_rows(counts):
        assert (
            decoded_count == profiled_count == count_records(Response(200, body))
        ), body


@pytest.mark.parametrize("key", VALUES)
def test_values_are_parsed_exactly_or_flagged_as_mistyped(spark, key):
    records = read_records(
        make_pages_df(spark, [f'[{{"{key}" :\n{text}}}]' for text in VALUES[key]])
    )
    column = "activity_type" if key == "type" else key
    parsed = collect_rows(records.orderBy("page"), column, "has_mistyped")
    assert dict(zip(VALUES[key], parsed, strict=True)) == {
        text: (None, True) if value is MISTYPED else (value, False)
        for text, value in VALUES[key].items()
    }


def test_key_lookup_is_top_level_case_sensitive_and_uses_last_duplicate(spark):
    body = """[{"ID": 1, "route": {"id": 2, "type": "loop"}, "Type": "x"},
        {"id": "far", "id": 3, "type": "Run", "type": null}, {"\\u0069d": 4, "type": "id\\": 5"}]"""
    records = read_records(make_pages_df(spark, [body]))
    assert_rows(
        records.select("position", "id", "activity_type", "has_mistyped"),
        [(1, None, None, False), (2, 3, None, False), (3, 4, 'id": 5', False)],
    )


def test_each_invalid_value_produces_one_reject(spark):
    body = [{"id": 1}, {"id": "a7", "distance": "", "moving_time": 60}]
    rejects = rejected_values(read_records(make_pages_df(spark, [body])))
    assert_rows(rejects, [(1, 0, 2, "id", 1, "a7"), (1, 0, 2, "distance", 1, "")])


def test_long_strings_are_not_truncated(spark):
    text = 'a\\"' * 40_000
    pages = make_pages_df(spark, [f'[{{"type": "{text}", "id": 5}}]'])
    assert_rows(read_records(pages).select("id", "activity_type"), [(5, 'a"' * 40_000)])
    assert key_profile(pages).count() == 2


def test_key_profile_distinguishes_json_types_from_their_string_forms(spark):
    body = """[{"a": 1, "b": "true", "c": "[1]", "": 1e400, "a": "1", "\\u00e9": {"a": null}},
        {"a": null, "b": true, "c": ["x"]}, {}, {"a": ""}]"""
    profile = key_profile(make_pages_df(spark, [body, "[1]"]))
    single_occurrences = [
        ("", "number"),
        ("a", "null"),
        ("b", "string"),
        ("b", "boolean"),
        ("c", "string"),
        ("c", "array"),
        ("é", "object"),
    ]
    expected = [
        ("a", "string", 0.5),
        *((key, kind, 0.25) for key, kind in single_occurrences),
    ]
    assert_rows(profile.select("key_name", "value_kind", "record_share"), expected)


def test_numeric_precision_is_preserved_for_escaped_keys_and_nested_type_values(spark):
    body = r'[{"d\u0069stance": 12345678901.123456789, "type": {"id":1.50,"a":["2.0",-0,1E2]}}]'
    records = read_records(make_df(spark, RAW_PAGES_SCHEMA, [page(1, 1, body)]))
    expected = (Decimal("12345678901.123456789"), '{"id":1.50,"a":["2.0",-0,1E2]}')
    assert_rows(records.select("distance", "activity_type"), [expected])
