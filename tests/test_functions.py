import json
import math
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.functions.clock import floor_to, parse_instant, utc_text
from kerbflow.functions.geo import haversine_distance
from kerbflow.functions.numbers import finite, parse_number, two_decimals
from kerbflow.functions.parsing import parse_json_object
from kerbflow.sources.storage import create_dataframe
from tests.brute_force import great_circle_distance_m


def evaluate(spark, function, data_type, values):
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, data_type, cases: dict):
    assert dict(zip(cases, evaluate(spark, function, data_type, cases))) == cases


def compute_distances(spark, pairs):
    df = create_dataframe(spark, pairs, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    return [
        row[0] for row in df.select(haversine_distance(*map(F.col, "abcd"))).collect()
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1e308, -0.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite, "DOUBLE", values) == [1e308, -0.5] + [None] * 4


def test_parse_number_accepts_only_decimal_notation(spark):
    valid = {"3.000": 3.0, "-.5": -0.5, "+2.": 2.0, "1.5e+03": 1500.0, " 7 ": 7.0}
    invalid = [
        "",
        "12,5",
        "n/a",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "1F",
        "0x1p3",
        "1_000",
        None,
    ]
    assert_function_outputs(
        spark, parse_number, "STRING", valid | dict.fromkeys(invalid)
    )


def test_two_decimals_rounds_binary_value_half_to_even(spark):
    values = [n / 1000 for n in range(-2000, 5000, 5)] + [
        2.675,
        0.125,
        0.375,
        -0.001,
        1234567.891,
        1e15,
    ]
    assert evaluate(spark, two_decimals, "DOUBLE", values) == [
        f"{value:.2f}" for value in values
    ]


def test_floor_to_uses_half_open_intervals_and_handles_pre_epoch_times(spark):
    cases = {0.0: 0, 59.999: 0, 60.0: 60, -0.25: -60, -60.0: -60, 1e300: None}
    assert_function_outputs(
        spark, lambda seconds: floor_to(seconds, 60), "DOUBLE", cases
    )


def test_timestamps_are_formatted_and_parsed_in_utc(spark):
    # The last timestamp falls in a daylight saving gap in the test session's time zone.
    formatted = {
        -30: "1969-12-31 23:59:30",
        60: "1970-01-01 00:01:00",
        1772937000: "2026-03-08 02:30:00",
    }
    assert_function_outputs(spark, utc_text, "BIGINT", formatted)
    valid = {text: seconds * 1000 for seconds, text in formatted.items()} | {
        "-30000": -30000,
        "0": 0,
    }
    invalid = [
        "pending",
        "",
        "1970-02-30 00:00:00",
        "1970-01-01",
        "1970-01-01T00:01:00",
        "6e4",
        "60000\n",
        "9" * 30,
    ]
    assert_function_outputs(
        spark, parse_instant, "STRING", valid | dict.fromkeys(invalid)
    )


def test_parse_json_object_requires_exactly_one_valid_object(spark):
    valid = {'{"a": 1}': (1.0,), ' {"a": "1"}\n': (None,), "{}": (None,)}
    # Intentionally malformed inputs.
    invalid = ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{}', '{"a": 1}]']
    invalid += ['[{"a": 1}]', "{'a': 1}", '{"a": NaN}', "null", ""]
    parsed = evaluate(
        spark,
        lambda text: parse_json_object(text, "STRUCT<a DOUBLE>"),
        "STRING",
        [*valid, *invalid],
    )
    assert [row and (row.a,) for row in parsed] == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    "data_type", ["STRUCT<a DOUBLE>", "MAP<STRING, STRING>", "MAP<STRING, VARIANT>"]
)
def test_parse_json_object_matches_strict_parser_on_concatenated_fragments(
    spark, data_type
):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    fragments = ['{"a": 1}', '{"a": ', "{}", ",", "]", "[", "}", "null", '"', " "]
    texts = [
        "".join(combination)
        for count in range(5)
        for combination in product(fragments, repeat=count)
    ]
    parsed_flags = evaluate(
        spark,
        lambda text: parse_json_object(text, data_type).isNotNull(),
        "STRING",
        texts,
    )
    assert [text for text, is_parsed in zip(texts, parsed_flags) if is_parsed] == list(
        filter(is_json_object, texts)
    )


def test_parse_json_object_returns_null_for_truncated_input(spark):
    text = r'{"a": "x", "b": "货\"}", "c": {"d": [1.5e3, {"e": null}]}, "f": true}'
    prefixes = [text[:length] for length in range(len(text))]
    for data_type in ("STRUCT<a DOUBLE, b STRING, c STRING>", "MAP<STRING, STRING>"):
        assert evaluate(
            spark,
            lambda prefix: parse_json_object(prefix, data_type),
            "STRING",
            prefixes,
        ) == [None] * len(prefixes)


def test_haversine_matches_known_distances(spark):
    pairs = [
        (40.758, -73.9855, 40.75979, -73.9855),
        (5, 5, 5, 5),
        (0, 179.9995, 0, -179.9995),
        (0.08, 0, -0.08, 180),
    ]
    assert compute_distances(spark, pairs) == pytest.approx(
        [199.04, 0, 111.19, math.pi * 6_371_000], abs=0.2
    )
    assert (
        compute_distances(
            spark, [(None, 0, 0, 0), (0, math.nan, 0, 0), (0, 0, math.inf, 0)]
        )
        == [None] * 3
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.floats(-400, 400)] * 4), min_size=20, max_size=50))
def test_haversine_is_symmetric_and_matches_reference_formula(spark, pairs):
    distances = compute_distances(spark, pairs)
    assert distances == compute_distances(spark, [(c, d, a, b) for a, b, c, d in pairs])
    assert distances == pytest.approx(
        [great_circle_distance_m(*pair) for pair in pairs], abs=0.5
    )
