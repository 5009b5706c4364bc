"""Edge-case tests for column expressions."""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, struct, unix_millis

from seismolake.functions import geo, json_text, numbers, significance, times
from seismolake.session import overriding
from tests.builders import make_df


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"n int, value {data_type}")
    return [
        result for _, result in sorted(df.select("n", function(col("value"))).collect())
    ]


def assert_function_results(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(spark, request):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_to_number_parses_padded_text_and_returns_null_for_invalid_input(spark):
    valid = {"4.2": 4.2, " -4.2 ": -4.2, "1e3": 1000.0, ".5": 0.5, "+5.": 5.0}
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "4.2d",
        "0x1p3",
        "true",
        "[1]",
    ]
    assert_function_results(spark, numbers.to_number, valid | dict.fromkeys(invalid))


def test_bigint_cast_truncates_fractions_and_preserves_integer_precision(spark):
    expected = {
        "12.7": 12,
        " -12.7": -12,
        "1.7E12": 17 * 10**11,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys([str(2**63), "1e30", "x", None])
    assert_function_results(
        spark, lambda value: numbers.typed_cast(value, "bigint"), expected
    )


def test_iso_strings_and_dates_match_python_datetime(spark):
    millis = [
        1730000000000,
        1730000000123,
        1710037800120,
        0,
        -1,
        -1500,
        times.MIN_MS,
        times.MAX_MS,
    ]
    instants = {
        ms: datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)
        for ms in millis
    }
    out_of_range = dict.fromkeys(
        [None, times.MIN_MS - 1, times.MAX_MS + 1, 2**63 - 1, -(2**63)]
    )
    iso_strings = {ms: instant.isoformat() for ms, instant in instants.items()}
    dates = {ms: instant.date() for ms, instant in instants.items()}
    assert_function_results(
        spark, times.millis_to_iso, iso_strings | out_of_range, "bigint"
    )
    assert_function_results(spark, times.event_date, dates | out_of_range, "bigint")


def test_timestamps_preserve_milliseconds_or_truncate_toward_zero(spark):
    exact = {1999: 1999, -1500: -1500, 2**63 - 1: None}
    truncated = {1999: 1000, -1500: -1000, -1: 0, times.MAX_MS + 1: None}
    assert_function_results(
        spark, lambda ms: unix_millis(times.millis_to_ts(ms)), exact, "bigint"
    )
    assert_function_results(
        spark,
        lambda ms: unix_millis(times.millis_to_second_ts(ms)),
        truncated,
        "bigint",
    )


def test_sig_class_rules_differ_on_thresholds_and_null_scores(spark):
    scores = [0, 100, 101, 500, 501, None]
    right = apply_column_function(spark, significance.sig_class_right, scores, "int")
    left = apply_column_function(spark, significance.sig_class_left, scores, "int")
    assert right == ["Low", "Low", "Moderate", "Moderate", "High", None]
    assert left == ["Low", "Moderate", "Moderate", "High", "High", "High"]


def test_sig_class_thresholds_and_null_label_are_configurable(spark):
    left = {1: "Moderate", 2: "High", None: None}
    right = {"1": "Low", " 3": "High", "NaN": None}
    assert_function_results(
        spark, lambda sig: significance.sig_class_left(sig, 1, 2, None), left, "int"
    )
    assert_function_results(
        spark, lambda sig: significance.sig_class_right(sig, 1, 2), right
    )


def test_normalize_class_is_case_insensitive_but_does_not_trim(spark):
    expected = {
        "LOW": "Low",
        "medium": "Moderate",
        "MODERATE": "Moderate",
        "hIgh": "High",
    }
    assert_function_results(
        spark,
        significance.normalize_class,
        expected | dict.fromkeys([" low", "", "x", None]),
    )


def test_json_shape_requires_a_single_complete_value(spark):
    trailing_content = ["{} x", "{}{}", "{},{}", "{}]", '{},"x"]', "1 2"]
    shapes = {
        "empty": [None, "", " \t\r\n"],
        "object": ["{}", ' \n{"a": [1]} ', '{"a": 1e999, "a": "\\ud800"}'],
        "array": ["[]", " [{}]"],
        "scalar": ["null", "42", '"{"', "true"],
        "invalid": [
            "{",
            "{'a': 1}",
            '{"a": NaN}',
            "[1,]",
            "[01]",
            '"\n"',
            *trailing_content,
        ],
    }
    assert_function_results(
        spark,
        json_text.json_shape,
        {t: shape for shape, texts in shapes.items() for t in texts},
    )


def test_features_are_serialized_with_explicit_nulls(spark):
    (line,) = apply_column_function(
        spark, lambda v: json_text.feature_to_json(struct(v)), [None]
    )
    assert json.loads(line) == {"value": None}


def test_great_circle_distance(spark):
    def distance(coords):
        return geo.great_circle_km(*(coords[n] for n in range(4)))

    cases = [[5, 7, 5, 7], [0, 179.5, 0, -179.5], [10, 20, -10, -160], [1, None, 2, 3]]
    cases += [[3, 180, 4, 170.1], [3, -180, 4, 170.1]]
    same_point, across_antimeridian, antipodes, missing, east, west = (
        apply_column_function(spark, distance, cases, "array<double>")
    )
    assert (same_point, missing, east) == (0, None, west)
    assert across_antimeridian == pytest.approx(geo.KM_PER_DEGREE)
    assert antipodes == pytest.approx(math.pi * geo.EARTH_RADIUS_KM)
