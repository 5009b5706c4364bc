"""Tests for the basic, curated and legacy cleaning rules, from payloads to rollups.

Expected results are computed by hand.
"""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from seismolake.functions.times import midnight_ms
from seismolake.operators import filters, rollups
from seismolake.operators.enrich import enrich
from seismolake.operators.flatten import (
    flatten,
    flatten_basic,
    flatten_curated,
    flatten_legacy,
    with_run_date,
)
from seismolake.operators.payloads import (
    explode_features,
    parse_features,
    parse_payloads,
)
from seismolake.operators.revisions import CONTENT_PRECEDENCE, latest_events_per_run
from seismolake.queries import steps
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_feature,
    make_payload,
    make_response,
    responses,
)
from tests.compare import run_sql, rows

T, DAY = 1730000000000, date(2024, 10, 27)

EDGE_CASE_FEATURES = [
    make_feature("a", time=T, updated=T + 1000, mag=4.0, sig=99),
    make_feature("a", time=T, updated=T + 5000, mag=4.5, sig=100),
    make_feature("a", time=T, updated=None, mag=9.0, sig=900),
    make_feature("b", 180, -90, time=T + 123, mag=2.0, sig=500),
    make_feature("c", 180.5, 0, time=T, mag=1.0, sig=10),
    make_feature(None, 0, 0, time=T, mag=3.0, sig=10),
    make_feature("d", time=T, mag=0.5, sig=10) | {"geometry": None},
    make_feature("e", time=T, mag=None, sig=None)
    | {"geometry": {"coordinates": [1, 2]}},
    make_feature("f", time=None, mag=6.0, sig=501),
]


def make_reports_df(spark, *features):
    payloads_df = parse_payloads(
        responses(spark, make_response(1, DAY, make_payload(*features)))
    )
    return with_run_date(flatten(parse_features(explode_features(payloads_df))), DAY)


def test_flatten_basic_maps_feature_to_eleven_columns(spark):
    feature = make_feature(
        "abc123", -118.5, 34.2, 10.0, time=T, mag=4.2, place="p", title="t", url="u"
    )
    assert list(
        flatten_basic(make_reports_df(spark, feature)).first().asDict().items()
    ) == [
        ("event_id", "abc123"),
        ("event_time_utc", "2024-10-27T03:33:20+00:00"),
        ("event_date", DAY),
        ("magnitude", 4.2),
        ("place", "p"),
        ("title", "t"),
        ("url", "u"),
        ("longitude", -118.5),
        ("latitude", 34.2),
        ("depth_km", 10.0),
        ("run_date", DAY),
    ]


def test_empty_payload_returns_no_rows_with_full_schema(spark):
    silver_df = flatten_basic(make_reports_df(spark))
    gold_df = rollups.daily_rollup(silver_df)
    assert (
        silver_df.count(),
        len(silver_df.columns),
        gold_df.count(),
        len(gold_df.columns),
    ) == (0, 11, 0, 5)


def test_basic_rules_keep_every_row(spark):
    gold_df = rollups.daily_rollup(
        flatten_basic(make_reports_df(spark, *EDGE_CASE_FEATURES))
    )
    assert [tuple(row) for row in rollups.sort_by_date(gold_df).collect()] == [
        (DAY, 7, 9.0, pytest.approx(24 / 7), 0.5),
        (None, 1, 6.0, 6.0, 6.0),
    ]


def test_curated_rules_validate_and_deduplicate(spark, countries):
    silver_df = flatten_curated(
        latest_events_per_run(
            make_reports_df(spark, *EDGE_CASE_FEATURES), CONTENT_PRECEDENCE
        )
    )
    assert rows(rollups.kpi_rollup(enrich(silver_df, countries))) == [
        (DAY, "EE", "High", 2, 2.0, 2.0, 2.0),
        (DAY, "EE", "Moderate", 1, 4.5, 4.5, 4.5),
    ]


def test_legacy_rules_fill_nulls_with_zero(spark, countries):
    silver_df = flatten_legacy(make_reports_df(spark, *EDGE_CASE_FEATURES))
    gold_df = enrich(filters.filter_since(silver_df, DAY), countries)
    assert rows(rollups.class_counts(gold_df)) == [("EE", 3, 1, 3), (None, 1, 0, 0)]


def test_falls_back_to_older_revision_when_latest_is_invalid(spark):
    revisions = [make_feature("a", updated=T + n, mag=float(n)) for n in (2, 1)]
    reports_df = make_reports_df(
        spark, make_feature("a", lat=91, updated=T + 9000), *revisions
    )
    assert rows(latest_events_per_run(reports_df, CONTENT_PRECEDENCE), "mag") == [
        (2.0,)
    ]


def test_malformed_field_does_not_affect_other_fields(spark):
    reports_df = make_reports_df(
        spark,
        make_feature("junk", "?", " 2.5 ", [1], mag="n/a", sig=7.9),
        make_feature("list", mag=1) | {"geometry": [1]},
        make_feature("text", mag={"a": 1}) | {"geometry": {"coordinates": ""}},
        make_feature("void", 1, 2, None) | {"properties": ""},
    )
    assert rows(
        reports_df, "event_id", "longitude", "latitude", "depth_km", "mag", "sig"
    ) == [
        ("junk", None, 2.5, None, None, 7),
        ("list", None, None, None, 1.0, 60),
        ("text", None, None, None, None, 60),
        ("void", 1.0, 2.0, None, None, None),
    ]


def test_start_midnight_is_included_in_window_but_excluded_by_filter_since(spark):
    start = midnight_ms(DAY_1)
    end = midnight_ms(DAY_2)
    times = {"start": start, "after": start + 1, "end": end}
    reports_df = make_reports_df(
        spark, *(make_feature(name, time=time) for name, time in times.items())
    )
    window = filters.DateWindow(DAY_1, DAY_2)
    assert rows(filters.filter_in_window(reports_df, window), "event_id") == [
        ("after",),
        ("start",),
    ]
    assert rows(filters.filter_since(flatten_legacy(reports_df), DAY_1), "id") == [
        ("after",),
        ("end",),
    ]


def test_window_defaults_to_lookback_from_today():
    assert filters.DateWindow.resolve(DAY_3).days() == [DAY_2]
    assert filters.DateWindow.resolve(DAY_3, lookback_days=0).days() == []
    assert filters.DateWindow.resolve(DAY_3, end=DAY_2, lookback_days=2).days() == [
        DAY_1
    ]
    with pytest.raises(ValueError, match="before its start"):
        filters.DateWindow.resolve(DAY_3, end=DAY_1)


def test_strict_parsing_rejects_non_object_body(spark):
    with pytest.raises(PySparkException, match="array_body"):
        parse_payloads(
            responses(spark, make_response(1, DAY, "[]")), strict=True
        ).collect()


def test_feature_lines_preserve_payload_json_values(spark, awkward_tables):
    expected = {}
    usable_payloads = run_sql(
        awkward_tables, "SELECT response_id, body FROM payloads WHERE usable"
    )
    for payload in usable_payloads.to_pylist():
        features = json.loads(payload["body"]).get("features")
        for index, feature in enumerate(features if isinstance(features, list) else []):
            expected[payload["response_id"], index] = feature
    lines = steps.response_lines(spark, awkward_tables).collect()
    assert not any("\n" in line.line_text for line in lines)
    assert {
        (response_id, index): json.loads(text) for response_id, index, text in lines
    } == expected
