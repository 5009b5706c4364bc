"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from seismolake.operators.enrich import enrich
from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.flatten import flatten
from seismolake.operators.payloads import parse_features
from seismolake.queries import dashboards, inputs, steps


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_revision_deduplication_applies_group_limit_before_single_shuffle(
    spark, awkward_tables, plan
):
    plan_text = plan(inputs.events(spark, awkward_tables))
    nodes = re.findall(r"^\(\d+\) (Exchange|WindowGroupLimit)", plan_text, re.MULTILINE)
    assert nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_scan_prunes_unused_nested_fields(spark, awkward_tables, plan):
    plan_text = plan(dashboards.daily_magnitude_rollup(spark, awkward_tables))
    assert (
        "ReadSchema: struct<id:string,properties:struct<mag:double,time:bigint>>"
        in plan_text
    )


def test_time_and_magnitude_filters_are_pushed_down(spark, awkward_tables, plan):
    assert "LessThan(properties.time," in plan(
        steps.reports_in_lookback(spark, awkward_tables)
    )
    plan_text = plan(steps.strong_reports(spark, awkward_tables))
    assert "GreaterThanOrEqual(properties.mag,2.5)" in plan_text


def test_geocoding_uses_broadcast_join_without_shuffle_or_python_udfs(
    spark, awkward_tables, countries, plan
):
    plan_text = plan(enrich(inputs.reports(spark, awkward_tables), countries))
    assert "BroadcastHashJoin" in plan_text
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python|Arrow", plan_text)


@pytest.mark.usefixtures("as_if_large")
def test_index_above_size_limit_is_not_broadcast(spark, awkward_tables, plan):
    assert "Broadcast" not in plan(steps.report_countries(spark, awkward_tables))


def test_downstream_filters_do_not_duplicate_json_validation_or_parsing(
    spark, awkward_tables, plan
):
    plan_text = plan(
        filter_valid_reports(
            flatten(parse_features(inputs.lines(spark, awkward_tables)))
        )
    )
    assert re.findall(r"from_json\((\w+)", plan_text) == ["ArrayType", "StructField"]
