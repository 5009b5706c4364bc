"""Tests that sketches, samples and smoothing match exact results within their error bounds."""

from datetime import date

import numpy as np
import pytest

from seismolake.analytics import sketches
from seismolake.analytics.dashboards import stratified_sample
from seismolake.queries import dashboards, inputs, monitoring, seismicity
from seismolake.sources.layers import read_layer
from tests.builders import DAY_1, DAY_2
from tests.compare import run_sql, haversine_km, rows


@pytest.fixture(params=["awkward_tables", "supplied_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def fetch_tuples(tables, sql):
    return [tuple(row.values()) for row in run_sql(tables, sql).to_pylist()]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tables):
    exact_sql = """
        SELECT net, date_trunc('month', event_date)::DATE AS month, list_sort(list(mag))
        FROM catalogue WHERE mag IS NOT NULL GROUP BY net, ROLLUP (month)"""
    groups = {
        (net, month): mags for net, month, mags in fetch_tuples(tables, exact_sql)
    }
    actual = dashboards.approx_magnitude_quantiles(spark, tables).toArrow().to_pylist()
    assert len(actual) == 4 * len(groups)
    for row in actual:
        mags = groups[row["net"], row["event_month"]]
        rank = -(-row["pct"] * len(mags) // 100)
        tolerance = len(mags) // 200
        assert row["mag_count"] == len(mags)
        assert row["approx_mag"] in mags[rank - 1 - tolerance : rank + tolerance]


def test_approx_distinct_counts_per_run_and_trailing_30_days(spark, tables):
    exact_sql = """
        SELECT runs.run_date, runs.net, count(*) FILTER (r.run_date = runs.run_date),
            count(DISTINCT event_id) FILTER (r.run_date = runs.run_date), count(DISTINCT event_id)
        FROM (SELECT DISTINCT run_date, net FROM reports WHERE event_id IS NOT NULL) runs
        JOIN reports r ON r.net IS NOT DISTINCT FROM runs.net
        WHERE event_id IS NOT NULL AND runs.run_date - r.run_date BETWEEN 0 AND 29
        GROUP BY ALL"""
    expected = {row[:3]: row[3:] for row in fetch_tuples(tables, exact_sql)}
    actual = {
        row[:3]: row[3:]
        for row in rows(monitoring.approx_distinct_events(spark, tables))
    }
    assert actual.keys() == expected.keys()
    for key, estimates in actual.items():
        assert estimates == pytest.approx(expected[key], rel=0.05, abs=3)


def test_stored_sketches_estimate_high_cardinality_over_date_ranges(spark, root):
    reports_df = spark.range(400_000).selectExpr(
        f"date_add(DATE'{DAY_1}', int(id div 200000)) AS run_date",
        "'n' AS net",
        "string(id % 300000) AS event_id",
    )
    sketches_df = read_layer(
        spark, sketches.save_id_sketches(reports_df, root, [DAY_1, DAY_2]).layer
    )
    for start_date, expected in ((date(2020, 1, 1), 300_000), (DAY_2, 200_000)):
        actual_df = sketches.distinct_events_between(sketches_df, start_date, DAY_2)
        assert rows(actual_df) == [("n", pytest.approx(expected, rel=0.05))]


def test_frequent_region_counts_are_within_error_bound(spark, tables):
    exact_sql = """
        SELECT trim(string_split(place, ', ')[-1], ' ') AS region, count(*)
        FROM reports WHERE region != '' GROUP BY ALL"""
    counts = dict(fetch_tuples(tables, exact_sql))
    total = sum(counts.values())
    actual = monitoring.frequent_regions(spark, tables).collect()
    assert {row.region for row in actual} >= {
        name for name, n in counts.items() if n >= total / 100
    }
    for region, estimate, reported_total in actual:
        assert reported_total == total and counts[region] >= total / 200
        assert abs(estimate - counts[region]) <= total / 500


def test_finds_frequent_regions_when_cardinality_exceeds_sketch_capacity(spark):
    place_expr = "if(id % 100 = 0, 'x, Often', if(id % 250 = 1, 'Seldom', 'r' || id))"
    actual_df = sketches.find_frequent_regions(
        spark.range(500_000).selectExpr(f"{place_expr} AS place")
    )
    assert rows(actual_df) == [("Often", pytest.approx(5000, abs=500), 500_000)]


def test_sample_is_representative_of_each_stratum(spark, tables):
    events_df = run_sql(
        tables, "SELECT event_id, net, sig_class, time_ms, mag FROM catalogue"
    ).to_pandas()
    sample_df = (
        dashboards.dashboard_sample(spark, tables).toPandas().set_index("event_id")
    )
    assert sample_df.index.is_unique
    for _, stratum in events_df.groupby(["net", "sig_class"], dropna=False):
        stratum_sample = stratum[stratum.event_id.isin(sample_df.index)]
        assert len(stratum_sample) == min(200, len(stratum))
        assert sample_df.weight[stratum_sample.event_id].sum() == pytest.approx(
            len(stratum)
        )
        for column in ("time_ms", "mag"):
            thresholds = stratum[column].to_numpy()[:, None]
            cdfs = [
                (df[column].to_numpy() < thresholds).mean(axis=1)
                for df in (stratum_sample, stratum)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2


def test_sample_depends_on_seed_not_row_order(spark, awkward_tables):
    events_df = inputs.events(spark, awkward_tables)
    sample_rows = rows(stratified_sample(events_df, 5))
    assert sample_rows == rows(stratified_sample(events_df.repartition(3), 5))
    assert sample_rows != rows(stratified_sample(events_df, 5, seed=1))


def test_smoothed_rate_map_approximates_exact_kernel_sum(spark, tables):
    event_coords = np.array(
        fetch_tuples(tables, "SELECT latitude, longitude FROM catalogue")
    )
    cells, counts = np.unique(np.floor(2 * event_coords), axis=0, return_counts=True)
    centres = np.minimum(cells / 2 + 0.25, [90, np.inf])
    expected = np.exp(-np.square(haversine_km(centres, event_coords)) / 5000).sum(
        axis=1
    )
    actual = np.array(rows(seismicity.smoothed_rate_map(spark, tables)))
    np.testing.assert_array_equal(actual[:, :3], np.column_stack([cells, counts]))
    np.testing.assert_allclose(
        actual[:, 3], expected, rtol=0.05, atol=len(event_coords) / 1e6
    )
