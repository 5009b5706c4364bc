"""Test that skew-handling operators match brute-force results and keep task sizes bounded."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, sort_array, zeroifnull

from seismolake.operators.graph import (
    LOCAL_EDGE_THRESHOLD_SETTING,
    connected_components,
    find_roots,
)
from seismolake.operators.ordered import with_range_slice, with_running_aggregates
from seismolake.operators.radius import join_within_radius
from seismolake.operators.rollups import magnitude_quantile
from seismolake.operators.spacetime import as_probes, blocks, reduce_matches
from seismolake.session import overriding
from tests.builders import make_df
from tests.compare import haversine_km, rows

pytestmark = pytest.mark.usefixtures("as_if_large")

EVENT_SCHEMA = "event_id int, latitude double, longitude double, time_ms bigint"


def random_positions(count):
    """Return random positions worldwide, concentrated near the poles and the antimeridian."""
    rng = np.random.default_rng(3)
    lat = rng.normal(
        rng.choice([-89, 0, 60, 89], count), rng.choice([1, 30], count)
    ).clip(-90, 90)
    lon = rng.normal(0, rng.choice([1, 100], count)) % 360 - 180
    return np.vstack([np.column_stack([lat, lon]), [(0, 180), (0, -180)]])


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_running_aggregates_match_window_functions(spark, descending):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, NULL, id % 101) AS key",
        "id",
        "nullif(hash(id) % 5, 0) AS value",
    )
    sliced_df = with_range_slice(df, ["key"], ["id"])
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 600
    )

    value = col("value")
    result_df = with_running_aggregates(
        sliced_df, ["key"], ["id"], {"total": value}, {"most": value}, descending
    )
    window = Window.partitionBy("key").orderBy(desc("id") if descending else "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id", zeroifnull(F.sum(value).over(window)), F.max(value).over(preceding_window)
    )
    assert rows(result_df, "id", "total", "most") == rows(expected_df)


def test_running_total_of_doubles_is_monotonic_across_slice_boundaries(spark):
    df = spark.range(20_000).selectExpr(
        "hash(id) AS turn", "pow(10, id * 7 % 25) AS energy"
    )
    sliced_df = with_range_slice(df, [], ["turn"])
    result_df = with_running_aggregates(
        sliced_df, [], ["turn"], {"total": col("energy")}
    )
    totals = [total for _, total in rows(result_df, "turn", "total")]
    assert totals == sorted(totals)


def test_approximate_p95_of_large_groups_is_within_rank_error_bound(spark):
    groups_df = spark.range(4000, 40_000, 997).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS mag"
    )
    shuffled_df = groups_df.repartition(7).sortWithinPartitions(F.hash("mag"))
    for n, p95 in rows(magnitude_quantile(shuffled_df, ["n"]), "n", "p95_mag"):
        assert abs(p95 - math.ceil(95 * n / 100)) <= n / 5000


@pytest.mark.parametrize("exact", [False, True])
def test_quantiles_of_small_groups_use_nearest_rank(spark, exact):
    groups_df = spark.range(1, 400).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS mag"
    )
    percentiles = (50, 90, 95, 99)
    result_df = magnitude_quantile(groups_df.repartition(5), ["n"], percentiles, exact)
    assert rows(result_df) == [
        (n, n, n, *(-(-p * n // 100) for p in percentiles)) for n in range(1, 400)
    ]


@pytest.mark.parametrize("radius_km", [30, 400, 6000])
def test_radius_join_returns_each_pair_once(spark, radius_km):
    positions = random_positions(200)
    df = make_df(
        spark, [(n, *coords, 0) for n, coords in enumerate(positions)], EVENT_SCHEMA
    ).drop("time_ms")
    result_df = join_within_radius(df, df.toDF("site", "plat", "plon"), radius_km)
    expected = np.argwhere(haversine_km(positions, positions) <= radius_km)
    assert rows(result_df, "event_id", "site") == list(map(tuple, expected))


def test_reduce_matches_processes_each_probe_event_pair_once(spark):
    positions = np.vstack([random_positions(400), np.zeros((200, 2))])
    rng = np.random.default_rng(4)
    times = np.where(positions.any(axis=1), rng.integers(-50, 50, len(positions)), 0)
    events_df = make_df(
        spark,
        [(n, *positions[n], times[n]) for n in range(len(positions))],
        EVENT_SCHEMA,
    )
    time = col("time_ms")
    probes_df = as_probes(events_df, expr("20 + event_id % 3 * 150"), time - 9, time)

    def list_matches(task_probes, task_events):
        probe_ids, event_ids = (
            side["event_id"].to_numpy() for side in (task_probes, task_events)
        )
        pairs = [
            probe_ids[probe_rows[row]] * 1000 + event_ids[event_rows[column]]
            for probe_rows, event_rows, match_mask in blocks(task_probes, task_events)
            for row, column in np.argwhere(match_mask)
        ]
        sizes = {"probes": [len(task_probes)], "events": [len(task_events)]}
        return pa.table({"pairs": pa.array([pairs], pa.list_(pa.int64())), **sizes})

    schema = "pairs array<bigint>, probes bigint, events bigint"
    tasks = reduce_matches(probes_df, events_df, list_matches, schema).collect()
    delay = times[:, None] - times
    radius = 20 + np.arange(len(positions))[:, None] % 3 * 150
    expected = np.argwhere(
        (haversine_km(positions, positions) <= radius) & (delay >= 0) & (delay <= 9)
    )
    assert sorted(pair for task in tasks for pair in task.pairs) == list(
        expected @ [1000, 1]
    )
    # A third of the rows share one location and timestamp, but must still be split across tasks.
    assert max(task.events for task in tasks) <= 50
    assert max(task.probes for task in tasks) <= 100


@pytest.mark.parametrize("finish_edges", [100_000, 20])
def test_connected_components_handles_chain_and_star_graphs(spark, finish_edges):
    nodes = [f"n{n}" for n in random.Random(1).sample(range(5000), 500)]
    chain = nodes[:200]
    star = nodes[200:400]
    pairs = list(zip(nodes[400::2], nodes[401::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]
    with overriding(spark, {LOCAL_EDGE_THRESHOLD_SETTING: finish_edges}):
        labels_df = connected_components(make_df(spark, edges, "a string, b string"))
    result_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = sorted(map(sorted, [chain, star, *pairs]))
    assert sorted(row.nodes for row in result_df.collect()) == expected


@pytest.mark.parametrize("finish_edges", [100_000, 5])
def test_finds_roots_and_depths_in_deep_and_wide_trees(spark, finish_edges):
    deep_nodes = range(1, 70)
    wide_nodes = range(101, 130)
    edges = [(n, n - 1) for n in deep_nodes] + [(n, 100) for n in wide_nodes]
    with overriding(spark, {LOCAL_EDGE_THRESHOLD_SETTING: finish_edges}):
        result_df = find_roots(make_df(spark, edges, "node int, parent int"))
    expected = [(n, 0, n) for n in deep_nodes] + [(n, 100, 1) for n in wide_nodes]
    assert rows(result_df, "node", "root", "depth") == expected
