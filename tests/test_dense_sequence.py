"""Tests for the pairwise event analyses on a dense synthetic sequence.

A third of the rows are duplicates of two events, and the sequence is dense enough that
a task compares its rows in many blocks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seismolake import schemas
from seismolake.analytics.places import town_histories
from seismolake.functions.times import HOUR_MS
from seismolake.operators.spacetime import SHARD_ROWS_SETTING, iter_patches
from seismolake.queries import plain_sql
from seismolake.session import overriding
from tests import awkward
from tests.builders import (
    DAY_1,
    NOON_MS,
    make_arrow_table,
    make_catalogue,
    make_feature,
    gazetteer,
    make_record,
)
from tests.compare import QUERIES, run_sql, assert_same_table, haversine_km, rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, records = np.random.default_rng(11), []
    for n in range(4500):
        fields = {
            "lon": rng.normal(10, 0.5),
            "lat": rng.normal(20, 0.5),
            "time": NOON_MS + int(rng.exponential(40 * HOUR_MS)),
            "mag": np.floor(10 * rng.exponential(1.0)) / 10,
        }
        if n % 3 == 0:
            fields = {"time": NOON_MS + n % 2 * 30 * HOUR_MS, "mag": [6.0, 1.0][n % 2]}
        records.append(
            make_record(n, DAY_1, f"e{n}", net=rng.choice(["aa", "bb", "cc"]), **fields)
        )
    tables_dir = tmp_path_factory.mktemp("sequence")
    awkward.write_tables(tables_dir, empty=True)
    pq.write_table(
        make_arrow_table(records, schemas.RECORDS),
        tables_dir / "quake_features.parquet",
    )
    return str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "aftershock_counts",
        "aftershock_decay_fit",
        "cross_network_duplicates",
        "declustered_catalog",
        "trigger_trees",
    ],
)
def test_query_matches_all_pairs_reference_sql(spark, tables, name):
    expected = run_sql(tables, plain_sql.read_raw_statement(name))
    assert len(expected) > 0
    assert_same_table(QUERIES[name](spark, tables).toArrow(), expected, tolerance=1e-6)


def test_probe_cost_scales_with_boundary_size_not_match_count():
    def measure_work_per_probe(count):
        lat, lon = np.random.default_rng(12).normal(20, 0.5, (2, count))
        table = pa.table(
            {"latitude": lat, "longitude": lon, "time_ms": np.arange(count)}
        )
        constant_columns = {
            "key": 0,
            "first_key": 0,
            "from_ms": 0,
            "to_ms": count,
            "radius_km": 100.0,
        }
        for name, value in constant_columns.items():
            table = table.append_column(name, pa.repeat(value, count))
        patches = iter_patches(table[: count // 25], table)
        return sum(p.rows.size if p.near is None else p.near.size for p in patches) / (
            count // 25
        )

    assert (
        measure_work_per_probe(200_000) < 2.2 * measure_work_per_probe(50_000) < 15_000
    )


def test_dense_patch_on_many_search_boundaries_is_processed_in_chunks(spark):
    event_coords = np.random.default_rng(13).normal(0.02, 0.003, (400, 2))
    angles = np.linspace(0, 6, 30)
    town_coords = 0.02 + 0.899 * np.stack([np.sin(angles), np.cos(angles)], axis=1)
    events_df = make_catalogue(
        spark,
        [make_feature(f"e{n}", lon, lat) for n, (lat, lon) in enumerate(event_coords)],
    )
    places_df = gazetteer(
        spark, *((n, "AA", *town) for n, town in enumerate(town_coords))
    )
    with overriding(spark, {SHARD_ROWS_SETTING: 16}):
        actual = rows(town_histories(events_df, places_df), "place_id", "event_count")
    assert actual == list(
        enumerate((haversine_km(town_coords, event_coords) <= 100).sum(axis=1))
    )
    assert all(0 < count < 400 for _, count in actual)
