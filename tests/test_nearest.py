"""Test nearest-place joins and saved lookup tables against brute-force results."""

import numpy as np
import pytest

from seismolake.operators import nearest
from seismolake.operators.place_index import (
    GREAT_CIRCLE,
    build_country_index,
    build_place_index,
)
from seismolake.operators.sizing import BROADCAST_LIMIT_SETTING
from seismolake.plans.lookups import save_cell_table
from seismolake.queries import dashboards, plain_sql
from seismolake.session import overriding
from seismolake.sources.layers import read_layer
from seismolake.sources.tables import read_table
from tests.builders import make_df, gazetteer
from tests.compare import run_sql, assert_same_table, haversine_km, rows

RNG = np.random.default_rng(7)
LIMITS = np.array([90, 180])

# Uniformly distributed places, a dense cluster, 60 duplicate coordinates, and a grid to force ties.
PLACES = np.vstack(
    [
        RNG.uniform(-LIMITS, LIMITS, (80, 2)),
        RNG.normal((48.9, 2.3), 0.02, (150, 2)),
        np.full((60, 2), 10.0),
        [(lat, lon) for lat in (-20, -18) for lon in (-179, -177, 177, 179)],
    ]
)
COUNTRY_CODES = RNG.choice(["AA", "BB"], len(PLACES), p=[0.85, 0.15])
POINTS = np.vstack(
    [
        RNG.uniform(-LIMITS, LIMITS, (600, 2)),
        RNG.normal((48.9, 2.3), 0.05, (300, 2)),
        [
            (lat, lon)
            for lat in (-90, -26, -19, 10, 90)
            for lon in (-180, -178, 10, 12, 180)
        ],
    ]
)
PLANAR_DISTANCES = np.sqrt(np.square(POINTS[:, None] - PLACES).sum(axis=2))


@pytest.fixture(scope="module")
def places(spark):
    return gazetteer(
        spark,
        *((n, COUNTRY_CODES[n], *PLACES[n]) for n in RNG.permutation(len(PLACES))),
    )


@pytest.fixture(scope="module")
def points(spark):
    data = [(n, *point) for n, point in enumerate(POINTS)]
    return make_df(spark, data, "n int, latitude double, longitude double")


parametrize_list_limit = pytest.mark.parametrize("list_limit", [1000, 40])


@parametrize_list_limit
def test_finds_nearest_place_by_planar_distance(places, points, list_limit):
    result_df = nearest.nearest_place(
        points, build_place_index(places, list_limit=list_limit)
    )
    assert rows(result_df, "n", "place_id") == list(
        enumerate(PLANAR_DISTANCES.argmin(axis=1))
    )


@parametrize_list_limit
def test_country_only_index_returns_exact_country(places, points, list_limit):
    index = build_place_index(places, only_for="country_code", list_limit=list_limit)
    result_df = nearest.with_country(points, index)
    assert rows(result_df, "n", "country_code") == list(
        enumerate(COUNTRY_CODES[PLANAR_DISTANCES.argmin(axis=1)])
    )


@parametrize_list_limit
def test_finds_three_nearest_places_by_great_circle_distance(
    places, points, list_limit
):
    index = build_place_index(places, GREAT_CIRCLE, 3, list_limit=list_limit)
    actual = np.array(
        rows(nearest.nearest_places(points, index, "n"), "n", "rank", "distance")
    )
    expected = np.sort(haversine_km(POINTS, PLACES), axis=1)[:, :3]
    np.testing.assert_allclose(actual[:, 2], expected.ravel(), atol=1e-6)


def test_finds_nearest_place_when_only_index_outline_is_broadcast(
    spark, places, points
):
    cell_count = build_place_index(places).cells.count()
    with overriding(spark, {BROADCAST_LIMIT_SETTING: 50 * cell_count}):
        index = build_place_index(places)
    assert index.outline is not None
    result_df = nearest.nearest_place(points, index)
    assert rows(result_df, "n", "place_id") == list(
        enumerate(PLANAR_DISTANCES.argmin(axis=1))
    )


def test_index_size_is_bounded_for_dense_collinear_places(spark, points):
    line = np.column_stack([np.full(3000, 10.0), np.linspace(9.99, 10.01, 3000)])
    index = build_place_index(
        gazetteer(spark, *((n, "AA", *coords) for n, coords in enumerate(line)))
    )
    assert index.cells.selectExpr("sum(size(place_ids))").first()[0] < 10_000_000
    actual = np.array(rows(nearest.nearest_place(points, index), "n", "distance"))
    expected = np.linalg.norm(POINTS[:, None] - line, axis=2).min(axis=1)
    np.testing.assert_allclose(actual[:, 1], expected, rtol=1e-12)


def test_ranks_all_places_when_fewer_than_k_exist(spark, points):
    colocated_df = gazetteer(spark, (9, "A", 1.0, 1.0), (4, "B", 1.0, 1.0))
    index = build_place_index(colocated_df, GREAT_CIRCLE, 3)
    result_df = (
        nearest.nearest_places(points, index, "n").groupBy("rank", "place_id").count()
    )
    assert rows(result_df) == [(1, 4, len(POINTS)), (2, 9, len(POINTS))]


def test_lenient_lookup_parses_string_coordinates_and_returns_null_if_invalid(spark):
    index = build_country_index(
        gazetteer(spark, (1, "FR", 48.85, 2.35), (2, "GB", 51.5, -0.13))
    )
    positions = [
        ("48.8588443", " 2.2943506"),
        *((lat, "0") for lat in ("91", "1e300", "x", None)),
    ]
    df = make_df(spark, positions, "latitude string, longitude string")
    result_df = nearest.with_country_lenient(df, index)
    assert rows(result_df, "country_code") == [
        ("FR",),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_rejects_empty_gazetteer(spark):
    with pytest.raises(ValueError, match="empty"):
        build_country_index(gazetteer(spark))


def test_cell_table_matches_sql_when_candidate_lists_are_split(
    spark, awkward_tables, root
):
    layer = save_cell_table(
        read_table(spark, awkward_tables, "gazetteer"), root, list_limit=20
    )
    expected = run_sql(
        awkward_tables, plain_sql.read_raw_statement("place_lookup_table")
    )
    assert_same_table(read_layer(spark, layer).drop("candidates").toArrow(), expected)


def test_saved_lookup_is_within_tolerance(spark, supplied_tables):
    lookup_pdf = dashboards.geocode_by_lookup(spark, supplied_tables).toPandas()
    exact_pdf = run_sql(
        supplied_tables, plain_sql.read_raw_statement("event_places")
    ).to_pandas()
    places_pdf = run_sql(supplied_tables, "FROM gazetteer").to_pandas()
    joined_pdf = lookup_pdf.merge(places_pdf, on=["place_id", "country_code"]).merge(
        exact_pdf, on="event_id"
    )
    assert len(joined_pdf) == len(exact_pdf) == len(lookup_pdf)
    true_distance = np.hypot(
        joined_pdf.latitude - joined_pdf.plat, joined_pdf.longitude - joined_pdf.plon
    )
    np.testing.assert_allclose(joined_pdf.distance_deg_x, true_distance)
    assert (joined_pdf.distance_deg_x - joined_pdf.distance_deg_y).max() <= 0.4
