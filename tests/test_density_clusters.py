"""Tests for DBSCAN on dense tiles, where connectivity depends on a single pair of points."""

import numpy as np
import pytest

from seismolake.analytics.density import density_clusters
from seismolake.functions.geo import KM_PER_DEGREE
from tests.builders import make_catalogue, make_feature
from tests.compare import haversine_km, rows


def brute_force_dbscan(points):
    is_neighbour = haversine_km(points, points) <= 10
    is_core = is_neighbour.sum(axis=1) >= 10
    labels = np.where(is_core, np.arange(len(points)), len(points))
    previous = None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.where(is_neighbour & is_core, labels, len(points)).min(axis=1),
            labels,
        )
    for n, label in enumerate(labels):
        if label == len(points):
            yield f"{n:04}", "noise", None
        else:
            yield f"{n:04}", "core" if is_core[n] else "border", f"{label:04}"


@pytest.mark.usefixtures("as_if_large")
def test_clusters_near_distance_threshold_match_brute_force(spark):
    rng, point_groups = np.random.default_rng(5), []
    for lon, gap_km in zip([179.99, *range(10, 17)], np.linspace(9.0, 10.05, 8)):
        for south_km in (0, 4 + gap_km):
            offsets_km = rng.uniform((south_km, 0), (south_km + 4, 4), (120, 2))
            point_groups.append(offsets_km / KM_PER_DEGREE + (0, lon))
    points = np.vstack([*point_groups, rng.uniform((-0.2, 9.8), (0.4, 12.2), (150, 2))])
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    events_df = make_catalogue(
        spark,
        [make_feature(f"{n:04}", lon, lat) for n, (lat, lon) in enumerate(points)],
    )

    expected = list(brute_force_dbscan(points))
    assert 8 < len({cluster for _, role, cluster in expected if role == "core"}) < 16
    assert rows(density_clusters(events_df)) == expected
