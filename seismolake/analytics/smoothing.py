"""Kernel-smoothed event density, a standard input to seismic hazard models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seismolake.operators.radius import join_within_radius
from seismolake.operators.sizing import ensure_min_partitions
from seismolake.operators.tiles import Tiling
from seismolake.storage import materialize


def smoothed_counts(events: DataFrame, bandwidth_km: float = 50) -> DataFrame:
    """Smooth epicentres with a Gaussian kernel, evaluated at each non-empty half-degree cell.

    Events are approximated by the centroids of patches a tenth of the bandwidth across, and kernel
    weights below 1e-6 are dropped. The error stays under 5 percent plus 1e-6 per event, and all
    work after the first aggregation is bounded by the Earth's area, not by the number of events.
    """
    tiling = Tiling(bandwidth_km / 10)
    centroids = materialize(
        events.groupBy(
            expr("int(floor(2 * latitude)) AS cell_y"),
            expr("int(floor(2 * longitude)) AS cell_x"),
            tiling.tile().alias("patch"),
        ).agg(
            expr("count(*) AS events"),
            expr("avg(latitude) AS latitude"),
            expr("avg(longitude) AS longitude"),
        )
    )
    cells = centroids.groupBy("cell_y", "cell_x").agg(
        expr("sum(events) AS event_count"),
        expr("least(90, cell_y / 2 + 0.25D) AS plat"),
        expr("cell_x / 2 + 0.25D AS plon"),
    )
    cutoff_km = bandwidth_km * math.sqrt(2 * math.log(1e6)) + 2 * tiling.side_km
    kernel = f"exp(-pow(distance_km / {bandwidth_km}D, 2) / 2)"
    return (
        join_within_radius(
            ensure_min_partitions(centroids.select("events", "latitude", "longitude")),
            cells,
            cutoff_km,
        )
        .groupBy("cell_y", "cell_x", "event_count")
        .agg(expr(f"sum(events * {kernel}) AS smoothed_count"))
    )
