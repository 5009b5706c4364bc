"""Spatial radius joins and bounding-circle aggregation."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from seismolake.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    chord_length,
    epicentre_columns,
    unit_vector,
)
from seismolake.operators.sizing import broadcast_if_small
from seismolake.operators.tiles import Tiling


def join_within_radius(
    df: DataFrame, sites: DataFrame, radius_km: float, how: str = "inner"
) -> DataFrame:
    """Join each epicentre to the sites (``plat``, ``plon``) within ``radius_km``.

    Adds ``distance_km`` and returns one row per match, so it suits sites of bounded density, such
    as towns or grid cells; use ``spacetime`` for event-to-event joins. ``sites`` is evaluated to
    decide whether to broadcast it, so it should be materialized or cheap to recompute.
    """
    tiling = Tiling(radius_km)
    site_vectors = sites.withColumn("there", unit_vector(col("plat"), col("plon")))
    site_tiles = broadcast_if_small(
        tiling.cover(site_vectors, radius_km, "plat", "plon")
    )
    tiled = df.withColumns(
        {"own_tile": tiling.tile(), "here": unit_vector(*epicentre_columns())}
    )
    chord_sq = " + ".join(f"pow(here.{axis} - there.{axis}, 2)" for axis in "xyz")
    within_radius = expr(
        f"own_tile = tile AND {chord_sq} <= {chord_length(radius_km) ** 2}D"
    )
    return tiled.join(site_tiles, within_radius, how).selectExpr(
        *df.columns,
        *sites.columns,
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt({chord_sq}) / 2) AS distance_km",
    )


def with_patch(events: DataFrame, tiling: Tiling) -> DataFrame:
    """Add each epicentre's tile as ``patch``, and wrap longitude 180 to -180 to match its tile."""
    longitude = expr("if(longitude = 180, -180, longitude)")
    return events.withColumns({"patch": tiling.tile(), "longitude": longitude})


def aggregate_with_bounding_circle(
    patches: GroupedData, *aggregates: Column
) -> DataFrame:
    """Aggregate epicentres grouped by patch, or a finer key, and add each group's bounding circle.

    The circle (``latitude``, ``longitude``, ``radius_km``) encloses the bounding box (``south``,
    ``north``, ``west``, ``east``). A group at a single point gets that exact centre and radius 0.
    """
    bounding_boxes = patches.agg(
        expr("min(latitude) AS south"),
        expr("max(latitude) AS north"),
        expr("min(longitude) AS west"),
        expr("max(longitude) AS east"),
        *aggregates,
    )
    max_width = "(east - west) * cos(radians(greatest(0, south, -north)))"
    return bounding_boxes.selectExpr(
        "*",
        "(south + north) / 2 AS latitude",
        "(west + east) / 2 AS longitude",
        f"{KM_PER_DEGREE * (1 + 1e-6)}D * hypot(north - south, {max_width}) / 2 AS radius_km",
    )
