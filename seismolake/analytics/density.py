"""Arbitrarily shaped density clusters of epicentres, using exact DBSCAN in near-linear time.

The globe is tiled into patches small enough that all events in a patch are neighbours (Gunawan,
2013). Every event in a dense patch is therefore a core event without a distance check, and the
core events of a patch share a cluster. Clusters are the connected components of the patch graph,
whose size is bounded by the Earth's surface area.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, xxhash64

from seismolake.functions.geo import (
    chord_length,
    epicentre_columns,
    great_circle_km,
    unit_vector,
)
from seismolake.operators.graph import connected_components
from seismolake.operators.radius import (
    aggregate_with_bounding_circle,
    with_patch,
    join_within_radius,
)
from seismolake.operators.ranking import top_per_group
from seismolake.operators.sizing import materialize_lookup, broadcast_if_small
from seismolake.operators.tiles import Tiling
from seismolake.storage import materialize

# Number of events sampled from each box when comparing two boxes.
_REPRESENTATIVES_PER_BOX = 10


def density_clusters(
    events: DataFrame, radius_km: float = 10, min_events: int = 10
) -> DataFrame:
    """Assign each event a ``role`` (core, border or noise) and a ``cluster_id``.

    A cluster's id is its smallest core event id. Border events are assigned to the neighbouring
    cluster with the smallest id.
    """
    tiling = Tiling(radius_km / math.sqrt(2) * (1 - 1e-9))
    events = materialize(
        with_patch(events.select("event_id", "latitude", "longitude"), tiling)
    )
    non_core_events = materialize(_find_non_core_events(events, radius_km, min_events))
    non_core_ids = broadcast_if_small(
        non_core_events.selectExpr("loose_id AS event_id", "true AS is_loose")
    )
    core_events = events.join(non_core_ids, "event_id", "left_anti")
    clusters = _assign_patch_clusters(core_events, radius_km)
    border_events = (
        join_within_radius(
            core_events.join(clusters, "patch"), non_core_events, radius_km
        )
        .groupBy(col("loose_id").alias("event_id"))
        .agg(F.min("cluster_id").alias("touches"))
    )
    return (
        events.join(clusters, "patch", "left")
        .join(non_core_ids, "event_id", "left")
        .join(materialize_lookup(border_events), "event_id", "left")
        .selectExpr(
            "event_id",
            "if(is_loose, nvl2(touches, 'border', 'noise'), 'core') AS role",
            "if(is_loose, touches, cluster_id) AS cluster_id",
        )
    )


def _find_non_core_events(
    events: DataFrame, radius_km: float, min_events: int
) -> DataFrame:
    """Return the ``loose_id``, ``plat`` and ``plon`` of each non-core event.

    Only events in sparse patches can be non-core, which bounds the comparisons per event.
    """
    # The first min_events rows of a patch are enough to determine whether it is sparse.
    candidates = materialize(
        top_per_group(events, ["patch"], ["latitude"], min_events)
        .withColumn("seen", count("*").over(Window.partitionBy("patch")))
        .filter(col("seen") < min_events)
        .selectExpr("event_id AS loose_id", "latitude AS plat", "longitude AS plon")
    )
    neighbour_counts = (
        join_within_radius(events, candidates, radius_km)
        .groupBy(*candidates.columns)
        .count()
    )
    return neighbour_counts.filter(col("count") < min_events).drop("count")


def _assign_patch_clusters(core_events: DataFrame, radius_km: float) -> DataFrame:
    """Return a lookup table mapping each patch with core events to its ``cluster_id``."""
    members = core_events.selectExpr("*", "'' AS parent", "string(patch) AS box")
    patches = _summarise_boxes(members)
    labelled = patches.join(
        _label_patch_components(members, patches, radius_km), "patch", "left"
    )
    cluster_id = F.min("least_id").over(
        Window.partitionBy(coalesce("component", "patch"))
    )
    return materialize_lookup(labelled.select("patch", cluster_id.alias("cluster_id")))


def _summarise_boxes(members: DataFrame) -> DataFrame:
    """Compute a bounding circle and representative points (``witnesses``) for each ``box``."""
    circles = aggregate_with_bounding_circle(
        members.groupBy("patch", "parent", "box"),
        count("*").alias("events"),
        F.min("event_id").alias("least_id"),
    )
    representatives = (
        top_per_group(
            members, ["box"], [xxhash64("event_id")], _REPRESENTATIVES_PER_BOX
        )
        .groupBy("box")
        .agg(collect_list(unit_vector(*epicentre_columns())).alias("witnesses"))
    )
    has_more = expr(f"events > {_REPRESENTATIVES_PER_BOX} AND radius_km > 0")
    return materialize(
        circles.withColumn("has_more", has_more).join(representatives, "box")
    )


def _label_patch_components(
    members: DataFrame, boxes: DataFrame, radius_km: float
) -> DataFrame:
    """Assign a connected ``component`` to patches linked by neighbouring core events.

    Most patch pairs are resolved by their representative points, the distance between their
    bounding circles or an existing path between them. Boxes in unresolved pairs are split into
    sixteen and compared again, converging on their closest events.
    """
    # Bounding radii are at most radius_km / 2, so linked patch centres are within 2 * radius_km.
    candidate_pairs = join_within_radius(
        boxes.selectExpr("box AS box_a", "latitude", "longitude"),
        boxes.selectExpr("box AS box_b", "latitude AS plat", "longitude AS plon"),
        2.001 * radius_km,
    ).filter("box_a < box_b")
    compared_pairs = _compare_box_pairs(candidate_pairs, boxes, "box", radius_km)
    edges = compared_pairs.filter("linked")
    while True:
        labels = materialize_lookup(connected_components(edges))
        candidate_pairs = materialize(
            compared_pairs.filter("has_more AND NOT linked")
            .join(labels.toDF("a", "component_a"), "a", "left")
            .join(labels.toDF("b", "component_b"), "b", "left")
            .filter("nvl(component_a, a) != nvl(component_b, b)")
        )
        if candidate_pairs.isEmpty():
            return labels.withColumnRenamed("node", "patch")
        unresolved_boxes = candidate_pairs.selectExpr(
            "explode(array(box_a, box_b)) AS box"
        )
        members = _subdivide_boxes(
            members, boxes.join(unresolved_boxes, "box", "left_semi")
        )
        boxes = _summarise_boxes(members)
        compared_pairs = _compare_box_pairs(candidate_pairs, boxes, "parent", radius_km)
        edges = edges.union(compared_pairs.filter("linked"))


def _compare_box_pairs(
    pairs: DataFrame, boxes: DataFrame, join_key: str, radius_km: float
) -> DataFrame:
    """Join candidate pairs to boxes on ``join_key`` and keep the box pairs within range.

    A pair is ``linked`` if a representative point of one box neighbours one of the other.
    """
    left_boxes = boxes.selectExpr(f"{join_key} AS box_a", "struct(*) AS a")
    right_boxes = boxes.selectExpr(f"{join_key} AS box_b", "struct(*) AS b")
    distance_km = great_circle_km(
        *map(col, ("a.latitude", "a.longitude", "b.latitude", "b.longitude"))
    )
    squared_distance_sql = " + ".join(f"pow(p.{axis} - q.{axis}, 2)" for axis in "xyz")
    are_neighbours_sql = f"{squared_distance_sql} <= {chord_length(radius_km) ** 2}D"
    return materialize(
        pairs.select("box_a", "box_b")
        .join(left_boxes, "box_a")
        .join(right_boxes, "box_b")
        .filter(
            distance_km - expr("a.radius_km + b.radius_km") <= radius_km * (1 + 1e-12)
        )
        .selectExpr(
            "a.patch AS a",
            "b.patch AS b",
            "a.box AS box_a",
            "b.box AS box_b",
            "a.has_more OR b.has_more AS has_more",
            f"exists(a.witnesses, p -> exists(b.witnesses, q -> {are_neighbours_sql})) AS linked",
        )
    )


def _subdivide_boxes(members: DataFrame, boxes: DataFrame) -> DataFrame:
    """Filter to members of the given boxes and assign them to a 4x4 grid within each box."""
    row_sql = "least(width_bucket(latitude, south, north, 4), 4)"
    column_sql = "least(width_bucket(longitude, west, east, 4), 4)"
    bounds = materialize_lookup(boxes.select("box", "south", "north", "west", "east"))
    child_box_columns = {
        "parent": col("box"),
        "box": expr(f"concat(box, '/', {row_sql}, {column_sql})"),
    }
    return materialize(
        members.join(bounds, "box")
        .withColumns(child_box_columns)
        .select(*members.columns)
    )
