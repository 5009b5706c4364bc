"""Entity resolution for physical events reported under multiple ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from seismolake.functions.geo import epicentre_columns, great_circle_km
from seismolake.operators.graph import connected_components
from seismolake.operators.sizing import materialize_lookup
from seismolake.operators.spacetime import as_probes, blocks, reduce_matches
from seismolake.storage import materialize

_CLOSEST_MATCH_SCHEMA = (
    "event_id string, latitude double, longitude double, matches bigint, "
    "time_diff_ms bigint, match_id string, match_lat double, match_lon double"
)
_NORMALIZED_ID_SQL = "trim(lower(event_id))"


def _build_alias_edges(reports: DataFrame) -> DataFrame:
    """Build edges between each report's aliases: its unsplit id and the comma-separated ``ids``."""
    split_ids_sql = "nvl(split(trim(lower(ids)), ' *, *'), array())"
    aliases_sql = f"array_remove(array_compact(array_prepend({split_ids_sql}, {_NORMALIZED_ID_SQL})), '') AS names"
    # Link each alias to the report's smallest: a star graph gives the same components as all pairs.
    return materialize(
        reports.selectExpr(aliases_sql)
        .selectExpr("array_min(names) AS b", "array_distinct(names) AS names")
        .selectExpr("explode_outer(names) AS a", "b")
        .filter("a IS NOT NULL")
        .distinct()
    )


def alias_groups(reports: DataFrame) -> DataFrame:
    """Group ids that the feed links transitively, ignoring case and surrounding spaces."""
    edges = _build_alias_edges(reports)
    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return (
        edges.selectExpr("a AS node")
        .distinct()
        .join(components.join(materialize_lookup(groups), "component"), "node", "left")
        .selectExpr(
            "node AS alias",
            "nvl(least, node) AS group_id",
            "nvl(size, 1) AS group_size",
        )
    )


def with_alias_group(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``alias_group``, shared by ids that are linked in reports or equal after normalisation.

    A blank id forms its own group and cannot collide with an alias, since aliases are never blank.
    """
    components = materialize(connected_components(_build_alias_edges(reports)))
    alias_group = expr(
        f"coalesce(component, nullif({_NORMALIZED_ID_SQL}, ''), event_id) AS alias_group"
    )
    return events.join(components, expr(f"node = {_NORMALIZED_ID_SQL}"), "left").select(
        *events.columns, alias_group
    )


def network_duplicates(
    events: DataFrame, radius_km: float = 100, tolerance_ms: int = 16_000
) -> DataFrame:
    """Find cross-network duplicates by distance and time, with the match closest in time."""
    dedup_keys = ["net", "time_ms", "latitude", "longitude"]
    time_ms = col("time_ms")
    events = materialize(
        events.filter("net IS NOT NULL").select("event_id", *dedup_keys)
    )
    probes = as_probes(
        events, radius_km, time_ms - tolerance_ms, time_ms + tolerance_ms
    )
    # Deduplicate events that differ only by id so each group is searched once.
    distinct_events = materialize(
        events.groupBy(*dedup_keys).agg(
            F.min("event_id").alias("event_id"), count("*").alias("copies")
        )
    )
    best_match_sql = "min(struct(abs(time_diff_ms), match_id, time_diff_ms, match_lat, match_lon)) AS best"
    distance = great_circle_km(
        *epicentre_columns(), col("best.match_lat"), col("best.match_lon")
    )
    return (
        reduce_matches(
            probes,
            distinct_events,
            _find_cross_network_matches,
            _CLOSEST_MATCH_SCHEMA,
            tile_km=10 * radius_km,
        )
        .groupBy("event_id", "latitude", "longitude")
        .agg(expr("sum(matches) AS match_count"), expr(best_match_sql))
        .withColumn("distance_km", distance)
        .select(
            "event_id",
            "match_count",
            "best.match_id",
            "best.time_diff_ms",
            "distance_km",
        )
    )


def _find_cross_network_matches(probes: pa.Table, events: pa.Table) -> pa.Table:
    networks = events["net"].unique()
    probe_net, event_net = (
        pc.index_in(table["net"], networks).fill_null(-1).to_numpy()
        for table in (probes, events)
    )
    probe_time = probes["time_ms"].to_numpy()
    event_time = events["time_ms"].to_numpy()
    duplicate_counts = events["copies"].to_numpy()
    # Break ties with a sub-millisecond offset that increases with the event id.
    tie_breaker = pc.rank(events["event_id"]).to_numpy() / (len(events) + 1)
    match_counts, best_event_idx = np.zeros((2, len(probes)), np.int64)
    min_time_diff = np.full(len(probes), np.inf)
    for rows, columns, match_mask in blocks(probes, events):
        row_idx, column_idx = np.nonzero(
            match_mask & (probe_net[rows, None] != event_net[columns])
        )
        probe_idx = rows[row_idx]
        event_idx = columns[column_idx]
        time_diff = (
            np.abs(event_time[event_idx] - probe_time[probe_idx])
            + tie_breaker[event_idx]
        )
        np.add.at(match_counts, probe_idx, duplicate_counts[event_idx])
        np.minimum.at(min_time_diff, probe_idx, time_diff)
        is_closest = time_diff == min_time_diff[probe_idx]
        best_event_idx[probe_idx[is_closest]] = event_idx[is_closest]
    matched_idx = np.flatnonzero(match_counts)
    closest_events = events.take(best_event_idx[matched_idx])
    return pa.table(
        {
            **{
                name: probes[name].take(matched_idx)
                for name in ("event_id", "latitude", "longitude")
            },
            "matches": match_counts[matched_idx],
            "time_diff_ms": event_time[best_event_idx[matched_idx]]
            - probe_time[matched_idx],
            "match_id": closest_events["event_id"],
            "match_lat": closest_events["latitude"],
            "match_lon": closest_events["longitude"],
        }
    )
