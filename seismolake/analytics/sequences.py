"""Event sequence analytics: inter-event times, declustering and trigger trees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from seismolake.functions.geo import degree_cell, epicentre_columns
from seismolake.functions.times import DAY_MS, HOUR_MS, MAX_MS, MIN_MS, millis_to_ts
from seismolake.operators.graph import find_roots
from seismolake.operators.ordered import with_range_slice, with_running_aggregates
from seismolake.operators.ranking import first_per_group
from seismolake.operators.sizing import materialize_lookup
from seismolake.operators.spacetime import (
    as_probes,
    blocks,
    reduce_close_matches,
    reduce_matches,
)
from seismolake.storage import materialize

_EVENT_SCHEMA = (
    "event_id string, time_ms bigint, latitude double, longitude double, mag double"
)
_EVENT_COLUMNS = ["event_id", "time_ms", "latitude", "longitude", "mag"]

# The aftershock windows of Gardner and Knopoff (1974), in their usual fitted form.
_WINDOW_KM = "pow(10, 0.1238D * mag + 0.983D)"
_WINDOW_DAYS = "pow(10, if(mag >= 6.5, 0.032D * mag + 2.7389D, 0.5409D * mag - 0.547D))"


def waiting_times(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Compute inter-event time statistics for each one-degree cell.

    ``variation`` is the coefficient of variation: about 1 for a Poisson process, and well above 1
    for clustered events.
    """
    cell_keys = ["cell_lat", "cell_lon"]
    sort_keys = ["time_ms", "event_id"]
    sliced = with_range_slice(
        events.select(*degree_cell(*epicentre_columns()), *sort_keys),
        cell_keys,
        sort_keys,
    )
    gap_histogram = (
        with_running_aggregates(
            sliced, cell_keys, sort_keys, earlier_maxima={"previous_ms": col("time_ms")}
        )
        .filter("previous_ms IS NOT NULL")
        .groupBy(*cell_keys, expr("time_ms - previous_ms AS gap"))
        .agg(expr("count(*) AS copies"))
    )
    # A cell's gaps sum to its time span, so there are at most sqrt(2 * span) distinct values:
    # about 250,000 for a year, regardless of event count. This bounds the window partition size.
    cell_window = Window.partitionBy(*cell_keys)
    gap_count = F.sum("copies").over(cell_window)
    gap_stats = gap_histogram.select(
        "*",
        gap_count.alias("gaps"),
        F.sum("copies").over(cell_window.orderBy("gap")).alias("up_to_here"),
        (expr("sum(gap * copies)").over(cell_window) / gap_count).alias("mean"),
    )
    stddev = "sqrt(sum(copies * pow(gap - mean, 2)) / max(gaps))"
    return (
        gap_stats.filter(col("gaps") + 1 >= min_events)
        .groupBy(*cell_keys)
        .agg(
            expr("max(gaps) + 1 AS event_count"),
            expr("min(gap) FILTER (WHERE 2 * up_to_here >= gaps) AS median_gap_ms"),
            expr("max(gap) AS max_gap_ms"),
            expr("max(mean) AS mean_gap_ms"),
            expr(f"try_divide({stddev}, max(mean)) AS variation"),
        )
    )


def _filter_known_magnitude(events: DataFrame) -> DataFrame:
    return materialize(events.filter("mag IS NOT NULL").select(*_EVENT_COLUMNS))


def decluster(events: DataFrame) -> DataFrame:
    """Remove events in the aftershock window of an earlier event of equal or greater magnitude.

    In a dense sequence nearly every event is in the window of a close predecessor, so a local
    first pass removes most of them. Only the remaining candidates are checked against all windows.
    """
    events = _filter_known_magnitude(events)
    time_ms = col("time_ms")
    duration_ms = expr(f"floor(least({_WINDOW_DAYS} * {DAY_MS}, {MAX_MS - MIN_MS}))")
    windows = as_probes(events, expr(_WINDOW_KM), time_ms + 1, time_ms + duration_ms)
    schema = f"{_EVENT_SCHEMA}, dependent boolean"
    candidates = reduce_close_matches(windows, _mark_dependent, schema).filter(
        "NOT dependent"
    )
    return (
        reduce_matches(windows, materialize(candidates), _mark_dependent, schema)
        .groupBy(*_EVENT_COLUMNS)
        .agg(expr("any(dependent) AS dependent"))
        .filter("NOT dependent")
        .select(
            "event_id",
            millis_to_ts(time_ms).alias("event_ts"),
            "longitude",
            "latitude",
            "mag",
        )
    )


def _mark_dependent(windows: pa.Table, events: pa.Table) -> pa.Table:
    # Scan windows by descending magnitude, so an event can be skipped once it is marked dependent
    # or only lower-magnitude windows remain.
    windows = windows.sort_by([("mag", "descending")])
    window_mag = windows["mag"].to_numpy()
    mag = events["mag"].to_numpy()
    dependent = np.zeros(len(events), bool)
    pending = np.ones(len(events), bool)
    for window_idx, event_idx, match in blocks(windows, events, open_events=pending):
        dependent[event_idx] = (
            match & (window_mag[window_idx, None] >= mag[event_idx])
        ).any(axis=0)
        pending[event_idx] = ~dependent[event_idx] & (
            mag[event_idx] <= window_mag[window_idx[-1]]
        )
    return events.select(_EVENT_COLUMNS).append_column("dependent", pa.array(dependent))


def trigger_forest(
    events: DataFrame, radius_km: float = 50, hours: int = 168
) -> DataFrame:
    """Link each event to the latest stronger event preceding it nearby, and resolve its root.

    A local first pass finds a candidate parent for most events. The full search then only needs
    to cover the time since that candidate.
    """
    events = _filter_known_magnitude(events)
    start_ms = col("time_ms") - hours * HOUR_MS
    end_ms = col("time_ms") - 1
    probes = as_probes(events, radius_km, start_ms, end_ms)
    estimates = materialize(
        reduce_close_matches(
            probes, _estimate_parent_time, f"{_EVENT_SCHEMA}, guess_ms bigint"
        )
    )
    probes = as_probes(estimates, radius_km, coalesce("guess_ms", start_ms), end_ms)

    schema = "node string, parent string, parent_ms bigint"
    candidates = reduce_matches(
        probes, events, _find_parent_candidates, schema, tile_km=8 * radius_km
    )
    edges = first_per_group(candidates, ["node"], [desc("parent_ms"), "parent"]).drop(
        "parent_ms"
    )
    descendants = find_roots(edges).withColumnRenamed("node", "event_id")
    descendant_counts = descendants.groupBy(col("root").alias("root_id")).count()
    return (
        events.join(descendants, "event_id", "left")
        .withColumn("root_id", coalesce("root", "event_id"))
        .join(materialize_lookup(descendant_counts), "root_id", "left")
        .selectExpr(
            "event_id",
            "parent AS parent_id",
            "root_id",
            "nvl(depth, 0) AS generation",
            "1 + nvl(count, 0) AS tree_size",
        )
    )


def _find_latest_stronger_event(probes: pa.Table, events: pa.Table) -> pa.Table:
    """Return each probe's latest match of greater magnitude, in probe order; nulls if none."""
    probe_mag = probes["mag"].to_numpy()
    mag = events["mag"].to_numpy()
    parent_idx = np.full(len(probes), -1)
    pending = probe_mag < mag.max(initial=-np.inf)
    for probe_idx, event_idx, match in blocks(probes, events, open_probes=pending):
        match &= mag[event_idx] > probe_mag[probe_idx, None]
        has_match = match.any(axis=1)
        parent_idx[probe_idx[has_match]] = event_idx[
            -1 - match[has_match, ::-1].argmax(axis=1)
        ]
        pending[probe_idx[has_match]] = False
    return events.select(["event_id", "time_ms"]).take(
        pa.array(parent_idx, mask=parent_idx < 0)
    )


def _estimate_parent_time(probes: pa.Table, events: pa.Table) -> pa.Table:
    estimated_ms = _find_latest_stronger_event(probes, events)["time_ms"]
    return probes.select(_EVENT_COLUMNS).append_column("guess_ms", estimated_ms)


def _find_parent_candidates(probes: pa.Table, events: pa.Table) -> pa.Table:
    parents = _find_latest_stronger_event(probes, events).rename_columns(
        ["parent", "parent_ms"]
    )
    return parents.add_column(0, "node", probes["event_id"]).drop_null()
