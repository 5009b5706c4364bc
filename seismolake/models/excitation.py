"""Compute the excitation of each event by all earlier events, in time linear in the event count.

The triggering kernel is a mixture of terms. Each term spreads an event's productivity uniformly
over the tiles within one of seven radii, decays exponentially on one of seven time scales, and
scales exponentially with magnitude at one of three slopes. Exponential decay needs only a running
sum per tile, so the kernel is not truncated: every earlier event contributes, at any time lag from
one millisecond up and at any distance.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from seismolake.functions.times import DAY_MS
from seismolake.functions.vectors import to_list_array, decayed_sums
from seismolake.operators.sizing import get_parallelism
from seismolake.operators.tiles import Tiling
from seismolake.storage import materialize

RADII_KM = tuple(
    4 * 4**n for n in range(7)
)  # the largest radius reaches every tile on the globe
DECAY_TIMES_MS = tuple(60_000 * 10**n for n in range(7))  # from a minute to two years
MAGNITUDE_SLOPES = (0.5, 1.4, 2.3)

TERMS = list(itertools.product(RADII_KM, DECAY_TIMES_MS, MAGNITUDE_SLOPES))
TERM_COLUMNS = ["radius_km", "fading_ms", "magnitude_slope"]

# Rates are expressed per day and per tile area of this tiling.
REGION_TILING = Tiling(80)

# Magnitude in excess of 3, which determines productivity. A null magnitude defaults to 2.
EXCESS_MAG_SQL = "least(greatest(nvl(mag, 2), -3), 10) - 3"

_TILINGS = [Tiling(2 * radius) for radius in RADII_KM]

# A cell is a tile in one of the tilings. Its level is the decayed productivity of all earlier
# events in range, per time scale and magnitude slope.
_LEVEL_SHAPE = (len(DECAY_TIMES_MS), len(MAGNITUDE_SLOPES))
_LEVEL_TYPE = pa.binary(8 * math.prod(_LEVEL_SHAPE))
_LEVELS_SCHEMA = "slice int, cell bigint, time_ms bigint, level binary"

_BATCH_ROWS = 4096


def with_excitation(events: DataFrame, slice_events: int = 50_000) -> DataFrame:
    """Add ``excitation``: the rate triggered by earlier events, per kernel term at unit weight.

    Events are range-partitioned by time into balanced slices of up to about ``slice_events``
    events, which spreads a hot tile across tasks. Events are expanded to their tiles only inside a
    task. The state carried to later slices is one level per slice and tile, regardless of how many
    events the tile has.
    """
    cores = get_parallelism(events)
    num_slices = cores * max(1, math.ceil(events.count() / (cores * slice_events)))
    # Source rows sort after all target rows of the same millisecond, regardless of slice bounds.
    rows = events.selectExpr(
        "*",
        f"double({EXCESS_MAG_SQL}) AS excess",
        "explode(array(false, true)) AS is_source",
    )
    partitioned = rows.repartitionByRange(
        num_slices, "time_ms", "is_source", F.hash("event_id")
    )
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    carried = (
        sliced.select(
            "slice", "time_ms", "latitude", "longitude", "excess", "is_source"
        )
        .mapInArrow(_sum_slice_levels, f"{_LEVELS_SCHEMA}, has_events boolean")
        .repartition(num_slices, "cell")
        .sortWithinPartitions("cell", "slice")
        .mapInArrow(_carry_forward_levels, _LEVELS_SCHEMA)
    )

    event_columns = events.columns
    schema = events.selectExpr("*", "CAST(NULL AS array<float>) AS excitation").schema
    arrow_schema = to_arrow_schema(schema)

    def add_slice_excitation(rows: pa.Table, carried: pa.Table) -> pa.Table:
        targets, sources = _split_targets_and_sources(rows)
        excitation = _compute_slice_excitation(targets, sources, carried)
        return pa.table(
            [*targets.select(event_columns).columns, excitation], schema=arrow_schema
        )

    rows_by_slice, carried_by_slice = (
        df.repartitionById(num_slices, "slice").groupBy("slice")
        for df in (sliced, carried)
    )
    return rows_by_slice.cogroup(carried_by_slice).applyInArrow(
        add_slice_excitation, schema
    )


def _columns(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def _split_targets_and_sources(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a slice into target and source events, both sorted by time."""
    rows = rows.sort_by("time_ms")
    is_source = pc.field("is_source")
    return rows.filter(~is_source), rows.filter(is_source)


def _cell_ids(events: pa.Table, scale: int) -> np.ndarray:
    tiles = _TILINGS[scale].tile_array(*_columns(events, "latitude", "longitude"))
    return tiles * len(RADII_KM) + scale


def _find_cells_in_range(
    sources: pa.Table, scale: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each source with every cell in range. Return row indices, cell ids and weights."""
    lat, lon = _columns(sources, "latitude", "longitude")
    rows, tiles, area_km2 = _TILINGS[scale].cover_arrays(lat, lon, RADII_KM[scale])
    # Wide and polar tiles are far from square, so use their true area to normalise a term to one.
    return rows, tiles * len(RADII_KM) + scale, REGION_TILING.side_km**2 / area_km2


def _source_productivity(sources: pa.Table) -> np.ndarray:
    """Return each source's productivity, with one row per magnitude slope."""
    return np.exp(np.outer(MAGNITUDE_SLOPES, sources["excess"].to_numpy()))


def _decay_factors(elapsed_ms: np.ndarray) -> np.ndarray:
    """Return exponential decay factors, with one row per time scale."""
    return np.exp(elapsed_ms / -np.array(DECAY_TIMES_MS)[:, None])


def _serialize_levels(levels: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(levels.tobytes())]
    return pa.Array.from_buffers(_LEVEL_TYPE, len(levels), buffers).cast(pa.binary())


def _deserialize_levels(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(*_columns(rows, "level"))).reshape(-1, *_LEVEL_SHAPE)


def _sum_slice_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a slice's contribution to each cell as of its end, and flag cells with target events."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    events, sources = _split_targets_and_sources(rows)
    end_ms = pc.max(rows["time_ms"]).as_py()
    decayed = _decay_factors(end_ms - sources["time_ms"].to_numpy())[
        :, None
    ] * _source_productivity(sources)
    for scale in range(len(RADII_KM)):
        occupied, (source_idx, covered, weights) = _cell_ids(
            events, scale
        ), _find_cells_in_range(sources, scale)
        cells, inverse = np.unique(
            np.concatenate([occupied, covered]), return_inverse=True
        )
        occupied, covered = np.split(inverse, [len(occupied)])
        sums = np.empty((*_LEVEL_SHAPE, len(cells)))
        for term in np.ndindex(_LEVEL_SHAPE):
            sums[term] = np.bincount(
                covered, decayed[term][source_idx] * weights, len(cells)
            )
        levels = {
            "slice": pa.repeat(rows["slice"][0], len(cells)),
            "cell": cells,
            "time_ms": np.full(len(cells), end_ms),
            "level": _serialize_levels(np.moveaxis(sums, -1, 0)),
            "has_events": np.bincount(occupied, minlength=len(cells)) > 0,
        }
        yield from pa.table(levels).to_batches(_BATCH_ROWS)


def _carry_forward_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate levels per cell, and emit the prior level for each slice with events in it."""
    cells = [-1]
    times = [0]
    levels = np.zeros((1, *_LEVEL_SHAPE))
    for batch in batches:
        # Prepend the last row of the previous batch, since a cell can span batches.
        cells = np.concatenate([cells[-1:], batch["cell"]])
        times = np.concatenate([times[-1:], batch["time_ms"]])
        same_cell = np.diff(cells) == 0
        decay = _decay_factors(
            np.append(np.inf, np.where(same_cell, np.diff(times), np.inf))
        )
        levels = decayed_sums(
            np.concatenate([levels[-1:], _deserialize_levels(batch)]),
            decay.T[..., None],
        )

        slices, has_events = _columns(batch, "slice", "has_events")
        output_idx = np.flatnonzero(same_cell & has_events)
        yield pa.record_batch(
            {
                "slice": slices[output_idx],
                "cell": cells[output_idx],
                "time_ms": times[output_idx],
                "level": _serialize_levels(levels[output_idx]),
            }
        )


def _compute_slice_excitation(
    events: pa.Table, sources: pa.Table, carried: pa.Table
) -> pa.ChunkedArray:
    """Compute per-term rates for a slice's events from its sources and carried-forward levels."""
    rates = np.empty((len(events), len(RADII_KM), *_LEVEL_SHAPE), np.float32)
    scales = carried["cell"].to_numpy() % len(RADII_KM)
    for scale in range(len(RADII_KM)):
        order, scale_rates = _rates_by_cell(
            events, sources, carried.filter(scales == scale), scale
        )
        rates[order, scale] = scale_rates
    batches = np.split(rates, range(_BATCH_ROWS, len(rates), _BATCH_ROWS))
    return pa.chunked_array(
        to_list_array(batch.ravel(), np.full(len(batch), len(TERMS)))
        for batch in batches
    )


def _rates_by_cell(
    events: pa.Table, sources: pa.Table, carried: pa.Table, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort events by cell in one tiling, and their rates in that order."""
    event_ms = events["time_ms"].to_numpy()
    source_ms = sources["time_ms"].to_numpy()
    count = len(events)
    cells = _cell_ids(events, scale)
    order = np.argsort(cells, kind="stable")
    cells, times = cells[order], event_ms[order]
    step_decay = _decay_factors(
        np.where(np.diff(cells, prepend=-1), np.inf, np.diff(times, prepend=0))
    )

    # Assign each contribution to the next event in its cell; a running sum propagates it onward.
    source_idx, covered, weights = _find_cells_in_range(sources, scale)
    next_event = np.searchsorted(event_ms, source_ms, "right")
    target_idx = np.searchsorted(
        cells * count + order, covered * count + next_event[source_idx]
    )
    matched = np.append(cells, -1)[target_idx] == covered
    source_idx = source_idx[matched]
    target_idx = target_idx[matched]
    weights = weights[matched]
    productivity = _source_productivity(sources).take(source_idx, axis=1) * weights
    source_decay = _decay_factors(times[target_idx] - source_ms[source_idx])

    carried_cells, carried_ms = _columns(carried, "cell", "time_ms")
    first_idx = np.searchsorted(cells, carried_cells)
    initial_levels = (
        np.moveaxis(_deserialize_levels(carried), 0, -1)
        * _decay_factors(times[first_idx] - carried_ms)[:, None]
    )

    rates = np.empty((*_LEVEL_SHAPE, count), np.float32)
    for decay_idx, slope_idx in np.ndindex(_LEVEL_SHAPE):
        impulses = np.zeros(count)
        impulses[first_idx] = initial_levels[decay_idx, slope_idx]
        impulses += np.bincount(
            target_idx, source_decay[decay_idx] * productivity[slope_idx], count
        )
        rates[decay_idx, slope_idx] = decayed_sums(impulses, step_decay[decay_idx]) * (
            DAY_MS / DECAY_TIMES_MS[decay_idx]
        )
    return order, np.moveaxis(rates, -1, 0)
