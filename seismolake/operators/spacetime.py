"""A spatiotemporal range join that aggregates matches instead of returning them.

A *probe* is a query for events within ``radius_km`` of its epicentre from ``from_ms`` through
``to_ms``. In an aftershock sequence nearly every event matches nearly every probe, so the join
must avoid both materializing the pairs and sending a whole fault zone to a single task.

Events are keyed by tile and then time, so a probe maps to one key range per tile. Sampled keys
are used to range-partition events into equally sized shards: sparse tiles share a shard, and
dense tiles are split into short time ranges. A shard with many probes is replicated across
several tasks (*lanes*). Each task thus receives a bounded number of probes and events, compares
them in dense NumPy blocks and returns at most one row for each, which the caller then combines.

Use ``by_place`` when probes need all their matches over a long time range. Dense tiles are then
partitioned spatially, and ``iter_patches`` subdivides only patches on a search radius boundary.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, xxhash64

from seismolake.functions.geo import EARTH_RADIUS_KM
from seismolake.functions.times import MAX_MS, MIN_MS
from seismolake.functions.vectors import to_list_array, concat_ranges, unit_vectors
from seismolake.operators.sizing import get_parallelism
from seismolake.operators.tiles import Tiling

SHARD_ROWS_SETTING = "spark.seismolake.shardRows"
DEFAULT_SHARD_ROWS = 16_384

# At this tile size or larger, a tile id and any supported timestamp fit together in 63 bits.
MIN_TILE_KM = 200
_KEYS_PER_TILE = MAX_MS - MIN_MS + 3

# These bound the key sample collected to the driver. Beyond the limit, shards grow instead.
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 500_000

_BLOCK_EVENTS = 256
_BLOCK_PROBES = 512

# Stop splitting a patch once its event count or probe-event pair count is within these limits.
_LEAF_EVENTS, _LEAF_PAIRS = 64, 1 << 15

# Takes one task's probes and events, the latter sorted for ``blocks``, and returns its result.
Reducer = Callable[[pa.Table, pa.Table], pa.Table]


def get_shard_rows(df: DataFrame) -> int:
    """Return the target number of events per shard."""
    return int(df.sparkSession.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))


def as_probes(
    df: DataFrame, radius_km: float | Column, from_ms: Column, to_ms: Column
) -> DataFrame:
    """Add the probe columns: a search radius and an inclusive time range."""
    radius = lit(radius_km).cast("double")
    return df.withColumns({"radius_km": radius, "from_ms": from_ms, "to_ms": to_ms})


def _tile_time_key(millis: str) -> Column:
    offset = f"least(greatest({millis}, {MIN_MS - 1}), {MAX_MS + 1}) + {1 - MIN_MS}"
    return expr(f"tile * {_KEYS_PER_TILE} + {offset}")


def _z_order_key() -> Column:
    """Build a Z-order key within each tile, interleaving bits by parsing binary digits as base 4."""
    lat_bits, lon_bits = (
        f"bigint(conv(bin(bigint(({axis} + 180) * {2**24 // 361})), 4, 10))"
        for axis in ("latitude", "longitude")
    )
    return expr(f"tile * {_KEYS_PER_TILE} + 2 * {lat_bits} + {lon_bits}")


def _with_event_key(
    events: DataFrame, tiling: Tiling, by_place: bool = False
) -> DataFrame:
    key = _z_order_key() if by_place else _tile_time_key("time_ms")
    return events.withColumn("tile", tiling.tile()).withColumn("key", key)


def _with_probe_key_range(tiled_probes: DataFrame, by_place: bool = False) -> DataFrame:
    bounds = (str(MIN_MS - 1), str(MAX_MS + 1)) if by_place else ("from_ms", "to_ms")
    return tiled_probes.withColumns(
        dict(zip(("first_key", "last_key"), map(_tile_time_key, bounds)))
    ).drop("tile")


def _sort_in_block_order(events: pa.Table) -> pa.Table:
    return events.sort_by([("key", "ascending"), ("event_id", "descending")])


def blocks(
    probes: pa.Table,
    events: pa.Table,
    open_probes: np.ndarray | None = None,
    open_events: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the probe indices, event indices and boolean match matrix of each block.

    Every match is in exactly one block. For each event, probes are visited in input order. For
    each probe, blocks are visited latest first; within a block the last event is the latest, with
    ties going to the lowest id. A reducer can skip further comparisons for a probe or event by
    clearing its flag in ``open_probes`` or ``open_events``.
    """
    keys = events["key"].to_numpy()
    starts = np.searchsorted(keys, probes["first_key"].to_numpy(), "left")
    stops = np.searchsorted(keys, probes["last_key"].to_numpy(), "right")
    min_cosine = np.cos(
        np.minimum(probes["radius_km"].to_numpy() / EARTH_RADIUS_KM, np.pi)
    )
    probe_vectors, event_vectors = (
        unit_vectors(table["latitude"].to_numpy(), table["longitude"].to_numpy())
        for table in (probes, events)
    )
    open_probes = np.ones(len(probes), bool) if open_probes is None else open_probes
    open_events = np.ones(len(events), bool) if open_events is None else open_events
    has_candidates = starts < stops
    for block_start in reversed(range(0, len(events), _BLOCK_EVENTS)):
        block_end = block_start + _BLOCK_EVENTS
        active_idx = np.flatnonzero(
            (starts < block_end) & (stops > block_start) & has_candidates & open_probes
        )
        for offset in range(0, len(active_idx), _BLOCK_PROBES):
            probe_idx = active_idx[offset : offset + _BLOCK_PROBES]
            event_idx = block_start + np.flatnonzero(open_events[block_start:block_end])
            if len(event_idx) == 0:
                break
            is_match = (
                probe_vectors[:, probe_idx].T @ event_vectors[:, event_idx]
                >= min_cosine[probe_idx, None]
            )
            if (
                starts[probe_idx].max() > event_idx[0]
                or stops[probe_idx].min() <= event_idx[-1]
            ):
                is_match &= (event_idx >= starts[probe_idx, None]) & (
                    event_idx < stops[probe_idx, None]
                )
            yield probe_idx, event_idx, is_match


class Patch(NamedTuple):
    """Probe indices (``rows``) and time-ordered event indices (``columns``) for one spatial region."""

    rows: np.ndarray
    columns: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    """The time range of probe ``rows[n]`` covers ``columns[first[n] : stop[n]]``, which is never empty."""
    near: np.ndarray | None
    """Mask of the events within each probe's radius, or None if all of them are."""

    def matches(self) -> np.ndarray:
        """Return the boolean probe-by-event match matrix."""
        positions = np.arange(len(self.columns))
        in_time_range = (positions >= self.first[:, None]) & (
            positions < self.stop[:, None]
        )
        return in_time_range if self.near is None else in_time_range & self.near


def iter_patches(probes: pa.Table, events: pa.Table) -> Iterator[Patch]:
    """Yield patches that cover every match exactly once, for reducers used with ``by_place``.

    Each tile's events are bisected recursively. A patch entirely within a probe's radius is yielded
    whole, so the cost per probe scales with its boundary: the square root of the event count.
    """
    keys = events["key"].to_numpy()
    times = events["time_ms"].to_numpy()
    from_ms = probes["from_ms"].to_numpy()
    to_ms = probes["to_ms"].to_numpy()
    angles = np.minimum(probes["radius_km"].to_numpy() / EARTH_RADIUS_KM, np.pi)
    chords = 2 * np.sin(angles / 2)
    min_cosine = np.cos(angles)
    probe_vectors, event_vectors = (
        unit_vectors(
            table["latitude"].to_numpy(), table["longitude"].to_numpy()
        ).T.copy()
        for table in (probes, events)
    )

    def subdivide(probe_idx: np.ndarray, event_idx: np.ndarray) -> Iterator[Patch]:
        points = event_vectors[event_idx]
        centre = (points.min(axis=0) + points.max(axis=0)) / 2
        bounding_radius = np.linalg.norm(points - centre, axis=1).max() + 1e-9
        margin = chords[probe_idx] - np.linalg.norm(
            probe_vectors[probe_idx] - centre, axis=1
        )
        probe_idx = probe_idx[margin > -bounding_radius]
        margin = margin[margin > -bounding_radius]
        starts = np.searchsorted(times[event_idx], from_ms[probe_idx], "left")
        stops = np.searchsorted(times[event_idx], to_ms[probe_idx], "right")
        enclosing = np.flatnonzero((starts < stops) & (margin > bounding_radius))
        boundary = np.flatnonzero((starts < stops) & (margin <= bounding_radius))
        if len(enclosing):
            yield Patch(
                probe_idx[enclosing],
                event_idx,
                starts[enclosing],
                stops[enclosing],
                None,
            )
        if (
            len(event_idx) > _LEAF_EVENTS
            and len(boundary) * len(event_idx) > _LEAF_PAIRS
        ):
            split_coords = points[:, np.ptp(points, axis=0).argmax()]
            for half in np.array_split(
                np.argpartition(split_coords, len(split_coords) // 2), 2
            ):
                yield from subdivide(probe_idx[boundary], event_idx[np.sort(half)])
        elif len(boundary):
            in_radius = (
                probe_vectors[probe_idx[boundary]] @ points.T
                >= min_cosine[probe_idx[boundary], None]
            )
            yield Patch(
                probe_idx[boundary],
                event_idx,
                starts[boundary],
                stops[boundary],
                in_radius,
            )

    probe_tiles = probes["first_key"].to_numpy() // _KEYS_PER_TILE
    for tile in np.intersect1d(probe_tiles, keys // _KEYS_PER_TILE):
        start, end = np.searchsorted(
            keys, [tile * _KEYS_PER_TILE, (tile + 1) * _KEYS_PER_TILE]
        )
        time_sorted_idx = start + np.argsort(times[start:end])
        yield from subdivide(np.flatnonzero(probe_tiles == tile), time_sorted_idx)


@dataclass(frozen=True)
class _Shards:
    """Range partitioning of the key space. Repeated boundaries spread a hot key across shards."""

    borders: np.ndarray
    lanes: np.ndarray

    @classmethod
    def sample(
        cls, probes: DataFrame, events: DataFrame, total_rows: int, by_place: bool
    ) -> "_Shards":
        keys = probes.selectExpr("true AS probe", "first_key", "last_key").union(
            events.selectExpr("false", "key", "key")
        )
        target_rows = get_shard_rows(keys)
        if by_place:
            # A probe visits every shard of a tile, so limit the shard count to square-root growth.
            target_rows = max(target_rows, math.isqrt(target_rows * total_rows))
        shard_rows = max(
            min(target_rows, total_rows // (4 * get_parallelism(keys))),
            total_rows // _MAX_SHARDS,
            1,
        )
        step = min(_SAMPLES_PER_SHARD, shard_rows)
        is_probe, first_keys, last_keys = (
            c.to_numpy() for c in keys.sample(step / shard_rows, 0).toArrow().columns
        )
        boundaries = np.sort(first_keys[~is_probe])[step::step]
        start_counts = np.bincount(
            np.searchsorted(boundaries, first_keys[is_probe]),
            minlength=len(boundaries) + 1,
        )
        end_counts = np.bincount(
            np.searchsorted(boundaries, last_keys[is_probe], "right"),
            minlength=len(start_counts),
        )
        probe_counts = np.cumsum(start_counts - end_counts) + end_counts
        return cls(boundaries, 1 + probe_counts // (4 * step))

    def _span(
        self, first_keys: pa.Array, last_keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        first_shard = np.searchsorted(self.borders, first_keys.to_numpy(), "left")
        return (
            first_shard,
            np.searchsorted(self.borders, last_keys.to_numpy(), "right")
            - first_shard
            + 1,
        )

    def _first_task(self, shards: np.ndarray) -> np.ndarray:
        return (np.cumsum(self.lanes) - self.lanes)[shards]

    def event_tasks(self, keys: pa.Array, salt: pa.Array) -> pa.Array:
        """Return the task ids for each event: all lanes of one shard."""
        first_shard, shard_count = self._span(keys, keys)
        shards = first_shard + salt.to_numpy() % shard_count
        return to_list_array(
            concat_ranges(self._first_task(shards), self.lanes[shards]),
            self.lanes[shards],
        )

    def probe_tasks(
        self, first_keys: pa.Array, last_keys: pa.Array, salt: pa.Array
    ) -> pa.Array:
        """Return the task ids for each probe: one lane of every shard in its key range."""
        first_shard, shard_count = self._span(first_keys, last_keys)
        shards = concat_ranges(first_shard, shard_count)
        lane = np.repeat(salt.to_numpy(), shard_count) % self.lanes[shards]
        return to_list_array(self._first_task(shards) + lane, shard_count)


def reduce_matches(
    probes: DataFrame,
    events: DataFrame,
    reducer: Reducer,
    schema: str,
    tile_km: float = MIN_TILE_KM,
    by_place: bool = False,
) -> DataFrame:
    """Cogroup probes and events so each matching pair appears in exactly one ``reducer`` call.

    Both inputs need ``event_id``, ``latitude`` and ``longitude``; events also need ``time_ms``. Both
    are scanned three times, so they should be materialized. Larger tiles mean less probe
    replication but more comparisons, so they suit short time ranges.
    """
    tiling = Tiling(max(tile_km, MIN_TILE_KM))
    total_rows = probes.select().union(events.select()).count()
    probes = _with_probe_key_range(tiling.cover(probes, col("radius_km")), by_place)
    events = _with_event_key(events, tiling, by_place).drop("tile")
    shards = _Shards.sample(probes, events, total_rows, by_place)
    # An explicit count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = max(
        get_parallelism(events), math.ceil(shards.lanes.sum() / (1 if by_place else 4))
    )

    def partition_by_task(
        df: DataFrame, assign_tasks: Callable[..., pa.Array], *key_cols: str
    ) -> DataFrame:
        tasks = arrow_udf(assign_tasks, "array<bigint>")(
            *key_cols, xxhash64("event_id", *key_cols)
        )
        return df.withColumn("task", explode(tasks)).repartition(num_partitions, "task")

    def reduce_task(task_probes: pa.Table, task_events: pa.Table) -> pa.Table:
        return reducer(task_probes, _sort_in_block_order(task_events))

    probe_groups = partition_by_task(
        probes, shards.probe_tasks, "first_key", "last_key"
    ).groupBy("task")
    event_groups = partition_by_task(events, shards.event_tasks, "key").groupBy("task")
    return probe_groups.cogroup(event_groups).applyInArrow(reduce_task, schema)


def reduce_close_matches(df: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
    """Apply ``reducer`` to key-sorted batches, using each batch as both probes and events.

    Each row is in exactly one ``reducer`` call, so matches across batches are missed. This cheap
    first pass finds a match for most rows, leaving few for ``reduce_matches`` to search.
    """

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = _sort_in_block_order(pa.table(batch))
            yield from reducer(sorted_batch, sorted_batch).to_batches()

    keyed_df = _with_probe_key_range(_with_event_key(df, Tiling(MIN_TILE_KM)))
    sorted_df = keyed_df.repartitionByRange("key", "event_id").sortWithinPartitions(
        "key"
    )
    return sorted_df.mapInArrow(reduce_batches, schema)
