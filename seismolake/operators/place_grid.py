"""Build a hierarchical grid with a pruned list of candidate gazetteer places per cell.

The grid starts as a few large cells that list every place. Each level splits a cell into sixteen,
and each child keeps only the parent's candidates that pass a pruning rule. A small cell is thus
never compared with the whole gazetteer, and mid-ocean cells still retain distant coastal places.

A place is only ever pruned by comparison with other actual places. Each shard of a long list can
therefore be pruned independently, and a task only needs one bounded list in memory.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from seismolake.functions.vectors import to_list_array, concat_ranges
from seismolake.operators.sizing import get_parallelism
from seismolake.storage import materialize

ROOT_DEGREES = 64
FAN_OUT = 4

# Soft limit on the number of places per row.
LIST_LIMIT = 25_000

# Places packed along a line keep candidate lists long at any cell size, so splitting also stops
# once the long lists derived from one input row exceed this many entries in total.
_ENTRY_LIMIT = 400_000

_CELL = ["south", "west", "size"]


@dataclass(frozen=True)
class Cells:
    """In-memory batch of same-size cells, with candidate lists concatenated in ``members``."""

    size: float
    south: np.ndarray
    west: np.ndarray
    counts: np.ndarray
    members: np.ndarray

    def each(self, cell_values: np.ndarray) -> np.ndarray:
        """Repeat each cell's value for all its members."""
        return np.repeat(cell_values, self.counts, axis=-1)

    def reduce(self, ufunc: np.ufunc, member_values: np.ndarray) -> np.ndarray:
        """Reduce member values to one value per cell."""
        return ufunc.reduceat(member_values, np.cumsum(self.counts) - self.counts)

    def centres(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the latitudes and longitudes of the cell centres."""
        return self.south + self.size / 2, self.west + self.size / 2

    def take(self, indices: np.ndarray) -> "Cells":
        """Select cells by index."""
        counts = self.counts[indices]
        members = self.members[
            concat_ranges(np.cumsum(self.counts)[indices] - counts, counts)
        ]
        return Cells(
            self.size, self.south[indices], self.west[indices], counts, members
        )

    def keeping(self, mask: np.ndarray) -> "Cells":
        """Filter each cell's members with a boolean mask."""
        counts = self.reduce(np.add, mask)
        return Cells(self.size, self.south, self.west, counts, self.members[mask])

    def children(self) -> "Cells":
        """Return the child cells that contain valid coordinates, with their parents' candidates."""
        size = self.size / FAN_OUT
        parent, row, column = np.indices((len(self.counts), FAN_OUT, FAN_OUT)).reshape(
            3, -1
        )
        south = self.south[parent] + row * size
        west = self.west[parent] + column * size
        in_bounds = (south <= 90) & (west <= 180)
        parent_cells = self.take(parent[in_bounds])
        return Cells(
            size,
            south[in_bounds],
            west[in_bounds],
            parent_cells.counts,
            parent_cells.members,
        )


@dataclass(frozen=True)
class PruningRule:
    """Candidate pruning strategy and stopping criteria for cell splitting.

    ``pruner`` takes a list of places sorted by id, and whether it is a cell's complete list rather
    than a shard. It returns a function that computes a mask of the members to keep.
    """

    pruner: Callable[[pa.StructArray, bool], Callable[[Cells], np.ndarray]]
    smallest_degrees: float
    short_list: int | None = None

    def settled(self, cells: Cells) -> np.ndarray:
        """Return a mask of the cells to stop splitting; all false if ``short_list`` is unset."""
        if self.short_list is None:
            return np.zeros(len(cells.counts), bool)
        is_short = cells.counts <= self.short_list
        return is_short | (cells.counts[~is_short].sum() > _ENTRY_LIMIT)


def build_grid(
    places: DataFrame, place_count: int, rule: PruningRule, list_limit: int = LIST_LIMIT
) -> DataFrame:
    """Build a global grid of cells with ``south``, ``west``, ``size`` and a ``places`` array.

    The first column of ``places`` must be ``place_id``, and each array is sorted by it.
    """
    if place_count == 0:
        raise ValueError("the gazetteer is empty")
    shard_count = math.ceil(place_count / list_limit)
    roots = (
        _collect_shards(
            places.selectExpr(f"{shard_count} AS shares", "struct(*) AS place"), []
        )
        .selectExpr("*", f"explode(sequence(-90, 90, {ROOT_DEGREES})) AS y")
        .selectExpr("*", f"explode(sequence(-180, 180, {ROOT_DEGREES})) AS x")
        .selectExpr(
            "double(y) south",
            "double(x) west",
            f"{ROOT_DEGREES}D size",
            "whole",
            "places",
        )
    )
    unsharded = (
        roots if shard_count == 1 else _split_sharded_cells(roots, rule, list_limit)
    )
    return _refine(unsharded, rule, rule.smallest_degrees).drop("whole")


def _split_sharded_cells(
    sharded: DataFrame, rule: PruningRule, list_limit: int
) -> DataFrame:
    """Split sharded cells level by level until each candidate list fits in one row."""
    size, unsharded = ROOT_DEGREES, []
    while size > rule.smallest_degrees and not sharded.isEmpty():
        size /= FAN_OUT
        compacted = materialize(
            _compact_shards(materialize(_refine(sharded, rule, size)), list_limit)
        )
        unsharded.append(compacted.filter("whole"))
        sharded = compacted.filter("NOT whole")
    min_size_cells = sharded.groupBy(*_CELL, lit(True).alias("whole"))
    merged = min_size_cells.agg(
        expr("sort_array(flatten(collect_list(places))) AS places")
    )
    return reduce(DataFrame.union, unsharded, merged)


def _collect_shards(members: DataFrame, keys: list[str]) -> DataFrame:
    """Hash ``place`` rows into ``shares`` shards per key and collect each shard into an array."""
    shard_id = expr("pmod(xxhash64(place.place_id), shares) AS share")
    grouped = members.groupBy(*keys, expr("shares = 1 AS whole"), shard_id)
    # Sorting keeps rows deterministic across retries, which round-robin repartitioning relies on.
    return grouped.agg(expr("sort_array(collect_list(place)) AS places")).drop("share")


def _compact_shards(shards: DataFrame, list_limit: int) -> DataFrame:
    """Compact each cell's pruned shards into as few as ``list_limit`` allows."""
    shard_counts = shards.groupBy(*_CELL).agg(
        expr(f"ceil(sum(size(places)) / {list_limit}) AS shares")
    )
    members = shards.join(shard_counts, _CELL).selectExpr(
        *_CELL, "shares", "explode(places) AS place"
    )
    return _collect_shards(members, _CELL)


def _refine(df: DataFrame, rule: PruningRule, min_size: float) -> DataFrame:
    def refine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, places in zip(
                batch.drop_columns("places").to_pylist(), batch["places"]
            ):
                yield from _refine_cell(places.values, rule, min_size, **cell)

    return df.repartition(get_parallelism(df)).mapInArrow(
        refine_batches, df.schema.toNullable()
    )


def _refine_cell(
    places: pa.StructArray,
    rule: PruningRule,
    min_size: float,
    south: float,
    west: float,
    size: float,
    whole: bool,
) -> Iterator[pa.RecordBatch]:
    """Split a cell level by level, yielding leaves that reach ``min_size`` or a stopping rule."""
    prune = rule.pruner(places, whole)
    corner = np.array([south]), np.array([west])
    cells = Cells(size, *corner, np.array([len(places)]), np.arange(len(places)))
    while len(cells.counts):
        cells = cells.keeping(prune(cells))
        # All shards of a cell must be split identically so that they can be merged later.
        is_leaf = (cells.size <= min_size) | (whole & rule.settled(cells))
        leaves = cells.take(np.flatnonzero(is_leaf))
        if is_leaf.any():
            yield pa.record_batch(
                {
                    "south": leaves.south,
                    "west": leaves.west,
                    "size": np.full(len(leaves.counts), leaves.size),
                    "whole": np.full(len(leaves.counts), whole),
                    "places": to_list_array(places.take(leaves.members), leaves.counts),
                }
            )
        cells = cells.take(np.flatnonzero(~is_leaf)).children()
