"""Spatial index for nearest-place joins.

The index is an adaptive global grid, with smaller cells where places are dense. Each cell lists
the candidate places that can be among the nearest for some point in it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr

from seismolake.functions.geo import great_circle_km, planar_degrees
from seismolake.functions.vectors import unit_vectors
from seismolake.operators.place_grid import LIST_LIMIT, Cells, PruningRule, build_grid
from seismolake.operators.sizing import (
    broadcast_if_small,
    get_broadcast_limit,
    total_bytes,
)
from seismolake.storage import materialize_with_metrics

# Splitting stops at about 400 m, regardless of how many candidates remain.
_MIN_CELL_DEGREES = 4.0**-4

# Square size and (rows, columns) of the coarse grid that tracks the cell sizes used in each area.
_SQUARE_DEGREES = 4
_SQUARE_GRID_SHAPE = (180 // _SQUARE_DEGREES + 1, 360 // _SQUARE_DEGREES + 1)

Embedding = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Metric:
    """A distance function and an embedding whose Euclidean distance gives the same ranking.

    A step of one degree moves the embedded point by at most 1, which bounds the size of a cell.
    """

    distance: Callable[[Column, Column, Column, Column], Column]
    embed: Embedding


PLANAR = Metric(planar_degrees, lambda lat, lon: np.stack([lat, lon]))
GREAT_CIRCLE = Metric(
    great_circle_km, lambda lat, lon: np.degrees(unit_vectors(lat, lon))
)


@dataclass(frozen=True)
class PlaceIndex:
    """A places table and grid cells that list the ``k`` nearest places for every point in them.

    A cell has ``south``, ``west``, ``size`` and the arrays ``place_ids``, ``plats`` and ``plons``,
    sorted by id. If the cells are only small enough to broadcast without the arrays, ``outline``
    holds just their bounds, so that rows can be matched to a cell before the shuffle. ``size_map``
    holds a bitmask of the cell sizes present in each square of the coarse grid.
    """

    cells: DataFrame
    outline: DataFrame | None
    places: DataFrame
    size_map: np.ndarray
    metric: Metric
    k: int

    @classmethod
    def over(
        cls, cells: DataFrame, places: DataFrame, metric: Metric = PLANAR, k: int = 1
    ) -> "PlaceIndex":
        """Materialize and index cells that were built with the same places, metric and ``k``."""
        cells, stats = materialize_with_metrics(
            cells,
            sizes=expr(f"collect_set(array({_square_id('south', 'west')}, size))"),
            bytes=expr("sum(104 + 24 * size(place_ids))"),
            outline_bytes=expr("32 * count(*)"),
        )
        size_map = np.zeros(_SQUARE_GRID_SHAPE, int)
        for square, size in stats["sizes"] or ():
            row, column = divmod(int(square), _SQUARE_GRID_SHAPE[1])
            span = math.ceil(size / _SQUARE_DEGREES)
            size_map[row : row + span, column : column + span] |= int(
                size / _MIN_CELL_DEGREES
            )
        outline = None
        if (
            stats["outline_bytes"]
            <= get_broadcast_limit(cells.sparkSession)
            < stats["bytes"]
        ):
            outline = broadcast(cells.select("south", "west", "size"))
        return cls(
            broadcast_if_small(cells, stats["bytes"]),
            outline,
            places,
            size_map,
            metric,
            k,
        )

    def sizes_at(self, lat: str, lon: str) -> str:
        """Return a SQL expression for the possible cell sizes at a valid point, usually just one."""
        masks, mask_indices = np.unique(self.size_map, return_inverse=True)
        size_lists = (
            ", ".join(
                f"{_MIN_CELL_DEGREES * 2**bit}D" for bit in range(32) if mask >> bit & 1
            )
            for mask in masks
        )
        index_byte = f"substr(X'{mask_indices.astype(np.uint8).tobytes().hex()}', {_square_id(lat, lon)} + 1, 1)"
        return f"array({', '.join(f'array({sizes})' for sizes in size_lists)})[ascii(string({index_byte}))]"


def _square_id(lat: str, lon: str) -> str:
    row, column = (
        f"int(({axis}) / {_SQUARE_DEGREES})" for axis in (f"{lat} + 90", f"{lon} + 180")
    )
    return f"{row} * {_SQUARE_GRID_SHAPE[1]} + {column}"


def build_place_index(
    places: DataFrame,
    metric: Metric = PLANAR,
    k: int = 1,
    only_for: str | None = None,
    tolerance_degrees: float = 0.0,
    list_limit: int = LIST_LIMIT,
) -> PlaceIndex:
    """Build an index from ``place_id``, ``plat``, ``plon`` and any columns lookups should return.

    Lookups are exact by default. Two options reduce more cells to a single candidate, which skips
    the distance calculation: ``only_for`` names the only column that must be exact, and
    ``tolerance_degrees`` accepts a place up to that much farther away than the nearest.
    """
    if k > 1 and (only_for or tolerance_degrees):
        raise ValueError(
            "only_for and tolerance_degrees apply to the single nearest place"
        )
    place_count, place_bytes = places.agg(count("*"), total_bytes(places)).first()
    pruner = partial(_make_knn_pruner, metric.embed, k, only_for, tolerance_degrees)
    rule = PruningRule(pruner, _MIN_CELL_DEGREES, short_list=20 + 4 * k)
    candidates = places.select(
        *dict.fromkeys(["place_id", "plat", "plon", only_for or "place_id"])
    )
    cells = build_grid(candidates, place_count, rule, list_limit).selectExpr(
        "south",
        "west",
        "size",
        "places.place_id AS place_ids",
        "places.plat AS plats",
        "places.plon AS plons",
    )
    return PlaceIndex.over(cells, broadcast_if_small(places, place_bytes), metric, k)


def build_country_index(gazetteer: DataFrame) -> PlaceIndex:
    """Build an index of the nearest place's country, using planar distance in degrees."""
    places = gazetteer.select("place_id", "plat", "plon", "country_code")
    return build_place_index(places, PLANAR, only_for="country_code")


def _make_knn_pruner(
    embed: Embedding,
    k: int,
    only_for: str | None,
    tolerance: float,
    places: pa.StructArray,
    whole: bool,
) -> Callable[[Cells], np.ndarray]:
    """Return a pruner that drops a place if ``k`` others are closer everywhere in the cell.

    Candidates are compared with the places nearest the centre c. Place q is closer than place p
    everywhere within r of c if their bisector passes outside that ball, that is if
    |c-p|^2 - |c-q|^2 > 2r|p-q|.
    """
    coords = pd.DataFrame({axis: places.field(axis) for axis in ("plat", "plon")})
    in_first_k_at_location = coords.groupby(["plat", "plon"]).cumcount().to_numpy() < k
    embedded = embed(coords.plat.to_numpy(), coords.plon.to_numpy())
    labels = (
        places.field(only_for).dictionary_encode("encode").indices if only_for else None
    )

    def prune(cells: Cells) -> np.ndarray:
        diagonal = cells.size * math.sqrt(2)
        points = embedded.take(cells.members, axis=1)
        centre_dist_sq = np.square(points - cells.each(embed(*cells.centres()))).sum(
            axis=0
        )
        remaining_dist_sq = centre_dist_sq.copy()
        indices = np.arange(len(centre_dist_sq))
        keep_mask = np.zeros(len(indices), bool)
        for _ in range(k):
            is_min = remaining_dist_sq == cells.each(
                cells.reduce(np.minimum, remaining_dist_sq)
            )
            nearest_idx = cells.reduce(
                np.minimum, np.where(is_min, indices, len(indices))
            )
            remaining_dist_sq[nearest_idx] = np.inf
            pair_dist = np.sqrt(
                np.square(points - cells.each(points[:, nearest_idx])).sum(axis=0)
            )
            keep_mask |= (
                centre_dist_sq - cells.each(centre_dist_sq[nearest_idx])
                <= diagonal * pair_dist + 1e-9
            )
        keep_mask &= in_first_k_at_location[cells.members]
        if not whole:
            return keep_mask
        # Using the place nearest the centre gives a distance error of at most the cell diagonal.
        is_ambiguous = np.full(len(nearest_idx), diagonal > tolerance)
        if labels is not None:
            member_labels = labels.to_numpy()[cells.members]
            is_ambiguous &= cells.reduce(
                np.logical_or,
                keep_mask & (member_labels != cells.each(member_labels[nearest_idx])),
            )
        keep_mask &= cells.each(is_ambiguous)
        keep_mask[nearest_idx] = True
        return keep_mask

    return prune
