"""Geocoding lookups precomputed from the gazetteer and persisted for later runs."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from seismolake import storage
from seismolake.functions.geo import planar_degrees
from seismolake.layout import Layer
from seismolake.operators.place_grid import LIST_LIMIT, Cells, PruningRule, build_grid
from seismolake.operators.place_index import (
    PlaceIndex,
    build_country_index,
    build_place_index,
)
from seismolake.operators.sizing import broadcast_if_small
from seismolake.sinks.files import replace_layer
from seismolake.sources.layers import read_layer

_PLACE_COLUMNS = ("place_id", "country_code", "plat", "plon")
_PLACE_SCHEMA = "place_id bigint, country_code string, plat double, plon double"
_CELL_TABLE_SCHEMA = (
    "cell_lat int, cell_lon int, place_id bigint, country_code string, distance_deg double, "
    f"candidate_count bigint, single_country boolean, candidates array<struct<{_PLACE_SCHEMA}>>"
)
_INDEX_CELLS_SCHEMA = (
    "south double, west double, size double, "
    "place_ids array<bigint>, plats array<double>, plons array<double>"
)


def _make_diagonal_pruner(
    places: pa.StructArray, _whole: bool
) -> Callable[[Cells], np.ndarray]:
    """Build a pruner that filters candidate places by their distance to the cell centre.

    A place is kept if its distance exceeds the minimum by at most one cell diagonal. By the
    triangle inequality, a cell's candidates are a superset of those of any subcell.
    """
    plat = places.field("plat").to_numpy()
    plon = places.field("plon").to_numpy()

    def prune(cells: Cells) -> np.ndarray:
        lat, lon = map(cells.each, cells.centres())
        dlat = lat - plat[cells.members]
        dlon = lon - plon[cells.members]
        distance = np.sqrt(dlat * dlat + dlon * dlon)
        min_distance = cells.reduce(np.minimum, distance)
        return distance <= cells.each(min_distance) + cells.size * math.sqrt(2)

    return prune


def save_cell_table(
    gazetteer: DataFrame, path: str, list_limit: int = LIST_LIMIT
) -> Layer:
    """Write one row per cell of a global one-degree grid, overwriting any existing table.

    Each row holds the place nearest the cell centre, in planar degrees, and the nearest-neighbour
    ``candidates`` for any point in the cell. If all candidates share a country, country lookups in
    that cell need no distance calculation.
    """
    rule = PruningRule(_make_diagonal_pruner, smallest_degrees=1.0)
    grid = build_grid(
        gazetteer.select(*_PLACE_COLUMNS), gazetteer.count(), rule, list_limit
    )
    centre = col("south") + 0.5, col("west") + 0.5
    distances = transform(
        "places", lambda p: planar_degrees(*centre, p["plat"], p["plon"])
    )
    # Candidates are sorted by ID, so taking the first minimum breaks ties by lowest ID.
    nearest = "places[int(array_position(distances, array_min(distances))) - 1]"
    table = grid.withColumn("distances", distances).selectExpr(
        "int(south) AS cell_lat",
        "int(west) AS cell_lon",
        f"{nearest}.place_id AS place_id",
        f"{nearest}.country_code AS country_code",
        "array_min(distances) AS distance_deg",
        "bigint(size(places)) AS candidate_count",
        "array_min(places.country_code) = array_max(places.country_code) AS single_country",
        "places AS candidates",
    )
    layer = Layer(path, _CELL_TABLE_SCHEMA)
    replace_layer(table, layer)
    return layer


def _geocoder_layers(path: str) -> tuple[Layer, Layer]:
    return Layer(f"{path}/cells", _INDEX_CELLS_SCHEMA), Layer(
        f"{path}/places", _PLACE_SCHEMA
    )


def _save_index(index: PlaceIndex, path: str) -> None:
    for df, layer in zip((index.cells, index.places), _geocoder_layers(path)):
        replace_layer(df, layer)


def save_geocoder(
    gazetteer: DataFrame, path: str, tolerance_degrees: float = 0.0
) -> None:
    """Save a planar nearest-neighbour index with distance error at most ``tolerance_degrees``."""
    places = gazetteer.select(*_PLACE_COLUMNS)
    _save_index(build_place_index(places, tolerance_degrees=tolerance_degrees), path)


def load_geocoder(spark: SparkSession, path: str) -> PlaceIndex:
    """Load an index written by ``save_geocoder``."""
    cells, places = (read_layer(spark, layer) for layer in _geocoder_layers(path))
    return PlaceIndex.over(cells, broadcast_if_small(places))


@dataclass(frozen=True)
class CountryLookup:
    """A saved country index and the version (``edition``) of its source gazetteer."""

    edition: str
    countries: PlaceIndex


def fingerprint_gazetteer(gazetteer: DataFrame) -> str:
    """Return a content fingerprint made of the gazetteer's row count and checksum."""
    checksum = f"hex(nvl(bit_xor(xxhash64({', '.join(_PLACE_COLUMNS)})), 0))"
    return gazetteer.selectExpr(f"count(*) || '-' || {checksum}").first()[0]


def load_country_lookup(spark: SparkSession, path: str) -> CountryLookup:
    """Load the current version of a saved country lookup."""
    version = storage.read_latest_marker(spark, f"{path}/_current")
    if version is None:
        raise FileNotFoundError(f"no country lookup has been saved at {path}")
    return CountryLookup(version, load_geocoder(spark, f"{path}/{version}"))


def refresh_country_lookup(gazetteer: DataFrame, path: str) -> CountryLookup:
    """Load the country lookup, rebuilding it first if it is missing or the gazetteer has changed.

    A version becomes current only after it is fully written. An empty gazetteer yields a lookup
    that assigns no country to any event.
    """
    spark = gazetteer.sparkSession
    version = fingerprint_gazetteer(gazetteer)
    if storage.read_latest_marker(spark, f"{path}/_current") != version:
        if not gazetteer.isEmpty():
            _save_index(build_country_index(gazetteer), f"{path}/{version}")
        storage.write_versioned_marker(spark, f"{path}/_current", version)
    return load_country_lookup(spark, path)
