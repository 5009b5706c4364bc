"""Exact nearest-place joins, and the country lookup built on them.

Events are equi-joined to a ``PlaceIndex`` on cell id and compared only with that cell's candidate
places, entirely in the JVM. If the index is small enough to broadcast, events are not shuffled.
There is no distance limit, and ties are broken by the lowest ``place_id``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, zip_with

from seismolake.functions.geo import epicentre_columns
from seismolake.functions.numbers import to_number
from seismolake.operators.place_grid import ROOT_DEGREES
from seismolake.operators.place_index import PlaceIndex
from seismolake.operators.ranking import top_per_group


def _cell_id(lat: str, lon: str, size: str) -> str:
    """Return a SQL expression for a point's cell id. Ids are unique across cell sizes."""
    row = f"floor(({lat} + 90) / {size})"
    column = f"floor(({lon} + 180) / {size})"
    return f"shiftleft(bigint({ROOT_DEGREES}D / {size}), 40) + shiftleft({row}, 20) + {column}"


def _with_cell(df: DataFrame, index: PlaceIndex, lat: str, lon: str) -> DataFrame:
    """Join each row to its cell's candidates; ``place_ids`` is null for invalid coordinates."""
    # Each row probes every cell size used in its area, and exactly one probe matches the index.
    # Rows with invalid coordinates fall back to (0, 0) so that the inner join doesn't drop them.
    is_valid = f"abs({lat}) <= 90 AND abs({lon}) <= 180"
    coords = f"if({is_valid}, {lat}, 0)", f"if({is_valid}, {lon}, 0)"
    with_sizes = df.selectExpr("*", f"explode({index.sizes_at(*coords)}) AS cell_size")
    probes = with_sizes.selectExpr("*", f"{_cell_id(*coords, 'cell_size')} AS cell_id")

    join_key = f"{_cell_id('south', 'west', 'size')} AS cell_id"
    if index.outline is not None:
        probes = probes.join(index.outline.selectExpr(join_key), "cell_id", "left_semi")
    joined = probes.join(
        index.cells.selectExpr(join_key, "place_ids", "plats", "plons"), "cell_id"
    )
    return joined.withColumn("place_ids", expr(f"if({is_valid}, place_ids, NULL)"))


def _with_place_id(df: DataFrame, index: PlaceIndex, lat: str, lon: str) -> DataFrame:
    if not index.size_map.any():
        return df.withColumn("place_id", lit(None).cast("bigint"))
    distances = zip_with(
        "plats", "plons", partial(index.metric.distance, col(lat), col(lon))
    )
    # Candidates are sorted by id, so taking the first minimum breaks ties by lowest id.
    position = "nvl(array_position(distances, array_min(distances)), 1)"
    return (
        _with_cell(df, index, lat, lon)
        .withColumn("distances", when(expr("array_size(place_ids) > 1"), distances))
        .select(*df.columns, expr(f"place_ids[int({position}) - 1] AS place_id"))
    )


def _with_place_columns(df: DataFrame, places: DataFrame) -> DataFrame:
    place_cols = [name for name in places.columns if name != "place_id"]
    return df.join(places, "place_id", "left").select(*df.columns, *place_cols)


def nearest_place(df: DataFrame, index: PlaceIndex) -> DataFrame:
    """Add the columns of the place nearest each epicentre, and its ``distance``.

    They are null where the epicentre is missing or out of range. The row count is preserved.
    """
    matched = _with_place_id(df, index, "latitude", "longitude")
    distance = index.metric.distance(*epicentre_columns(), col("plat"), col("plon"))
    return _with_place_columns(matched, index.places).withColumn("distance", distance)


def nearest_places(df: DataFrame, index: PlaceIndex, key: str) -> DataFrame:
    """Return the ``index.k`` places nearest each epicentre. ``key`` must be unique per input row.

    The output has the key, a 1-based ``rank``, ``distance`` and the place columns.
    """
    distance = index.metric.distance(*epicentre_columns(), col("plat"), col("plon"))
    candidates = (
        _with_cell(df, index, "latitude", "longitude")
        .selectExpr("*", "posexplode(place_ids) AS (position, place_id)")
        .selectExpr("*", "plats[position] AS plat", "plons[position] AS plon")
        .select(key, "place_id", distance.alias("distance"))
    )
    ranked = top_per_group(candidates, [key], ["distance", "place_id"], index.k)
    return _with_place_columns(ranked, index.places)


def with_country(
    df: DataFrame,
    country_index: PlaceIndex,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Add the nearest place's ``country_code``; null for missing or out-of-range coordinates."""
    codes = country_index.places.select("place_id", "country_code")
    return _with_place_columns(_with_place_id(df, country_index, lat, lon), codes).drop(
        "place_id"
    )


def with_country_lenient(df: DataFrame, country_index: PlaceIndex) -> DataFrame:
    """Add ``country_code``, accepting string coordinates; unparseable values yield null."""
    parsed = dict(
        zip(("parsed_lat", "parsed_lon"), map(to_number, epicentre_columns()))
    )
    return with_country(df.withColumns(parsed), country_index, *parsed).drop(*parsed)
