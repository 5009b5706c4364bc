"""Geospatial distance and coordinate functions. Coordinates are in degrees, latitude first."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    floor,
    hypot,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges, inclusive."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def planar_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the Euclidean distance in degrees, without wrapping at the antimeridian."""
    dlat, dlon = lat1 - lat2, lon1 - lon2
    return sqrt(dlat * dlat + dlon * dlon)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance. Longitudes 180 and -180 give exactly the same result."""
    lon1, lon2 = (when(lon == 180, -180.0).otherwise(lon) for lon in (lon1, lon2))
    dlon = F.abs(lon1 - lon2)
    lat_term = F.pow(sin(radians(lat1 - lat2) / 2), 2)
    lon_term = F.pow(sin(radians(least(dlon, 360 - dlon)) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    # For antipodal points, rounding error can push the argument just outside the domain of asin.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def unit_vector(lat: Column, lon: Column) -> Column:
    """Return a position as a struct ``x, y, z`` on the unit sphere."""
    lat, lon = radians(lat), radians(lon)
    return struct(
        (cos(lat) * cos(lon)).alias("x"),
        (cos(lat) * sin(lon)).alias("y"),
        sin(lat).alias("z"),
    )


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector, which need not be normalized, to latitude and longitude."""
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def degree_cell(lat: Column, lon: Column) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the south-west corner of the one-degree cell."""
    return [
        floor(lat).cast("int").alias("cell_lat"),
        floor(lon).cast("int").alias("cell_lon"),
    ]


def epicentre_columns() -> tuple[Column, Column]:
    """Return the ``latitude`` and ``longitude`` columns, to pass to the functions above."""
    return col("latitude"), col("longitude")
