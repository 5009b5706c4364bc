"""Flatten nested features into tabular rows.

``flatten`` produces *reports*: one flat row per ingested feature, with times still in epoch
milliseconds. The three silver schemas are projections of reports. They name the third coordinate
``depth_km``, ``elevation_km`` and ``elevation``; in all of them it is the depth, positive down.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, zeroifnull

from seismolake.functions.times import (
    truncate_to_second,
    event_date,
    millis_to_iso,
    millis_to_second_ts,
    millis_to_ts,
)

_COORDINATES = ("longitude", "latitude", "depth_km")

_REPORT_COLUMN_RENAMES = {
    "id": "event_id",
    "time": "time_ms",
    "updated": "updated_ms",
    "magtype": "mag_type",
    "type": "event_type",
}


def coordinate(index: int) -> Column:
    """Return one element of a feature's coordinates, or null if the array is null or too short."""
    return get("geometry.coordinates", index)


def flatten(features: DataFrame) -> DataFrame:
    """Flatten coordinates and properties into top-level columns. A null struct yields nulls."""
    coordinate_cols = (
        coordinate(index).alias(name) for index, name in enumerate(_COORDINATES)
    )
    flattened = features.select("*", *coordinate_cols, "properties.*").drop(
        "geometry", "properties"
    )
    return flattened.withColumnsRenamed(_REPORT_COLUMN_RENAMES)


def with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Add a constant ``run_date`` column."""
    return df.withColumn("run_date", lit(run_date))


def impute_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in the given numeric columns with 0."""
    return df.withColumns({name: zeroifnull(name) for name in columns})


def flatten_basic(reports: DataFrame) -> DataFrame:
    """Project reports to the basic silver schema, with the event time as an ISO string."""
    time_ms = col("time_ms")
    return reports.select(
        "event_id",
        millis_to_iso(time_ms).alias("event_time_utc"),
        event_date(time_ms).alias("event_date"),
        col("mag").alias("magnitude"),
        "place",
        "title",
        "url",
        *_COORDINATES,
        "run_date",
    )


def curated_date() -> Column:
    """Return a report's curated ``event_date``, derived from its time truncated to seconds."""
    return event_date(truncate_to_second(col("time_ms")))


def flatten_curated(reports: DataFrame) -> DataFrame:
    """Project reports to the curated silver schema, with second-precision timestamps."""
    return reports.select(
        "event_id",
        "longitude",
        "latitude",
        col("depth_km").alias("elevation_km"),
        "title",
        col("place").alias("place_description"),
        "sig",
        "mag",
        "mag_type",
        millis_to_second_ts(col("time_ms")).alias("event_ts"),
        millis_to_second_ts(col("updated_ms")).alias("updated_ts"),
        curated_date().alias("event_date"),
        "run_date",
    )


def flatten_legacy(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project reports to the append-only silver schema; null longitude, latitude or time is 0."""
    return impute_zero(reports, ["longitude", "latitude", "time_ms"]).select(
        col("event_id").alias("id"),
        "longitude",
        "latitude",
        col("depth_km").alias("elevation"),
        "title",
        col("place").alias("place_description"),
        col("sig").cast("bigint").alias("sig"),
        "mag",
        col("mag_type").alias("magtype"),
        millis_to_ts(col("time_ms")).alias("time"),
        millis_to_ts(col("updated_ms")).alias("updated"),
        *passthrough_cols,
    )
