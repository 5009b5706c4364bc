"""Explicit schemas. Avoiding inference keeps columns stable for empty or malformed input."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

# Feature property names, as they appear in the feed, mapped to their data types.
PROPERTY_TYPES = {
    "mag": "double",
    "place": "string",
    "time": "bigint",
    "updated": "bigint",
    "url": "string",
    "felt": "int",
    "status": "string",
    "sig": "int",
    "net": "string",
    "ids": "string",
    "nst": "int",
    "rms": "double",
    "gap": "double",
    "magType": "string",
    "type": "string",
    "title": "string",
}

# The subset of properties read by the silver layer.
READ_PROPERTIES = ("time", "updated", "mag", "magType", "sig", "place", "title", "url")

# One row per attempt to fetch a date window from the feed.
RESPONSES = (
    "response_id bigint, request_id bigint, attempt int, start_date date, end_date date, "
    "fetched_at timestamp, http_status int, body string"
)

# One row per delivery of a feature, typed but not cleaned.
RECORDS = (
    "record_id bigint, run_date date, id string, "
    "geometry struct<type: string, coordinates: array<double>>, "
    "properties struct<"
    + ", ".join(
        f"{name.lower()}: {data_type}" for name, data_type in PROPERTY_TYPES.items()
    )
    + ">"
)

PAYLOADS = "response_id bigint, body string, run_date date"

REJECTED_RESPONSES = f"{RESPONSES}, rejection string, run_date date"

FEATURE_LINES = "line_text string, run_date date"

ARRAY_FILES = "file_text string, run_date date"

BASIC_SILVER = (
    "event_id string, event_time_utc string, event_date date, magnitude double, place string, "
    "title string, url string, longitude double, latitude double, depth_km double, run_date date"
)

BASIC_GOLD = (
    "run_date date, event_date date, quake_count bigint, "
    "max_magnitude double, avg_magnitude double, min_magnitude double"
)

CURATED_SILVER = (
    "event_id string, longitude double, latitude double, elevation_km double, title string, "
    "place_description string, sig int, mag double, mag_type string, event_ts timestamp, "
    "updated_ts timestamp, event_date date, run_date date"
)

CURATED_GOLD = f"{CURATED_SILVER}, country_code string, sig_class string"

KPIS = (
    "event_date date, country_code string, sig_class string, event_count bigint, "
    "avg_mag double, max_mag double, p95_mag double"
)

RUN_KPIS = f"run_date date, {KPIS}"

LEGACY_SILVER = (
    "id string, longitude double, latitude double, elevation double, title string, "
    "place_description string, sig bigint, mag double, magtype string, "
    "time timestamp, updated timestamp"
)

LEGACY_GOLD = f"{LEGACY_SILVER}, country_code string, sig_class string"


def feature_json(properties: Iterable[str]) -> str:
    """Build a JSON feature's DDL schema. Leaves are strings so a bad value cannot affect others."""
    geometry = "struct<type: string, coordinates: array<string>>"
    property_fields = ", ".join(f"{name}: string" for name in properties)
    return f"struct<id: string, geometry: {geometry}, properties: struct<{property_fields}>>"


def names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).names
