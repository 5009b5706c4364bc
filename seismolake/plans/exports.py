"""Catalogue exports for consumers outside Spark. Each export overwrites the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from seismolake import schemas
from seismolake.functions.json_text import feature_to_json
from seismolake.layout import Layer
from seismolake.operators.filters import DateWindow, filter_in_window, min_magnitude
from seismolake.operators.flatten import curated_date, flatten
from seismolake.operators.payloads import with_feature
from seismolake.operators.rollups import KPI_KEYS, kpi_rollup
from seismolake.sinks.files import export_report, replace_layer
from seismolake.sources.layers import read_layer

_FEATURE_SQL = """struct(
    'Feature' AS type,
    event_id AS id,
    struct('Point' AS type, array(longitude, latitude, depth_km) AS coordinates) AS geometry,
    struct(
        time_ms AS time, updated_ms AS updated, mag, mag_type AS magType, sig, place, title, url
    ) AS properties
)"""


def export_kpis(enriched_events: DataFrame, path: str) -> Layer:
    """Write the KPIs of a whole catalogue as one CSV file."""
    layer = Layer(path, schemas.KPIS, "csv")
    kpis = kpi_rollup(enriched_events.withColumn("event_date", curated_date()))
    export_report(kpis, layer, KPI_KEYS)
    return layer


def export_geojson(
    events: DataFrame, path: str, window: DateWindow, floor: float | None = None
) -> Layer:
    """Write events as GeoJSON features in JSON Lines, filtered by window and minimum magnitude."""
    layer = Layer(path, "feature_json string", "text")
    filtered_events = min_magnitude(filter_in_window(events, window), floor)
    replace_layer(
        filtered_events.select(
            feature_to_json(expr(_FEATURE_SQL)).alias("feature_json")
        ),
        layer,
    )
    return layer


def read_geojson(spark: SparkSession, layer: Layer) -> DataFrame:
    """Read a GeoJSON export as reports, keeping each raw line in ``feature_json``."""
    return flatten(with_feature(read_layer(spark, layer), col("feature_json")))
