"""Queries for dashboards, bulletins and maps."""

from pyspark.sql import DataFrame, SparkSession

from seismolake.analytics import dashboards, places, sketches
from seismolake.operators import rollups
from seismolake.operators.flatten import flatten_basic
from seismolake.operators.nearest import nearest_place
from seismolake.plans import lookups
from seismolake.queries import inputs
from seismolake.sources.layers import read_layer
from seismolake.storage import scratch_folder


def daily_magnitude_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily counts and magnitude statistics for uncleaned reports, sorted by date."""
    return rollups.sort_by_date(
        rollups.daily_rollup(flatten_basic(inputs.reports(spark, tables)))
    )


def top_kpi_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 (day, country, class) groups by event count."""
    return dashboards.top_groups_by_count(inputs.enriched_events(spark, tables))


def kpi_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate events by month, country and class, with all subtotals and the grand total."""
    return dashboards.subtotals(inputs.enriched_events(spark, tables))


def rolling_country_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily event counts per country with 7-day and 30-day rolling windows."""
    return dashboards.rolling_activity(inputs.enriched_events(spark, tables))


def strongest_events_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five strongest events per country and month."""
    return dashboards.strongest_events(inputs.enriched_events(spark, tables))


def map_grid_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count events per map cell at four zoom levels."""
    return dashboards.map_cells(inputs.events(spark, tables))


def activity_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find cells and days whose activity reaches ten times the preceding month's daily baseline."""
    return dashboards.detect_spikes(inputs.events(spark, tables))


def dashboard_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a weighted stratified sample of up to 200 events per network and class."""
    return dashboards.stratified_sample(inputs.events(spark, tables))


def magnitude_quantiles_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median, 95th and 99th percentile of magnitude per country."""
    events = inputs.enriched_events(spark, tables)
    return rollups.magnitude_quantile(
        events, ["country_code"], (50, 95, 99), exact=True
    )


def approx_magnitude_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate magnitude quantiles from sketches, per network and month and across all months."""
    return sketches.monthly_quantiles(inputs.events(spark, tables))


def nearest_towns(spark: SparkSession, tables: str) -> DataFrame:
    """Find the three nearest towns for each event."""
    return places.find_nearest_towns(
        inputs.events(spark, tables), inputs.gazetteer(spark, tables)
    )


def place_text_check(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each event's place text and compute the actual distance to the named town."""
    return places.check_place_text(
        inputs.events(spark, tables), inputs.gazetteer(spark, tables)
    )


def population_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the places and population near each event of magnitude 4.5 or higher."""
    return places.exposure(
        inputs.events(spark, tables), inputs.gazetteer(spark, tables)
    )


def place_event_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each town's history of events within 100 km."""
    return places.town_histories(
        inputs.events(spark, tables), inputs.gazetteer(spark, tables)
    )


def place_lookup_table(spark: SparkSession, tables: str) -> DataFrame:
    """Save and return a lookup table of the nearest place and country per one-degree cell."""
    layer = lookups.save_cell_table(
        inputs.gazetteer(spark, tables), scratch_folder(spark, "cells")
    )
    return read_layer(spark, layer).drop("candidates")


def geocode_by_lookup(
    spark: SparkSession, tables: str, tolerance_degrees: float = 0.4
) -> DataFrame:
    """Reverse geocode each event to a place and country using a saved approximate index."""
    path = scratch_folder(spark, "geocoder")
    lookups.save_geocoder(inputs.gazetteer(spark, tables), path, tolerance_degrees)
    geocoded = nearest_place(
        inputs.events(spark, tables), lookups.load_geocoder(spark, path)
    )
    return geocoded.selectExpr(
        "event_id",
        "longitude",
        "latitude",
        "place_id",
        "country_code",
        "distance AS distance_deg",
    )
