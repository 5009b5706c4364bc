"""Queries that run individual pipeline steps on full tables to inspect their output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode

from seismolake.functions.json_text import feature_fields
from seismolake.functions.significance import normalize_class
from seismolake.layout import collect_run_dates
from seismolake.operators import filters, flatten, nearest, payloads, rollups
from seismolake.operators.enrich import enrich
from seismolake.operators.place_index import build_place_index
from seismolake.operators.ranking import preview
from seismolake.operators.revisions import latest_events_per_run
from seismolake.plans.basic import run_basic
from seismolake.queries import inputs
from seismolake.storage import scratch_folder

_REPORT_COLUMNS = (
    "event_id",
    "time_ms",
    "updated_ms",
    "longitude",
    "latitude",
    "depth_km",
    "mag",
    "sig",
)


def validated_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each response's payload shape and its rejection reason, if any."""
    parsed_df = payloads.parse_payloads(inputs.responses(spark, tables))
    return parsed_df.select("response_id", "shape", "rejection")


def response_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Explode valid responses into one JSON line per feature."""
    parsed_df = payloads.parse_payloads(inputs.responses(spark, tables))
    return payloads.explode_features(parsed_df, "response_id")


def features_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Count features per date window, including those in rejected responses."""
    parsed_df = payloads.parse_payloads(inputs.responses(spark, tables))
    feature_count = F.sum(payloads.count_features()).alias("feature_count")
    return parsed_df.groupBy("start_date", "end_date").agg(feature_count)


def typed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each parseable bronze line with typed numeric columns."""
    features = payloads.parse_features(inputs.lines(spark, tables))
    return flatten.flatten(features).select("line_id", *_REPORT_COLUMNS)


def basic_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten all records to the basic silver schema."""
    return flatten.flatten_basic(inputs.reports(spark, tables))


def curated_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten all records to the curated silver schema, without filtering."""
    return flatten.flatten_curated(inputs.reports(spark, tables))


def legacy_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten all records to the append-only silver schema."""
    return flatten.flatten_legacy(inputs.reports(spark, tables))


def legacy_rows_since(
    spark: SparkSession, tables: str, start: date = date(2024, 2, 12)
) -> DataFrame:
    """Return the append-only rows that a run with the given start date copies to gold."""
    return filters.filter_since(legacy_rows(spark, tables), start)


def reports_with_valid_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the reports that have an id and a valid event time."""
    return filters.filter_valid_keys(inputs.reports(spark, tables)).select(
        "record_id", *_REPORT_COLUMNS
    )


def reports_with_valid_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the reports whose latitude and longitude are within valid ranges."""
    return filters.filter_valid_coordinates(inputs.reports(spark, tables)).select(
        "record_id", *_REPORT_COLUMNS
    )


def reports_in_lookback(
    spark: SparkSession,
    tables: str,
    today: date = date(2024, 3, 1),
    lookback_days: int = 30,
) -> DataFrame:
    """Return the reports within the lookback window of a fetch made on ``today``."""
    window = filters.DateWindow.resolve(today, lookback_days=lookback_days)
    return filters.filter_in_window(inputs.reports(spark, tables), window).select(
        "record_id", *_REPORT_COLUMNS
    )


def strong_reports(spark: SparkSession, tables: str, floor: float = 2.5) -> DataFrame:
    """Return the reports that pass the minimum magnitude filter."""
    return filters.min_magnitude(inputs.reports(spark, tables), floor).select(
        "record_id", *_REPORT_COLUMNS
    )


def current_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest valid revision of each event."""
    return inputs.events(spark, tables).select("record_id", *_REPORT_COLUMNS)


def latest_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most recent events in the catalogue."""
    return preview(current_catalogue(spark, tables), [desc("time_ms"), "event_id"])


def event_places(spark: SparkSession, tables: str) -> DataFrame:
    """Return each event's nearest place by planar distance in degrees."""
    places = inputs.gazetteer(spark, tables).select(
        "place_id", "plat", "plon", "place_name"
    )
    geocoded_df = nearest.nearest_place(
        inputs.events(spark, tables), build_place_index(places)
    )
    return geocoded_df.selectExpr(
        "event_id", "place_id", "place_name", "distance AS distance_deg"
    )


def report_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's country code, or null if its coordinates are missing or invalid."""
    geocoded_df = nearest.with_country(
        inputs.reports(spark, tables), inputs.countries(spark, tables)
    )
    return geocoded_df.select("record_id", "country_code")


def line_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Look up each parseable bronze line's country from its raw coordinate strings."""
    coordinates = feature_fields(col("line_text"))["geometry"]["coordinates"]
    raw_df = payloads.filter_json_objects(inputs.lines(spark, tables)).select(
        "line_id", explode(array(coordinates)).alias("position")
    )
    raw_df = raw_df.selectExpr(
        "line_id", "get(position, 0) AS longitude", "get(position, 1) AS latitude"
    )
    geocoded_df = nearest.with_country_lenient(raw_df, inputs.countries(spark, tables))
    return geocoded_df.select("line_id", "country_code")


def run_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's KPIs directly from the records, without writing any layer."""
    silver_df = flatten.flatten_curated(
        latest_events_per_run(inputs.reports(spark, tables))
    )
    return rollups.kpi_rollup(
        enrich(silver_df, inputs.countries(spark, tables)), ["run_date"]
    )


def network_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact 95th percentile of magnitude per network."""
    return rollups.magnitude_quantile(inputs.events(spark, tables), ["net"], exact=True)


def catalogue_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the catalogue's low, medium and high significance events per country."""
    return rollups.class_counts(inputs.enriched_events(spark, tables))


def archive_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each class label in the archive with its normalized form and row count."""
    normalized_class = normalize_class(col("sig_class")).alias("uniform_class")
    by_label = inputs.archive(spark, tables).groupBy("sig_class")
    return by_label.agg(normalized_class, count("*").alias("row_count"))


def basic_run_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the basic job and return its bronze, silver and gold row counts per run."""
    responses = inputs.responses(spark, tables)
    result = run_basic(
        responses,
        scratch_folder(spark, "basic"),
        collect_run_dates(responses, "end_date"),
    )
    return result.summary(spark)
