"""Queries for monitoring feed health and event revisions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismolake.analytics import coverage, history, identity, quality, sketches
from seismolake.layout import collect_run_dates
from seismolake.operators.requests import resolve_requests
from seismolake.plans.catalog import save_versions
from seismolake.queries import inputs
from seismolake.sources.layers import read_layer
from seismolake.sources.tables import read_table
from seismolake.storage import scratch_folder

_AUDIT_DATES = (date(2024, 1, 31), date(2024, 2, 12), date(2024, 2, 29))


def payload_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each response's JSON shape and whether its declared feature count is correct."""
    return quality.audit_payloads(inputs.responses(spark, tables))


def feed_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile missing, invalid and redelivered values per run and network."""
    return quality.profile_quality(inputs.reports(spark, tables))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each property name and JSON type seen in the feed, with its first and last run."""
    return quality.schema_drift(inputs.lines(spark, tables))


def sig_class_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each feature's significance class under both threshold rules."""
    return quality.compare_class_rules(inputs.lines(spark, tables))


def variant_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the three jobs' daily counts against the distinct current events."""
    return quality.reconcile_variants(inputs.reports(spark, tables))


def run_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most recent silver events of each run."""
    return quality.preview_runs(inputs.reports(spark, tables))


def feed_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date ranges not covered by any successful fetch."""
    return coverage.coverage_gaps(inputs.responses(spark, tables))


def lookback_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fraction of final revisions captured by 1- to 30-day lookbacks, per network."""
    return coverage.lookback_capture_rates(inputs.events(spark, tables))


def request_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each scheduled request's date window and its count of matching events."""
    requests = resolve_requests(read_table(spark, tables, "feed_requests"))
    return coverage.window_counts(requests, inputs.events(spark, tables))


def run_change_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count new, revised, unchanged and stale events per run."""
    return history.run_changes(inputs.reports(spark, tables))


def revision_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the table of event versions and their validity intervals."""
    versions = save_versions(
        inputs.reports(spark, tables), scratch_folder(spark, "versions")
    )
    return read_layer(spark, versions)


def catalog_as_of(
    spark: SparkSession, tables: str, as_of_dates: Sequence[date] = _AUDIT_DATES
) -> DataFrame:
    """Return a point-in-time snapshot of the catalogue after each given run date."""
    return history.snapshots_as_of(inputs.reports(spark, tables), as_of_dates)


def revision_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Return the change in magnitude, epicentre and class for each revised event."""
    return history.drift(inputs.reports(spark, tables))


def kpi_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Return the KPI counts restated by revisions."""
    return history.restated_kpis(
        inputs.reports(spark, tables), inputs.countries(spark, tables)
    )


def event_alias_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Map each event id to its group of aliases linked by the feed."""
    return identity.alias_groups(inputs.reports(spark, tables))


def cross_network_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find events also reported by another network within 16 seconds and 100 km."""
    return identity.network_duplicates(inputs.events(spark, tables))


def approx_distinct_events(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each network's distinct id count per run and over 30 days from stored sketches."""
    reports = inputs.reports(spark, tables)
    written_runs = sketches.save_id_sketches(
        reports, scratch_folder(spark, "sketches"), collect_run_dates(reports)
    )
    return sketches.distinct_events_per_run(read_layer(spark, written_runs.layer))


def frequent_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the regions that appear in at least one percent of all delivered records."""
    return sketches.find_frequent_regions(inputs.reports(spark, tables))
