"""Event change history across revisions and pipeline runs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from seismolake.functions.geo import great_circle_km
from seismolake.functions.significance import sig_class_left
from seismolake.functions.times import event_date
from seismolake.layout import validate_run_dates
from seismolake.operators.enrich import enrich
from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.ordered import with_range_slice, with_running_aggregates
from seismolake.operators.place_index import PlaceIndex
from seismolake.operators.revisions import (
    deduplicate_revisions,
    first_and_latest_reports,
    revision_struct,
)
from seismolake.operators.rollups import KPI_KEYS

# A revision creates a new version only if it changes at least one of these columns.
_VERSIONED_COLUMNS = ("time_ms", "longitude", "latitude", "depth_km", "mag", "sig")


def run_changes(reports: DataFrame) -> DataFrame:
    """Count each run's new, revised, unchanged and stale events relative to all earlier runs."""
    # Wrapping the version in a struct makes null sort first and compare equal to itself.
    # The result has one row per event id and run.
    versions = (
        filter_valid_reports(reports)
        .groupBy("event_id", "run_date")
        .agg(expr("struct(max(updated_ms) AS ms) AS version"))
    )
    event_window = Window.partitionBy("event_id").orderBy("run_date")
    max_prior_version = F.max("version").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_counts = (
        versions.withColumn("known", max_prior_version)
        .groupBy("run_date")
        .agg(
            expr("count_if(known IS NULL) AS new_count"),
            expr("count_if(version > known) AS revised_count"),
            expr("count_if(version = known) AS unchanged_count"),
            expr("count_if(version < known) AS stale_count"),
        )
    )
    return run_counts.withColumn(
        "catalog_size", F.sum("new_count").over(Window.orderBy("run_date"))
    )


def event_versions(reports: DataFrame) -> DataFrame:
    """Build each event's SCD Type 2 history, with validity intervals based on revision time."""
    keys, order_by = ["event_id"], ["updated_ms"]
    revisions = deduplicate_revisions(reports).select(
        *keys, *order_by, struct(*_VERSIONED_COLUMNS).alias("state")
    )
    sliced = with_range_slice(revisions, keys, order_by)
    with_previous = with_running_aggregates(
        sliced, keys, order_by, earlier_maxima={"last": struct(*order_by, "state")}
    )
    changes = with_previous.filter("state IS DISTINCT FROM last.state").drop("last")
    numbered = with_running_aggregates(changes, keys, order_by, {"number": lit(1)})
    # Bitwise NOT reverses the sort order, so the maximum identifies the next version's start time.
    next_start = {"next": bitwise_not("updated_ms")}
    versions = with_running_aggregates(
        numbered, keys, order_by, earlier_maxima=next_start, descending=True
    )
    return versions.selectExpr(
        "event_id",
        "int(number) AS version",
        "updated_ms AS valid_from_ms",
        "~next AS valid_to_ms",
        "state.*",
    )


def snapshots_as_of(reports: DataFrame, as_of_dates: Iterable[date]) -> DataFrame:
    """Build point-in-time catalogue snapshots for the given run dates in a single aggregation."""
    revision = revision_struct("time_ms", "mag", "sig")
    snapshots = [
        struct(
            lit(as_of).alias("as_of"),
            F.max(when(col("run_date") <= as_of, revision)).alias("known"),
        )
        for as_of in validate_run_dates(as_of_dates)
    ]
    if not snapshots:
        raise ValueError("at least one date is required")
    return (
        filter_valid_reports(reports)
        .groupBy("event_id")
        .agg(
            array(*snapshots).alias("snapshots"), F.max("updated_ms").alias("final_ms")
        )
        .select("event_id", "final_ms", inline("snapshots"))
        .filter("known IS NOT NULL")
        .selectExpr(
            "as_of",
            "event_id",
            "timestamp_millis(known.time_ms) AS event_ts",
            "known.updated_ms",
            "known.mag",
            "known.sig",
            "final_ms IS DISTINCT FROM known.updated_ms AS revised_later",
        )
    )


def drift(reports: DataFrame) -> DataFrame:
    """Measure how each revised event changed between its first and last revisions."""
    revision = struct("updated_ms", "latitude", "longitude", "mag", "sig")
    first_and_last = (
        deduplicate_revisions(reports)
        .groupBy("event_id")
        .agg(
            count("*").alias("revision_count"),
            F.min(revision).alias("first"),
            F.max(revision).alias("last"),
        )
    )
    coordinate_columns = (
        "first.latitude",
        "first.longitude",
        "last.latitude",
        "last.longitude",
    )
    return first_and_last.filter("revision_count >= 2").select(
        "event_id",
        "revision_count",
        try_subtract("last.updated_ms", "first.updated_ms").alias("settle_ms"),
        col("first.mag").alias("first_mag"),
        col("last.mag").alias("last_mag"),
        great_circle_km(*map(col, coordinate_columns)).alias("shift_km"),
        sig_class_left(col("first.sig")).alias("first_class"),
        sig_class_left(col("last.sig")).alias("last_class"),
    )


def restated_kpis(reports: DataFrame, countries: PlaceIndex) -> DataFrame:
    """Return KPI groups whose event count differs between first reports and current revisions."""
    first_and_latest = first_and_latest_reports(
        reports, "time_ms", "latitude", "longitude", "sig"
    )
    unpivoted = first_and_latest.selectExpr(
        "posexplode(array(first, latest)) AS (is_current, report)"
    )
    return (
        enrich(unpivoted.select("is_current", "report.*"), countries)
        .withColumn("event_date", event_date(col("time_ms")))
        .groupBy(*KPI_KEYS)
        .agg(
            expr("sum(1 - is_current) AS first_count"),
            expr("sum(is_current) AS current_count"),
        )
        .selectExpr("*", "current_count - first_count AS count_change")
        .filter("count_change != 0")
    )
