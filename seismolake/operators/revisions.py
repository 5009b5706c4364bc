"""Select among the revisions that the feed publishes for each event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, max_by, min_by, struct

from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.ranking import first_per_group

# Revisions are ranked by these columns, descending with nulls last. Records break ties on the
# record_id assigned at landing. JSON features have no record_id, so they break ties on content.
RECORD_PRECEDENCE = ("updated_ms", "record_id")
CONTENT_PRECEDENCE = (
    "updated_ms",
    "time_ms",
    "longitude",
    "latitude",
    "sig",
    "mag",
    "depth_km",
    "title",
    "place",
    "mag_type",
)


def latest_revision(
    reports: DataFrame,
    keys: Sequence[str] = ("event_id",),
    precedence: Sequence[str] = RECORD_PRECEDENCE,
) -> DataFrame:
    """Deduplicate reports by key, keeping the one with the highest precedence."""
    return first_per_group(
        reports, keys, [desc_nulls_last(name) for name in precedence]
    )


def revision_struct(*columns: str) -> Column:
    """Build a struct with the precedence columns first, so its ``max`` is the latest revision."""
    return struct(*RECORD_PRECEDENCE, *columns)


def current_events(reports: DataFrame) -> DataFrame:
    """Return the *catalogue*: the latest valid revision of each event across all runs."""
    return latest_revision(filter_valid_reports(reports))


def latest_events_per_run(
    reports: DataFrame, precedence: Sequence[str] = RECORD_PRECEDENCE
) -> DataFrame:
    """Return the latest valid revision of each event within each run."""
    return latest_revision(
        filter_valid_reports(reports), ("run_date", "event_id"), precedence
    )


def first_and_latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` as structs from each event's ``first`` landed and ``latest`` valid reports."""
    return (
        filter_valid_reports(reports)
        .groupBy("event_id")
        .agg(
            min_by(struct(*columns), struct("run_date", "record_id")).alias("first"),
            max_by(struct(*columns), struct(*RECORD_PRECEDENCE)).alias("latest"),
        )
    )


def deduplicate_revisions(reports: DataFrame) -> DataFrame:
    """Return one valid report per event and ``updated_ms``, dropping rows where it is null."""
    dated_reports = filter_valid_reports(reports).filter(col("updated_ms").isNotNull())
    return latest_revision(dated_reports, ("event_id", "updated_ms"), ("record_id",))
