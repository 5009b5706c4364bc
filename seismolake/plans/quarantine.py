"""Quarantine and row count reconciliation for bronze records excluded from silver."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct, when

from seismolake import schemas
from seismolake.functions.geo import epicentre_columns, is_valid_coordinate
from seismolake.functions.times import is_valid_epoch_ms
from seismolake.layout import Layer, validate_run_dates, in_runs
from seismolake.operators.flatten import flatten
from seismolake.operators.revisions import latest_events_per_run
from seismolake.sinks.runs import WrittenRuns, write_runs
from seismolake.storage import materialize

_SCHEMA = f"{schemas.RECORDS}, reason string, rejected_rows bigint"


def quarantine_records(
    records: DataFrame, path: str, run_dates: Iterable[date]
) -> WrittenRuns:
    """Write each record with rows excluded from silver, in full, with its first rejection reason.

    Raises if any run's accepted and rejected row counts do not sum to its bronze row count.
    """
    runs = validate_run_dates(run_dates)
    records = records.filter(in_runs(runs))
    accepted = materialize(
        latest_events_per_run(flatten(records)).select("run_date", "record_id")
    )
    written = write_runs(
        _find_rejected_records(records, accepted),
        Layer(path, _SCHEMA),
        runs,
        keep_empty=False,
    )
    rejected = written.read(records.sparkSession)
    reconcile_row_counts(records, accepted, rejected)
    return written


def _find_rejected_records(records: DataFrame, accepted: DataFrame) -> DataFrame:
    # Duplicates of a record are identical, so partial aggregation merges them before the shuffle.
    deduplicated = records.groupBy("record_id").agg(
        first(struct(*records.columns)).alias("record"), count("*").alias("copies")
    )
    reports = flatten(
        deduplicated.select("*", "record.id", "record.geometry", "record.properties")
    )
    accepted_counts = accepted.selectExpr("record_id", "1 AS kept_rows")
    reason = (
        when(col("event_id").isNull(), "missing_id")
        .when(
            ~is_valid_coordinate(*epicentre_columns()).eqNullSafe(True),
            "bad_coordinates",
        )
        .when(~is_valid_epoch_ms(col("time_ms")).eqNullSafe(True), "bad_time")
        .when(col("kept_rows").isNull(), "superseded")
        .otherwise("redelivered")
    )
    return (
        reports.join(accepted_counts, "record_id", "left")
        .withColumn("reason", reason)
        .selectExpr("record.*", "reason", "copies - nvl(kept_rows, 0) AS rejected_rows")
        .filter("rejected_rows > 0")
    )


def reconcile_row_counts(
    bronze: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> None:
    """Raise unless each run's bronze row count equals its accepted count plus ``rejected_rows``."""
    signed_counts = (
        bronze.selectExpr("run_date", "1L AS rows")
        .union(accepted.selectExpr("run_date", "-1L"))
        .union(rejected.selectExpr("run_date", "-rejected_rows"))
    )
    mismatch = (
        signed_counts.groupBy("run_date")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows != 0")
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"{mismatch.rows} bronze rows of run {mismatch.run_date} are unaccounted for"
        )
