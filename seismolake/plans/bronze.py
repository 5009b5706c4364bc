"""The bronze stage: store raw feed responses so that any run can be audited and replayed."""

import posixpath
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length

from seismolake import storage
from seismolake.functions.json_text import feature_fields, payload_features
from seismolake.layout import CuratedLake, Layer, validate_run_dates, in_runs
from seismolake.operators.payloads import (
    explode_features,
    is_usable,
    validate_responses,
    payloads_to_records,
)
from seismolake.sinks.runs import (
    FileLayout,
    WrittenRuns,
    for_each_run,
    run_summary,
    write_runs,
)
from seismolake.sources.layers import read_runs


@dataclass(frozen=True)
class LandingResult:
    """Outputs of the bronze stage."""

    payloads: WrittenRuns
    features: WrittenRuns
    rejected: WrittenRuns


def cache_validated_responses(
    responses: DataFrame, run_date_col: str, run_dates: Iterable[date]
) -> AbstractContextManager[DataFrame]:
    """Validate the responses whose ``run_date_col`` is in ``run_dates``.

    The result is cached for a ``with`` block, so writes inside it share one scan and one parse.
    """
    dated_responses = responses.withColumn("run_date", col(run_date_col))
    return storage.cached(
        validate_responses(dated_responses.filter(in_runs(run_dates)))
    )


def write_payloads(
    validated_responses: DataFrame, layer: Layer, run_dates: Iterable[date]
) -> WrittenRuns:
    """Archive the usable response bodies unchanged."""
    return write_runs(
        validated_responses.filter(is_usable()), layer, run_dates, keep_empty=False
    )


def write_rejected(
    validated_responses: DataFrame, layer: Layer, run_dates: Iterable[date]
) -> WrittenRuns:
    """Quarantine unusable responses with their rejection reason."""
    return write_runs(
        validated_responses.filter(~is_usable()), layer, run_dates, keep_empty=False
    )


def with_features(payloads: DataFrame) -> DataFrame:
    """Add a ``features`` array of single-line JSON strings. The bodies must be known to be usable."""
    return payloads.withColumn("features", payload_features(col("body")))


def write_features(
    spark: SparkSession, payloads: WrittenRuns, layer: Layer
) -> WrittenRuns:
    """Write the features of archived runs as JSON Lines, preserving unknown fields."""
    lines = explode_features(with_features(payloads.read(spark)), "run_date")
    return write_runs(lines, layer, payloads.run_dates, FileLayout.AS_THEY_ARE)


def write_records(
    spark: SparkSession, payloads: WrittenRuns, layer: Layer
) -> WrittenRuns:
    """Write the features of archived runs as typed records for streaming and analytics jobs."""
    records = payloads_to_records(payloads.read(spark))
    return write_runs(records, layer, payloads.run_dates, FileLayout.AS_THEY_ARE)


def land_bronze(
    responses: DataFrame,
    lake: CuratedLake,
    run_dates: Iterable[date],
    typed: bool = False,
) -> LandingResult:
    """Overwrite the given runs' payload archive, rejected responses and features.

    Features are read from the archive and written as JSON Lines, or as records if ``typed`` is set.
    """
    spark = responses.sparkSession
    runs = validate_run_dates(run_dates)
    with cache_validated_responses(
        responses, "start_date", runs
    ) as validated_responses:
        payloads = write_payloads(validated_responses, lake.payloads, runs)
        rejected = write_rejected(validated_responses, lake.rejected, runs)
    write_fn, layer = (
        (write_records, lake.records) if typed else (write_features, lake.features)
    )
    return LandingResult(payloads, write_fn(spark, payloads, layer), rejected)


def copy_to_dated_paths(
    spark: SparkSession, features: WrittenRuns, path_template: str
) -> None:
    """Copy each run's feature lines to the dated path that legacy consumers expect.

    One job writes all runs that have not been copied yet, so a multi-year backfill is a single
    scan. Each run that is empty or overwrites an existing copy needs a separate job.
    """
    paths = {run: path_template.format(run_date=run) for run in features.run_dates}
    new_runs = [
        run for run in features.filled_runs if not storage.exists(spark, paths[run])
    ]
    if new_runs:
        with storage.staging_folder(
            spark, posixpath.dirname(paths[new_runs[0]]) or "."
        ) as staging_path:
            staging_layer = replace(features.layer, path=staging_path)
            write_runs(
                read_runs(spark, features.layer, new_runs),
                staging_layer,
                new_runs,
                FileLayout.AS_THEY_ARE,
            )
            for run in new_runs:
                storage.move_folder(spark, staging_layer.run_path(run), paths[run])

    def overwrite_run(run: date) -> None:
        spark.read.text(features.layer.run_path(run)).write.mode("overwrite").text(
            paths[run]
        )

    for_each_run(overwrite_run, paths.keys() - new_runs)


def build_landing_report(spark: SparkSession, landing: LandingResult) -> DataFrame:
    """Count payloads, bytes, features, distinct ids and rejections in each landed run's files."""

    def group_by_run(written_runs: WrittenRuns) -> GroupedData:
        return written_runs.read(spark).groupBy("run_date")

    payload_stats = group_by_run(landing.payloads).agg(
        count("*").alias("payload_count"),
        F.sum(octet_length("body")).alias("payload_bytes"),
    )
    feature_stats = group_by_run(landing.features).agg(
        count("*").alias("feature_count"),
        count_distinct(feature_fields(col("line_text"))["id"]).alias("distinct_ids"),
    )
    return (
        run_summary(spark, rejected_count=landing.rejected)
        .join(payload_stats, "run_date", "left")
        .join(feature_stats, "run_date", "left")
        .select(
            *payload_stats.columns, "feature_count", "distinct_ids", "rejected_count"
        )
        .fillna(0)
    )
