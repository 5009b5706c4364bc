"""The legacy append-only job, retained to populate its existing tables.

It performs no validation or deduplication and is not idempotent: a rerun appends the same rows.
Each run appends all silver rows later than its start date to gold, duplicating rows across runs.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    posexplode_outer,
    sequence,
    unix_millis,
    when,
)

from seismolake.functions.json_text import json_elements
from seismolake.functions.times import event_date
from seismolake.layout import LegacyLake, validate_run_dates, in_runs, collect_run_dates
from seismolake.operators.enrich import enrich
from seismolake.operators.filters import filter_since
from seismolake.operators.flatten import flatten, flatten_legacy, with_run_date
from seismolake.operators.payloads import is_usable, with_feature
from seismolake.operators.place_index import PlaceIndex
from seismolake.plans.bronze import (
    cache_validated_responses,
    with_features,
    write_rejected,
)
from seismolake.sinks.files import append_layer, replace_layer, write_feature_arrays
from seismolake.sinks.runs import WrittenRuns, write_runs
from seismolake.sources.layers import read_feature_arrays, read_layer, list_runs
from seismolake.storage import materialize


@dataclass(frozen=True)
class SilverLoadResult:
    """The rows appended by a silver load, including their ``run_date``, and the skipped files."""

    rows: DataFrame
    row_count: int
    unreadable: WrittenRuns


@dataclass(frozen=True)
class LegacyRuns:
    """Outputs and row counts of the append-only job."""

    arrays: WrittenRuns
    rejected: WrittenRuns
    silver_rows: int
    gold_rows: int


@dataclass(frozen=True)
class LegacyRebuildResult:
    """Row counts and skipped files of a rebuild."""

    unreadable: WrittenRuns
    silver_rows: int
    gold_rows: int


def _load_silver_rows(
    spark: SparkSession, lake: LegacyLake, run_dates: list[date]
) -> tuple[DataFrame, WrittenRuns]:
    """Parse the given runs' array files into silver rows and record any unreadable files."""
    files = read_feature_arrays(spark, lake.arrays, run_dates)
    # The outer explode keeps a row for files without features, so one pass also finds bad files.
    elements = when(col("shape") == "array", json_elements(col("file_text")))
    lines = posexplode_outer(elements).alias("position", "line_text")
    parsed = with_feature(files.select("run_date", "file_path", "shape", lines))
    lineage_columns = ("file_path", "shape", "position")
    loaded = materialize(flatten_legacy(flatten(parsed), "run_date", *lineage_columns))
    unreadable = write_runs(
        loaded.filter("shape != 'array'"), lake.unreadable, run_dates, keep_empty=False
    )
    return loaded.filter("position IS NOT NULL").drop(*lineage_columns), unreadable


def append_silver(
    spark: SparkSession, lake: LegacyLake, run_dates: Iterable[date]
) -> SilverLoadResult:
    """Append features from the given runs' array files to silver, recording unreadable files."""
    silver, unreadable = _load_silver_rows(spark, lake, validate_run_dates(run_dates))
    return SilverLoadResult(silver, append_layer(silver, lake.silver), unreadable)


def append_gold(
    spark: SparkSession, lake: LegacyLake, countries: PlaceIndex, start_date: date
) -> int:
    """Append silver rows later than 00:00 on ``start_date`` to gold and return the row count."""
    recent = filter_since(read_layer(spark, lake.silver), start_date)
    return append_layer(enrich(recent, countries), lake.gold)


def _replicate_per_run(silver: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Emit each row once per run starting on or after its ``run_date`` and before its ``time``."""
    max_eligible_start = event_date(unix_millis("time") - 1)
    last_start = least(max_eligible_start, lit(max(run_dates, default=None)))
    return (
        silver.filter(max_eligible_start.isNotNull() & (col("run_date") <= last_start))
        .withColumn("start", explode(sequence("run_date", last_start)))
        .filter(in_runs(run_dates, "start"))
    )


def append_runs(
    spark: SparkSession,
    lake: LegacyLake,
    countries: PlaceIndex,
    start_dates: Iterable[date],
) -> tuple[int, int]:
    """Append bronze runs to silver and gold as if they were processed sequentially in date order.

    Dates without features are skipped. Silver is scanned once regardless of the number of runs.
    Returns the appended silver and gold row counts.
    """
    start_dates = validate_run_dates(start_dates)
    if not start_dates:
        return 0, 0
    first_date = start_dates[0]
    existing = materialize(
        with_run_date(
            filter_since(read_layer(spark, lake.silver), first_date), first_date
        )
    )
    silver_load = append_silver(spark, lake, start_dates)
    enriched = enrich(
        existing.unionByName(filter_since(silver_load.rows, first_date)), countries
    )
    gold = _replicate_per_run(enriched, collect_run_dates(silver_load.rows))
    return silver_load.row_count, append_layer(gold, lake.gold)


def run_legacy(
    responses: DataFrame, countries: PlaceIndex, root: str, start_dates: Iterable[date]
) -> LegacyRuns:
    """Land the responses for ``start_dates`` as array files and append them to silver and gold."""
    spark = responses.sparkSession
    lake = LegacyLake(root)
    start_dates = validate_run_dates(start_dates)
    with cache_validated_responses(responses, "start_date", start_dates) as validated:
        rejected = write_rejected(validated, lake.rejected, start_dates)
        payloads = with_features(validated.filter(is_usable()))
        arrays = write_feature_arrays(payloads, lake.arrays, start_dates)
    return LegacyRuns(
        arrays, rejected, *append_runs(spark, lake, countries, arrays.filled_runs)
    )


def rebuild_legacy(
    spark: SparkSession, lake: LegacyLake, countries: PlaceIndex
) -> LegacyRebuildResult:
    """Overwrite silver and gold as if each bronze run were processed once, in date order.

    Both layers are derived from bronze alone, so an interrupted rebuild is safe to rerun.
    """
    bronze_runs = list_runs(spark, lake.arrays)
    if not bronze_runs and not read_layer(spark, lake.silver).isEmpty():
        raise ValueError(
            f"{lake.root} has silver rows, but no bronze to rebuild them from"
        )
    silver, unreadable = _load_silver_rows(spark, lake, bronze_runs)
    gold = _replicate_per_run(enrich(silver, countries), collect_run_dates(silver))
    return LegacyRebuildResult(
        unreadable, replace_layer(silver, lake.silver), replace_layer(gold, lake.gold)
    )
