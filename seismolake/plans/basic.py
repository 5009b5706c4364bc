"""The basic job: write every feature to CSV without cleaning, plus a daily magnitude rollup."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from seismolake.layout import BasicLake, validate_run_dates
from seismolake.operators.filters import min_magnitude
from seismolake.operators.flatten import flatten, flatten_basic
from seismolake.operators.payloads import explode_features, with_feature
from seismolake.operators.rollups import daily_rollup
from seismolake.plans.bronze import (
    cache_validated_responses,
    with_features,
    write_payloads,
    write_rejected,
)
from seismolake.sinks.runs import FileLayout, WrittenRuns, run_summary, write_runs
from seismolake.storage import cached


@dataclass(frozen=True)
class BasicRuns:
    """Outputs of the basic job. ``bronze`` counts the features in the archived payloads."""

    bronze: WrittenRuns
    silver: WrittenRuns
    gold: WrittenRuns

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the bronze feature count and the silver and gold row counts for each run."""
        return run_summary(
            spark,
            bronze_count=self.bronze,
            silver_count=self.silver,
            gold_count=self.gold,
        )


def build_basic_silver(
    reports: DataFrame, lake: BasicLake, run_dates: Iterable[date]
) -> WrittenRuns:
    """Overwrite the given runs' silver CSV with one row per report."""
    return write_runs(flatten_basic(reports), lake.silver, run_dates)


def build_basic_gold(
    reports: DataFrame, lake: BasicLake, run_dates: Iterable[date]
) -> WrittenRuns:
    """Overwrite the given runs' gold CSV with their daily rollup, sorted by date.

    The rollup is not built from the silver CSV, where empty and null ids are indistinguishable.
    """
    rollup = daily_rollup(flatten_basic(reports), ["run_date"])
    return write_runs(
        rollup, lake.gold, run_dates, FileLayout.SINGLE, [asc_nulls_last("event_date")]
    )


def build_basic_layers(
    payloads: DataFrame,
    lake: BasicLake,
    run_dates: Iterable[date],
    floor: float | None = None,
) -> BasicRuns:
    """Rebuild silver and gold for the given runs, parsing their archived payloads only once."""
    runs = validate_run_dates(run_dates)
    lines = explode_features(with_features(payloads), "run_date")
    with cached(
        flatten(with_feature(lines)).drop("line_text", "feature_index")
    ) as reports:
        silver = build_basic_silver(min_magnitude(reports, floor), lake, runs)
        gold = build_basic_gold(min_magnitude(reports, floor), lake, runs)
        feature_counts = dict(silver.row_counts)
        if floor is not None:
            feature_counts |= reports.groupBy("run_date").count().collect()
    return BasicRuns(WrittenRuns(lake.payloads, feature_counts), silver, gold)


def run_basic(responses: DataFrame, root: str, run_dates: Iterable[date]) -> BasicRuns:
    """Build bronze, silver and gold from the responses whose windows end on the given dates."""
    lake = BasicLake(root)
    runs = validate_run_dates(run_dates)
    with cache_validated_responses(responses, "end_date", runs) as validated_responses:
        payloads = write_payloads(validated_responses, lake.payloads, runs)
        write_rejected(validated_responses, lake.rejected, runs)
    return build_basic_layers(payloads.read(responses.sparkSession), lake, runs)
