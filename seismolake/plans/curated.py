"""The curated job: validate and deduplicate events, add country and class, and compute KPIs.

Each stage reads the previous stage's stored output and processes any number of runs in one pass.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismolake.layout import CuratedLake
from seismolake.operators.enrich import enrich
from seismolake.operators.filters import min_magnitude
from seismolake.operators.flatten import flatten, flatten_curated
from seismolake.operators.place_index import PlaceIndex
from seismolake.operators.revisions import (
    CONTENT_PRECEDENCE,
    RECORD_PRECEDENCE,
    latest_events_per_run,
)
from seismolake.operators.rollups import KPI_KEYS, kpi_rollup
from seismolake.plans.bronze import LandingResult, land_bronze
from seismolake.sinks.runs import FileLayout, WrittenRuns, write_runs
from seismolake.sources.layers import read_features


@dataclass(frozen=True)
class GoldRuns:
    """Outputs of the gold stage."""

    events: WrittenRuns
    kpis: WrittenRuns


@dataclass(frozen=True)
class CuratedRuns:
    """Outputs of the curated job."""

    bronze: LandingResult
    silver: WrittenRuns
    gold: GoldRuns


def build_silver(
    features: DataFrame,
    lake: CuratedLake,
    run_dates: Iterable[date],
    floor: float | None = None,
) -> WrittenRuns:
    """Overwrite silver for the given runs with each event's latest valid revision per run.

    Invalid reports and those below the magnitude ``floor`` are dropped before deduplication, so an
    older revision may be selected instead.
    """
    precedence = (
        RECORD_PRECEDENCE if "record_id" in features.columns else CONTENT_PRECEDENCE
    )
    events = latest_events_per_run(min_magnitude(flatten(features), floor), precedence)
    return write_runs(
        flatten_curated(events), lake.silver, run_dates, order=["event_date"]
    )


def build_gold_events(
    spark: SparkSession, silver: WrittenRuns, countries: PlaceIndex, lake: CuratedLake
) -> WrittenRuns:
    """Overwrite gold events for the runs in ``silver``. A broadcast index avoids a shuffle."""
    if countries is None:
        raise ValueError("the gold stage needs a country index of the gazetteer")
    events = enrich(silver.read(spark), countries)
    return write_runs(
        events, lake.gold, silver.run_dates, FileLayout.AS_THEY_ARE, ["event_date"]
    )


def build_gold(
    spark: SparkSession, silver: WrittenRuns, countries: PlaceIndex, lake: CuratedLake
) -> GoldRuns:
    """Overwrite gold events and KPIs for the runs in ``silver``, with one KPI CSV file per run."""
    events = build_gold_events(spark, silver, countries, lake)
    kpis = kpi_rollup(events.read(spark), ["run_date"])
    return GoldRuns(
        events,
        write_runs(kpis, lake.kpis, events.run_dates, FileLayout.SINGLE, KPI_KEYS),
    )


def run_curated(
    responses: DataFrame,
    countries: PlaceIndex,
    root: str,
    run_dates: Iterable[date],
    floor: float | None = None,
) -> CuratedRuns:
    """Build bronze, silver and gold from the responses whose windows start on the given dates."""
    spark = responses.sparkSession
    lake = CuratedLake(root)
    bronze = land_bronze(responses, lake, run_dates)
    features = read_features(
        spark, bronze.features.filled_runs, bronze.features.layer.path
    )
    silver = build_silver(features, lake, bronze.features.run_dates, floor)
    return CuratedRuns(bronze, silver, build_gold(spark, silver, countries, lake))
