"""Run each streaming job on a full input table, restarting halfway, and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seismolake.operators.place_index import GREAT_CIRCLE, PlaceIndex, build_place_index
from seismolake.queries import inputs
from seismolake.sources.tables import read_table
from seismolake.storage import scratch_folder
from seismolake.streaming.activity import (
    DeduplicatedRollup,
    SlidingActivity,
    SwarmSessionizer,
)
from seismolake.streaming.backfill import backfill
from seismolake.streaming.job import StreamJob
from seismolake.streaming.responses import FeedHealth, PayloadIngest
from seismolake.streaming.revisions import (
    HighSignificanceAlerts,
    LatestRevisions,
    RevisedKpis,
)
from seismolake.streaming.runs import FeedToCatalog, IncrementalRuns, LateArrivals


def _backfill_from_records(
    spark: SparkSession, tables: str, job: type[StreamJob], *indexes: PlaceIndex
) -> DataFrame:
    make_job = partial(job, spark, scratch_folder(spark, "stream"), *indexes)
    return backfill(
        make_job, inputs.records(spark, tables), scratch_folder(spark, "inbox")
    )


def _backfill_from_responses(
    spark: SparkSession, tables: str, job: type[StreamJob], *indexes: PlaceIndex
) -> DataFrame:
    make_job = partial(job, spark, scratch_folder(spark, "stream"), *indexes)
    responses = read_table(spark, tables, "feed_responses")
    return backfill(make_job, responses, scratch_folder(spark, "inbox"), "start_date")


def incremental_daily_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's KPIs, updated incrementally as bronze files arrive."""
    kpis = _backfill_from_records(
        spark, tables, IncrementalRuns, inputs.countries(spark, tables)
    )
    return kpis.drop("p95_mag")


def feed_to_catalog_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build the catalogue from streamed responses, with each event's gold row count."""
    return _backfill_from_responses(
        spark, tables, FeedToCatalog, inputs.countries(spark, tables)
    )


def stream_payload_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per feature in each valid response."""
    return _backfill_from_responses(spark, tables, PayloadIngest)


def stream_feed_health(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly counts of fetch attempts, failures and features."""
    return _backfill_from_responses(spark, tables, FeedHealth)


def stream_latest_revision(spark: SparkSession, tables: str) -> DataFrame:
    """Return each event's latest revision and delivery count."""
    return _backfill_from_records(spark, tables, LatestRevisions)


def stream_deduplicated_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily magnitude rollup over deduplicated records."""
    return _backfill_from_records(spark, tables, DeduplicatedRollup)


def stream_revised_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Return KPIs by day, country and class, updated for every revision."""
    return _backfill_from_records(
        spark, tables, RevisedKpis, inputs.countries(spark, tables)
    )


def stream_high_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one alert per event that reached high significance, with the nearest town."""
    towns = inputs.gazetteer(spark, tables).select(
        "place_id", "plat", "plon", "country_code"
    )
    return _backfill_from_records(
        spark, tables, HighSignificanceAlerts, build_place_index(towns, GREAT_CIRCLE)
    )


def stream_sliding_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each network's activity in six-hour windows with a one-hour slide."""
    return _backfill_from_records(spark, tables, SlidingActivity)


def stream_swarm_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Return swarm sessions of at least five events in a one-degree grid cell."""
    return _backfill_from_records(spark, tables, SwarmSessionizer)


def stream_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the past dates affected by each run's late-arriving rows."""
    return _backfill_from_records(spark, tables, LateArrivals)
