"""Queries that run the batch jobs on the input tables and return their stored output."""

import uuid
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from seismolake.layout import (
    BasicLake,
    CuratedLake,
    LegacyLake,
    in_runs,
    collect_run_dates,
)
from seismolake.operators.filters import DateWindow
from seismolake.operators.flatten import flatten, flatten_legacy
from seismolake.operators.payloads import parse_features, with_lineage
from seismolake.operators.requests import resolve_requests
from seismolake.operators.rollups import class_counts
from seismolake.operators.sizing import ensure_min_partitions
from seismolake.plans import (
    archive,
    basic,
    bronze,
    curated,
    exports,
    legacy,
    replay,
    reprocess,
)
from seismolake.plans.catalog import merge_reports, open_catalog, save_merged_catalog
from seismolake.plans.conversion import convert_lines
from seismolake.plans.fetch import fetch_and_land
from seismolake.plans.lookups import refresh_country_lookup
from seismolake.plans.quarantine import quarantine_records
from seismolake.plans.serving import GoldTables
from seismolake.queries import inputs
from seismolake.sinks.files import append_layer
from seismolake.sinks.runs import FileLayout, write_runs
from seismolake.sources.feed import RecordedFeed
from seismolake.sources.layers import read_features, read_layer
from seismolake.sources.tables import read_table
from seismolake.storage import materialize, scratch_folder


def feed_fetch_with_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Run all scheduled requests against the recorded feed and return each request's outcome."""
    requests = resolve_requests(read_table(spark, tables, "feed_requests"))
    feed = RecordedFeed(read_table(spark, tables, "feed_responses"))
    return fetch_and_land(requests, feed, scratch_folder(spark, "responses"))


def bronze_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land all responses in both bronze layouts and return a per-run report."""
    responses = inputs.responses(spark, tables)
    lake = CuratedLake(scratch_folder(spark, "bronze"))
    landing = bronze.land_bronze(
        responses, lake, collect_run_dates(responses, "start_date")
    )
    bronze.copy_to_dated_paths(spark, landing.features, lake.dated_features)
    return bronze.build_landing_report(spark, landing)


def feed_record_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land all responses as typed records and return them with lineage to the source response."""
    responses = inputs.responses(spark, tables)
    lake = CuratedLake(scratch_folder(spark, "bronze"))
    bronze.land_bronze(
        responses, lake, collect_run_dates(responses, "start_date"), typed=True
    )
    return with_lineage(read_layer(spark, lake.records)).selectExpr(
        "response_id",
        "feature_index",
        "record_id",
        "run_date",
        "id AS event_id",
        "array_size(geometry.coordinates) AS coordinate_count",
        "get(geometry.coordinates, 0) AS longitude",
        "get(geometry.coordinates, 1) AS latitude",
        "get(geometry.coordinates, 2) AS depth_km",
        "properties.*",
    )


def bronze_parquet_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Convert all bronze lines to Parquet and return each line's conversion status."""
    lines = inputs.lines(spark, tables)
    conversion = convert_lines(
        lines, scratch_folder(spark, "converted"), collect_run_dates(lines)
    )
    return conversion.line_report(spark)


def basic_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the basic job for every end date and return the gold daily rollups."""
    responses = inputs.responses(spark, tables)
    root = scratch_folder(spark, "basic")
    result = basic.run_basic(responses, root, collect_run_dates(responses, "end_date"))
    return read_layer(spark, result.gold.layer)


def basic_silver_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten all bronze lines to the basic silver CSV files and return the written rows."""
    lines = inputs.lines(spark, tables)
    lake = BasicLake(scratch_folder(spark, "basic"))
    silver = basic.build_basic_silver(
        flatten(parse_features(lines)), lake, collect_run_dates(lines)
    )
    return read_layer(spark, silver.layer)


def curated_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the curated job for every start date and return the gold KPIs."""
    responses = inputs.responses(spark, tables)
    root = scratch_folder(spark, "curated")
    runs = collect_run_dates(responses, "start_date")
    result = curated.run_curated(responses, inputs.countries(spark, tables), root, runs)
    return read_layer(spark, result.gold.kpis.layer)


def curated_silver_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the bronze lines to files, run the silver stage on them and return silver."""
    lines = read_table(spark, tables, "feature_lines")
    lake = CuratedLake(scratch_folder(spark, "curated"))
    runs = collect_run_dates(lines)
    write_runs(lines, lake.features, runs)
    silver = curated.build_silver(
        read_features(spark, runs, lake.features.path), lake, runs
    )
    return read_layer(spark, silver.layer)


def curated_gold_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the silver and gold stages on all records and return the gold events."""
    records = inputs.records(spark, tables)
    lake = CuratedLake(scratch_folder(spark, "curated"))
    silver = curated.build_silver(records, lake, collect_run_dates(records))
    gold = curated.build_gold(spark, silver, inputs.countries(spark, tables), lake)
    return read_layer(spark, gold.events.layer)


def silver_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine records excluded from silver and return them with their rejection reasons."""
    records = inputs.records(spark, tables)
    written = quarantine_records(
        records, scratch_folder(spark, "quarantine"), collect_run_dates(records)
    )
    return read_layer(spark, written.layer).selectExpr(
        "record_id", "run_date", "id AS event_id", "reason", "rejected_rows"
    )


def replay_date_range(
    spark: SparkSession,
    tables: str,
    first: date = date(2024, 2, 1),
    last: date = date(2024, 2, 29),
    floor: float | None = 5.5,
) -> DataFrame:
    """Build all runs, replay a date range with a minimum magnitude, and return all KPIs."""
    records = inputs.records(spark, tables)
    countries = inputs.countries(spark, tables)
    root = scratch_folder(spark, "curated")
    reprocess.ResumableJob(
        records, countries, root, collect_run_dates(records), "history"
    ).gold()
    replay.replay(spark, root, "curated", first, last, countries, floor)
    return read_layer(spark, CuratedLake(root).kpis).drop("p95_mag")


def replay_basic_runs(
    spark: SparkSession,
    tables: str,
    first: date = date(2024, 2, 1),
    last: date = date(2024, 2, 29),
    floor: float | None = 4.5,
) -> DataFrame:
    """Run the basic job, replay a date range with a minimum magnitude, and return all gold rows."""
    responses = inputs.responses(spark, tables)
    root = scratch_folder(spark, "basic")
    basic.run_basic(responses, root, collect_run_dates(responses, "end_date"))
    replay.replay(spark, root, "basic", first, last, floor=floor)
    return read_layer(spark, BasicLake(root).gold)


def gold_lookup_refresh(
    spark: SparkSession, tables: str, old_min_population: int = 15_000
) -> DataFrame:
    """Return each gold event's country code before and after a lookup refresh.

    Gold is first built with a lookup of larger towns only, then restated with the full gazetteer.
    """
    records = inputs.records(spark, tables)
    gazetteer = inputs.gazetteer(spark, tables)
    lake = CuratedLake(scratch_folder(spark, "curated"))
    lookup_path = scratch_folder(spark, "lookup")
    curated.build_silver(records, lake, collect_run_dates(records))
    join_keys = ["run_date", "event_id"]

    def publish_gold(places: DataFrame) -> DataFrame:
        replay.restate_gold(
            spark, lake.root, refresh_country_lookup(places, lookup_path)
        )
        return read_layer(spark, lake.gold).select(*join_keys, "country_code")

    old_gold = materialize(
        publish_gold(gazetteer.filter(f"population >= {old_min_population}"))
    )
    return old_gold.withColumnRenamed("country_code", "old_country_code").join(
        publish_gold(gazetteer), join_keys
    )


def resume_stopped_job(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate an interruption during the gold stage, resume the job, and return its row counts."""
    records = inputs.records(spark, tables)
    countries = inputs.countries(spark, tables)
    root = scratch_folder(spark, "curated")
    runs = collect_run_dates(records)
    silver = reprocess.ResumableJob(records, countries, root, runs, "history").silver()
    curated.build_gold_events(spark, silver, countries, CuratedLake(root))
    return reprocess.ResumableJob(records, countries, root, runs, "history").run()


def gold_external_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Register gold as external tables, add the latest run, and query the reconciliation view."""
    records = inputs.records(spark, tables)
    countries = inputs.countries(spark, tables)
    lake = CuratedLake(scratch_folder(spark, "curated"))
    runs = collect_run_dates(records)
    gold_tables = GoldTables(spark, f"gold_{uuid.uuid4().hex[:12]}")
    curated.build_gold(
        spark, curated.build_silver(records, lake, runs[:-1]), countries, lake
    )
    gold_tables.register(lake)
    curated.build_gold(
        spark, curated.build_silver(records, lake, runs[-1:]), countries, lake
    )
    gold_tables.refresh()
    return spark.sql(f"SELECT * FROM {gold_tables.view}")


def legacy_append_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the append-only job for every start date and return its gold layer."""
    responses = inputs.responses(spark, tables)
    root = scratch_folder(spark, "legacy")
    runs = collect_run_dates(responses, "start_date")
    legacy.run_legacy(responses, inputs.countries(spark, tables), root, runs)
    return read_layer(spark, LegacyLake(root).gold)


def _write_array_files(
    spark: SparkSession, tables: str
) -> tuple[LegacyLake, list[date]]:
    table = read_table(spark, tables, "feature_array_files")
    files = table.withColumnRenamed("start_date", "run_date")
    lake = LegacyLake(scratch_folder(spark, "legacy"))
    runs = collect_run_dates(files)
    write_runs(ensure_min_partitions(files), lake.arrays, runs, FileLayout.AS_THEY_ARE)
    return lake, runs


def legacy_silver_append(
    spark: SparkSession, tables: str, rerun: date = date(2024, 2, 12)
) -> DataFrame:
    """Write the array files, append them to silver, rerun one date, and return silver."""
    lake, runs = _write_array_files(spark, tables)
    legacy.append_silver(spark, lake, runs)
    legacy.append_silver(spark, lake, [rerun])
    return read_layer(spark, lake.silver)


def replay_legacy_runs(
    spark: SparkSession, tables: str, rerun: date = date(2024, 2, 12)
) -> DataFrame:
    """Append all runs, rerun one date, rebuild to drop the rerun's duplicates, and return gold."""
    (lake, runs), countries = _write_array_files(spark, tables), inputs.countries(
        spark, tables
    )
    for start_dates in (runs, [rerun]):
        legacy.append_runs(spark, lake, countries, start_dates)
    replay.replay(spark, lake.root, "legacy", countries=countries)
    return read_layer(spark, lake.gold).select(
        "id", "longitude", "latitude", "sig", "mag", "time", "country_code", "sig_class"
    )


def legacy_gold_append(
    spark: SparkSession, tables: str, start_date: date = date(2024, 2, 12)
) -> DataFrame:
    """Append all records to silver, run the append-only gold stage once, and return gold."""
    lake = LegacyLake(scratch_folder(spark, "legacy"))
    append_layer(flatten_legacy(inputs.reports(spark, tables)), lake.silver)
    legacy.append_gold(spark, lake, inputs.countries(spark, tables), start_date)
    return read_layer(spark, lake.gold)


def country_class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the archive to nested directories and count all its rows by country and class."""
    archive_df = inputs.archive(spark, tables)
    layer = archive.append_to_folders(archive_df, scratch_folder(spark, "archive"))
    return class_counts(read_layer(spark, layer, recursive=True))


def legacy_layer_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Migrate the archive to a compacted table partitioned by month and return that table."""
    archive_df = inputs.archive(spark, tables)
    return read_layer(
        spark, archive.migrate_archive(archive_df, scratch_folder(spark, "migrated"))
    )


def catalog_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert reports in monthly batches, replay the oldest batch, and return the catalog."""
    reports = inputs.reports(spark, tables)
    catalog = open_catalog(spark, scratch_folder(spark, "catalog"))
    batches = [
        list(runs)
        for _, runs in groupby(
            collect_run_dates(reports), lambda run: run.replace(day=1)
        )
    ]
    for batch in batches + batches[:1]:
        merge_reports(catalog, reports.filter(in_runs(batch)))
    catalog.compact()
    return catalog.read()


def merged_event_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate events reported under different IDs, then save and return the merged catalog."""
    merged, _ = save_merged_catalog(
        inputs.reports(spark, tables), scratch_folder(spark, "merged")
    )
    return read_layer(spark, merged)


def kpi_report_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export KPIs for the full catalog to a single CSV file and return its rows."""
    events = inputs.enriched_events(spark, tables)
    return read_layer(spark, exports.export_kpis(events, scratch_folder(spark, "kpis")))


def window_geojson_export(
    spark: SparkSession,
    tables: str,
    start: date = date(2024, 2, 12),
    end: date = date(2024, 3, 1),
    floor: float | None = 2.5,
) -> DataFrame:
    """Export events in a date window as GeoJSON and return each line with its parsed fields."""
    window = DateWindow(start, end)
    path = scratch_folder(spark, "geojson")
    export = exports.export_geojson(inputs.events(spark, tables), path, window, floor)
    return exports.read_geojson(spark, export).select(
        "event_id",
        "time_ms",
        "longitude",
        "latitude",
        "depth_km",
        "mag",
        "place",
        "feature_json",
    )
