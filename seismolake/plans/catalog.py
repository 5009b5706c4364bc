"""Catalogue tables: the latest revision per id, version history, and merged physical events."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from seismolake.analytics.history import event_versions
from seismolake.analytics.identity import with_alias_group
from seismolake.functions.times import event_date, millis_to_ts
from seismolake.layout import Layer
from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.revisions import (
    RECORD_PRECEDENCE,
    current_events,
    revision_struct,
)
from seismolake.operators.sizing import materialize_lookup
from seismolake.sinks.batches import KeyedTable
from seismolake.sinks.files import replace_layer
from seismolake.storage import materialize

_CATALOG_SCHEMA = (
    "event_id string, event_ts timestamp, event_date date, updated_ms bigint, longitude double, "
    "latitude double, depth_km double, mag double, sig int, record_id bigint, "
    "first_run_date date, last_run_date date"
)
_VERSIONS_SCHEMA = (
    "event_id string, version int, valid_from_ms bigint, valid_to_ms bigint, time_ms bigint, "
    "longitude double, latitude double, depth_km double, mag double, sig int"
)
_MERGED_SCHEMA = (
    "event_id string, event_ts timestamp, longitude double, latitude double, depth_km double, "
    "mag double, sig int, net string, merged_count bigint, net_count bigint"
)
_CROSS_REFERENCE_SCHEMA = "reported_id string, event_id string"
_MEASURES = ("longitude", "latitude", "depth_km", "mag", "sig")


def open_catalog(spark: SparkSession, path: str) -> KeyedTable:
    """Open the catalogue table at ``path``. A new table starts empty."""

    def merge_revisions(grouped_events: GroupedData) -> DataFrame:
        return grouped_events.agg(
            F.max(revision_struct("event_ts", "event_date", *_MEASURES)).alias(
                "latest"
            ),
            F.min("first_run_date").alias("first_run_date"),
            F.max("last_run_date").alias("last_run_date"),
        ).select("*", "latest.*")

    return KeyedTable(
        spark, path, _CATALOG_SCHEMA, ["event_id"], combine=merge_revisions
    )


def merge_reports(catalog: KeyedTable, reports: DataFrame) -> None:
    """Upsert a batch's valid reports into the catalogue.

    Rows are merged using only max and min, so a batch does not read existing data, and upserts
    are idempotent and order-independent.
    """
    updates = filter_valid_reports(reports).withColumns(
        {
            "event_ts": millis_to_ts(col("time_ms")),
            "event_date": event_date(col("time_ms")),
            "first_run_date": col("run_date"),
            "last_run_date": col("run_date"),
        }
    )
    catalog.upsert(updates, catalog.next_batch())


def save_versions(reports: DataFrame, path: str) -> Layer:
    """Overwrite the history table with every event's versions and their validity intervals."""
    layer = Layer(path, _VERSIONS_SCHEMA)
    replace_layer(event_versions(reports), layer)
    return layer


def save_merged_catalog(reports: DataFrame, path: str) -> tuple[Layer, Layer]:
    """Overwrite the physical events table and the cross-reference from reported to canonical ids.

    Networks report the same event under their own ids. Of the ids the feed links, the most recently
    revised is canonical; ``merged_count`` and ``net_count`` count the linked ids and networks.
    """
    latest_events = current_events(reports).withColumn(
        "event_ts", millis_to_ts(col("time_ms"))
    )
    event_cols = ("event_id", "event_ts", *_MEASURES, "net")
    events = materialize(
        with_alias_group(latest_events.select(*RECORD_PRECEDENCE, *event_cols), reports)
    )
    alias_groups = materialize(
        events.groupBy("alias_group").agg(
            F.max(revision_struct(*event_cols)).alias("latest"),
            count("*").alias("merged_count"),
            count_distinct("net").alias("net_count"),
        )
    )
    merged_layer = Layer(f"{path}/events", _MERGED_SCHEMA)
    xref_layer = Layer(f"{path}/ids", _CROSS_REFERENCE_SCHEMA)
    replace_layer(alias_groups.select("*", "latest.*"), merged_layer)
    canonical_ids = materialize_lookup(
        alias_groups.select("alias_group", "latest.event_id")
    )
    reported_ids = events.selectExpr("alias_group", "event_id AS reported_id")
    replace_layer(reported_ids.join(canonical_ids, "alias_group"), xref_layer)
    return merged_layer, xref_layer
