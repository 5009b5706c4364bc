"""Shared input DataFrames used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from seismolake.operators.enrich import enrich
from seismolake.operators.flatten import flatten
from seismolake.operators.place_index import PlaceIndex, build_country_index
from seismolake.operators.revisions import current_events
from seismolake.operators.sizing import ensure_min_partitions
from seismolake.sources.tables import read_table


def records(spark: SparkSession, tables: str) -> DataFrame:
    """Read all typed, nested feature records, including duplicates."""
    return read_table(spark, tables, "quake_features")


def reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return one flattened row per feature record."""
    return flatten(records(spark, tables))


def events(spark: SparkSession, tables: str) -> DataFrame:
    """Return the event catalog, containing the latest valid revision of each event."""
    return current_events(reports(spark, tables))


def gazetteer(spark: SparkSession, tables: str) -> DataFrame:
    """Read the gazetteer of populated places."""
    return read_table(spark, tables, "gazetteer")


def countries(spark: SparkSession, tables: str) -> PlaceIndex:
    """Build the country index from the gazetteer."""
    return build_country_index(gazetteer(spark, tables))


def enriched_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return the event catalog enriched with country and significance class."""
    return enrich(events(spark, tables), countries(spark, tables))


def responses(spark: SparkSession, tables: str) -> DataFrame:
    """Read all feed responses."""
    return ensure_min_partitions(read_table(spark, tables, "feed_responses"))


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read all lines of the bronze JSON Lines files."""
    return ensure_min_partitions(read_table(spark, tables, "feature_lines"))


def archive(spark: SparkSession, tables: str) -> DataFrame:
    """Read the archive of gold rows appended by legacy writers."""
    return read_table(spark, tables, "report_archive")
