"""Event enrichment for the gold layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seismolake.functions.significance import sig_class_left
from seismolake.operators.nearest import with_country
from seismolake.operators.place_index import PlaceIndex


def with_sig_class(events: DataFrame) -> DataFrame:
    """Add ``sig_class``."""
    return events.withColumn("sig_class", sig_class_left(col("sig")))


def enrich(events: DataFrame, countries: PlaceIndex) -> DataFrame:
    """Add ``country_code`` and ``sig_class``."""
    return with_sig_class(with_country(events, countries))
