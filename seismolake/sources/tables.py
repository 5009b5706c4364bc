"""Input tables, each stored as one Parquet file or folder under a common base path."""

from pyspark.sql import DataFrame, SparkSession

from seismolake import schemas

TABLE_SCHEMAS = {
    "quake_features": schemas.RECORDS,
    "feed_responses": schemas.RESPONSES,
    "feed_requests": (
        "request_id bigint, requested_on date, start_date string, end_date string, "
        "lookback_days string, min_magnitude string"
    ),
    "feature_lines": "line_id bigint, run_date date, line_text string",
    "feature_array_files": "file_id bigint, start_date date, file_text string",
    "gazetteer": (
        "place_id bigint, place_name string, admin1 string, admin2 string, country_code string, "
        "plat double, plon double, population bigint"
    ),
    "report_archive": (
        "id string, event_ts timestamp, mag double, country_code string, sig_class string, "
        "folder string"
    ),
}


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read ``<base_path>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{base_path}/{table_name}.parquet"
    )
