"""Data quality reports on the raw feed and the effects of the cleaning rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from seismolake import schemas
from seismolake.functions.geo import epicentre_columns, is_valid_coordinate
from seismolake.functions.json_text import feature_fields, json_type, read_json
from seismolake.functions.numbers import to_number
from seismolake.functions.significance import (
    HIGH_SIG,
    LOW_SIG,
    sig_class_left,
    sig_class_right,
)
from seismolake.functions.times import (
    event_date,
    is_valid_epoch_ms,
    millis_to_second_ts,
)
from seismolake.operators.payloads import (
    count_features,
    is_usable,
    filter_json_objects,
    parse_payloads,
)
from seismolake.operators.ranking import top_per_group
from seismolake.operators.revisions import latest_revision, latest_events_per_run


def audit_payloads(responses: DataFrame) -> DataFrame:
    """Report each response's JSON shape and compare its actual and declared feature counts."""
    metadata = read_json("body", "metadata struct<count: variant>")["metadata"]
    raw_count = when(col("shape") == "object", metadata["count"])
    declared_count = (
        "if(schema_of_variant(count) = 'BIGINT', try_cast(count AS bigint), NULL)"
    )
    audited = parse_payloads(responses).withColumns(
        {"feature_count": count_features(), "count": raw_count, "usable": is_usable()}
    )
    return audited.selectExpr(
        "response_id",
        "shape",
        "feature_count",
        f"{declared_count} AS declared_count",
        f"feature_count = {declared_count} AS count_matches",
        "usable",
    )


def profile_quality(reports: DataFrame) -> DataFrame:
    """Count nulls, invalid values and redelivered records per run and network."""
    violations = {
        "null_id": isnull("event_id"),
        "null_mag": isnull("mag"),
        "null_sig": isnull("sig"),
        "null_depth": isnull("depth_km"),
        "null_updated": isnull("updated_ms"),
        "bad_coordinates": ~is_valid_coordinate(*epicentre_columns()).eqNullSafe(True),
        "bad_time": ~is_valid_epoch_ms(col("time_ms")).eqNullSafe(True),
        "updated_before_time": expr("updated_ms < time_ms"),
    }
    return reports.groupBy("run_date", "net").agg(
        expr("count(*) AS row_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
        expr("count(*) - count(DISTINCT record_id) AS redelivered"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """List each property name and JSON type in bronze lines, with its first and last run."""
    property_map = read_json("line_text", "properties map<string, variant>")[
        "properties"
    ]
    entries = filter_json_objects(lines).select(
        "run_date", explode(property_map).alias("property", "value")
    )
    serialized = entries.withColumn("value", expr("nvl(to_json(value), 'null')"))
    typed = serialized.withColumn("json_type", json_type(col("value")))
    return typed.groupBy("property", "json_type").agg(
        count("*").alias("line_count"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        col("property").isin(*schemas.READ_PROPERTIES).alias("is_read"),
    )


def compare_class_rules(
    lines: DataFrame, low: float = LOW_SIG, high: float = HIGH_SIG
) -> DataFrame:
    """Classify each bronze line's untruncated significance score under both threshold rules."""
    raw_sig = feature_fields(col("line_text"))["properties"]["sig"].alias("sig")
    scores = (
        filter_json_objects(lines)
        .select("line_id", raw_sig)
        .withColumn("sig", to_number(col("sig")))
    )
    return scores.select(
        "*",
        sig_class_right(col("sig"), low, high).alias("class_inclusive"),
        sig_class_left(col("sig"), low, high).alias("class_exclusive"),
    ).selectExpr("*", "class_inclusive IS DISTINCT FROM class_exclusive AS differs")


def reconcile_variants(reports: DataFrame) -> DataFrame:
    """Compare daily row counts under each job's rules with the count of distinct current events."""
    reports = reports.select(
        "record_id",
        "run_date",
        "event_id",
        "longitude",
        "latitude",
        "time_ms",
        "updated_ms",
    )
    curated = latest_events_per_run(reports)
    time_ms = col("time_ms")
    variants = {
        "basic_count": (reports, time_ms),
        "legacy_count": (reports, zeroifnull(time_ms)),
        "curated_count": (curated, time_ms),
        "current_count": (latest_revision(curated), time_ms),
    }

    def tag_variant(name: str, df: DataFrame, millis: Column) -> DataFrame:
        return df.select(
            event_date(millis).alias("event_date"), lit(name).alias("variant")
        )

    combined = reduce(
        DataFrame.union,
        (tag_variant(name, *variant) for name, variant in variants.items()),
    )
    return combined.groupBy("event_date").agg(
        *(expr(f"count_if(variant = '{name}') AS {name}") for name in variants)
    )


def preview_runs(reports: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent silver events for each run."""
    latest = top_per_group(
        latest_events_per_run(reports), ["run_date"], [desc("time_ms"), "event_id"], n
    )
    event_ts = millis_to_second_ts(col("time_ms")).alias("event_ts")
    return latest.select("run_date", "rank", "event_id", event_ts, "mag", "title")
