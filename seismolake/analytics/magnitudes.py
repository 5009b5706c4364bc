"""Magnitude statistics: energy release, Gutenberg-Richter fits and scale conversions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, lower, trim

from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.ordered import with_range_slice, with_running_aggregates
from seismolake.operators.revisions import latest_revision
from seismolake.operators.sizing import semi_join
from seismolake.storage import materialize


def energy_release(enriched_events: DataFrame) -> DataFrame:
    """Compute a running total of energy per country and flag events that set a magnitude record."""
    keys = ["country_code"]
    order_by = ["time_ms", "event_id"]
    events = enriched_events.filter("mag IS NOT NULL").select(*keys, *order_by, "mag")
    energy = expr("pow(10, 1.5D * mag + 4.8D)")
    sliced = with_range_slice(events, keys, order_by).withColumn("energy_j", energy)
    running_sums = {"sequence_no": lit(1), "cumulative_j": col("energy_j")}
    return with_running_aggregates(
        sliced, keys, order_by, running_sums, {"record_mag": col("mag")}
    ).selectExpr(
        "event_id",
        "country_code",
        "sequence_no",
        "energy_j",
        "cumulative_j",
        "nvl(mag > record_mag, true) AS is_record",
    )


def frequency_fit(events: DataFrame, min_events: int = 30) -> DataFrame:
    """Fit the Gutenberg-Richter law per network, using magnitude bins of width 0.1.

    The magnitude of completeness is two bins above the modal bin (maximum curvature method). The
    b-value is the Aki-Utsu maximum-likelihood estimate for events at or above that magnitude.
    """
    scaled_mag_sql = "10 * mag + 0.5D"
    histogram = (
        events.filter("mag IS NOT NULL")
        .groupBy("net", expr(f"double(floor({scaled_mag_sql})) AS bin"))
        .agg(expr("count(*) AS events"))
    )
    modal_bin = expr("min_by(bin, struct(-events, bin))").over(
        Window.partitionBy("net")
    )
    network_stats = (
        histogram.withColumn("cutoff", modal_bin + 2)
        .groupBy("net", "cutoff")
        .agg(
            expr("sum(events) AS event_count"),
            expr("cutoff / 10 AS completeness_mag"),
            expr("sum(if(bin >= cutoff, events, 0)) AS complete_count"),
            expr("sum(if(bin >= cutoff, events * (bin - cutoff + 0.5D), 0)) AS excess"),
        )
    )
    b_value_sql = f"{10 * math.log10(math.e)}D * complete_count / excess"
    return (
        network_stats.selectExpr(
            "*", f"if(complete_count >= {min_events}, {b_value_sql}, NULL) AS b_value"
        )
        .selectExpr(
            "*", "log10(complete_count) + b_value * completeness_mag AS a_value"
        )
        .drop("cutoff", "excess")
    )


def scale_conversions(reports: DataFrame, min_events: int = 10) -> DataFrame:
    """Fit a linear regression for each ordered pair of magnitude scales, using events with both."""
    reports_with_scale = (
        filter_valid_reports(reports)
        .withColumn("scale", lower(trim("mag_type")))
        .filter("mag IS NOT NULL AND scale != ''")
    )
    latest_reports = latest_revision(reports_with_scale, ["event_id", "scale"])
    readings = materialize(latest_reports.select("event_id", "scale", "mag"))
    # Scales with too few events cannot be fitted. Dropping them first limits self-join fan-out
    # when an event id is reported with many invalid scales.
    eligible_scales = (
        readings.groupBy("scale").count().filter(col("count") >= min_events)
    )
    readings = semi_join(readings, eligible_scales.select("scale"))
    return (
        readings.toDF("event_id", "from_scale", "x")
        .join(readings.toDF("event_id", "to_scale", "y"), "event_id")
        .filter("from_scale != to_scale")
        .groupBy("from_scale", "to_scale")
        .agg(
            expr("count(*) AS pair_count"),
            expr("regr_slope(y, x) AS slope"),
            expr("regr_intercept(y, x) AS intercept"),
            expr("min(x) < max(x) AS varies"),
        )
        .filter(f"varies AND pair_count >= {min_events}")
        .drop("varies")
    )
