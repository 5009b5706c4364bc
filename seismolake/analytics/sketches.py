"""Approximate aggregations using mergeable sketches, for datasets too large to sort."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    substring_index,
    trim,
    unix_date,
    xxhash64,
)

from seismolake.functions.times import event_month
from seismolake.layout import Layer
from seismolake.operators.quantiles import approx_quantile
from seismolake.sinks.runs import FileLayout, WrittenRuns, write_runs

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14


def monthly_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate magnitude quantiles per network and month.

    Rows with a null ``event_month`` hold each network's rollup across all months.
    """
    quantiles = map_from_arrays(
        lit(list(percentiles)), approx_quantile("mag", percentiles)
    )
    return (
        events.filter("mag IS NOT NULL")
        .withColumn("event_month", event_month(col("time_ms")))
        .groupingSets([["net", "event_month"], ["net"]], "net", "event_month")
        .agg(count("*").alias("mag_count"), quantiles.alias("quantiles"))
        .select("*", explode("quantiles").alias("pct", "approx_mag"))
        .select("net", "event_month", "pct", "mag_count", "approx_mag")
    )


def save_id_sketches(
    reports: DataFrame, path: str, run_dates: Iterable[date]
) -> WrittenRuns:
    """Write a HyperLogLog sketch of event ids per network for each of the given runs."""
    # Hash the ids first: sketches ignore the empty string, which is a valid id here.
    sketches = (
        reports.filter("event_id IS NOT NULL")
        .groupBy("run_date", "net")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("event_id"), _HLL_BITS).alias("ids"),
        )
    )
    layer = Layer(path, "run_date date, net string, row_count bigint, ids binary")
    return write_runs(sketches, layer, run_dates, FileLayout.SINGLE)


def distinct_events_per_run(sketches: DataFrame) -> DataFrame:
    """Estimate each network's distinct event count per run and over a trailing 30-day window."""
    window_30d = (
        Window.partitionBy("net").orderBy(unix_date("run_date")).rangeBetween(-29, 0)
    )
    return sketches.select(
        "run_date",
        "net",
        "row_count",
        hll_sketch_estimate("ids").alias("approx_events"),
        hll_sketch_estimate(hll_union_agg("ids").over(window_30d)).alias(
            "approx_events_30d"
        ),
    )


def distinct_events_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each network's distinct event count over an inclusive range of run dates."""
    estimate = hll_sketch_estimate(hll_union_agg("ids")).alias("approx_events")
    return (
        sketches.filter(col("run_date").between(start_date, end_date))
        .groupBy("net")
        .agg(estimate)
    )


def find_frequent_regions(reports: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the regions named in at least a ``min_support`` fraction of place texts, in one pass.

    The region is the last comma-separated part of the text. The frequency error is less than a
    tenth of ``min_support``, so regions just below the threshold may also be returned.
    """
    region = trim(substring_index("place", ", ", -1)).alias("region")
    k = int(2 / min_support)
    max_tracked = int(40 / min_support)
    return (
        reports.select(region)
        .filter("region != ''")
        .selectExpr(
            f"approx_top_k(region, {k}, {max_tracked}) AS top",
            "count(*) AS total_count",
        )
        .selectExpr("inline(top) AS (region, approx_count)", "total_count")
        .filter(col("approx_count") >= 0.8 * min_support * col("total_count"))
    )
