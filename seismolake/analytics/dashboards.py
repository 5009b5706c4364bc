"""Dashboard and bulletin tables built from the catalogue.

Window functions run over daily totals rather than individual events, which avoids skew from
high-volume countries or cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    trunc,
    unix_date,
    xxhash64,
    zeroifnull,
)

from seismolake.functions.geo import degree_cell, epicentre_columns
from seismolake.functions.significance import HIGH_SIG
from seismolake.functions.times import event_date, event_month, millis_to_ts
from seismolake.operators.enrich import with_sig_class
from seismolake.operators.flatten import curated_date
from seismolake.operators.ranking import top_per_group
from seismolake.operators.rollups import KPI_KEYS, kpi_rollup, top_groups

# Map cell size in degrees at zoom levels 0 to 3. Each level's cells nest in the previous level's.
ZOOM_DEGREES = (8, 2, 0.5, 0.125)


def _daily_totals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return events.groupBy(*keys, event_date(col("time_ms")).alias("event_date")).agg(
        expr("count(*) AS event_count"),
        expr("max(mag) AS max_mag"),
        expr("sum(mag) AS mag_sum"),
        expr("count(mag) AS mag_count"),
    )


def _trailing_window(
    keys: Sequence[str], start_days_ago: int, end_days_ago: int
) -> WindowSpec:
    day_window = Window.partitionBy(*keys).orderBy(unix_date("event_date"))
    return day_window.rangeBetween(-start_days_ago, -end_days_ago)


def top_groups_by_count(enriched_events: DataFrame, k: int = 20) -> DataFrame:
    """Rank the ``k`` combinations of day, country and class with the most events."""
    kpis = kpi_rollup(enriched_events.withColumn("event_date", curated_date()))
    return top_groups(kpis.select(*KPI_KEYS, "event_count", "max_mag"), k)


def subtotals(enriched_events: DataFrame) -> DataFrame:
    """Aggregate events over a cube of month, country and class; null marks a subtotal."""
    return (
        _daily_totals(enriched_events, ["country_code", "sig_class"])
        .withColumn("event_month", trunc("event_date", "month"))
        .cube("event_month", "country_code", "sig_class")
        .agg(
            expr("sum(event_count) AS event_count"),
            expr("count(DISTINCT event_date) AS active_days"),
            expr("try_divide(sum(mag_sum), sum(mag_count)) AS avg_mag"),
            expr("max(max_mag) AS max_mag"),
        )
    )


def rolling_activity(enriched_events: DataFrame) -> DataFrame:
    """Return daily counts per country with rolling 7-day, previous 7-day and 30-day metrics."""
    keys = ["country_code"]
    event_total = F.sum("event_count")
    return _daily_totals(enriched_events, keys).select(
        *keys,
        "event_date",
        "event_count",
        event_total.over(_trailing_window(keys, 6, 0)).alias("count_7d"),
        zeroifnull(event_total.over(_trailing_window(keys, 13, 7))).alias(
            "previous_7d"
        ),
        event_total.over(_trailing_window(keys, 29, 0)).alias("count_30d"),
        F.max("max_mag").over(_trailing_window(keys, 29, 0)).alias("max_mag_30d"),
    )


def detect_spikes(
    events: DataFrame, factor: int = 10, min_events: int = 5, baseline_days: int = 30
) -> DataFrame:
    """Find cells and days whose count is at least ``factor`` times the trailing daily average."""
    keys = ["cell_lat", "cell_lon"]
    prior_count = zeroifnull(
        F.sum("event_count").over(_trailing_window(keys, baseline_days, 1))
    )
    return (
        _daily_totals(events.select("*", *degree_cell(*epicentre_columns())), keys)
        .withColumn("prior_count", prior_count)
        .filter(
            f"event_count >= {min_events} AND {baseline_days} * event_count >= {factor} * prior_count"
        )
        .selectExpr(
            *keys,
            "event_date",
            "event_count",
            "prior_count",
            f"try_divide({baseline_days} * event_count, prior_count) AS rate_ratio",
            "max_mag",
        )
    )


def strongest_events(enriched_events: DataFrame, k: int = 5) -> DataFrame:
    """Rank the ``k`` strongest events per country and month, breaking ties by earliest time."""
    time_ms = col("time_ms")
    keys = ["country_code", "event_month"]
    events_with_mag = enriched_events.filter("mag IS NOT NULL").withColumn(
        "event_month", event_month(time_ms)
    )
    ranked = top_per_group(events_with_mag, keys, [desc("mag"), time_ms, "event_id"], k)
    event_ts = millis_to_ts(time_ms).alias("event_ts")
    return ranked.select(*keys, "rank", "event_id", event_ts, "mag", "title")


def map_cells(events: DataFrame) -> DataFrame:
    """Aggregate events into map cells at the finest zoom level, then roll up to every level."""
    min_cell_size = ZOOM_DEGREES[-1]
    cells = events.groupBy(
        expr(f"floor(latitude / {min_cell_size}D) AS y"),
        expr(f"floor(longitude / {min_cell_size}D) AS x"),
    ).agg(
        expr("count(*) AS event_count"),
        expr(f"count_if(sig >= {HIGH_SIG}) AS high_count"),
        expr("max(mag) AS max_mag"),
        expr("max(depth_km) AS max_depth_km"),
    )
    scales = lit([size / min_cell_size for size in ZOOM_DEGREES])
    return (
        cells.select("*", posexplode(scales).alias("zoom", "scale"))
        .selectExpr(
            "*", "int(floor(y / scale)) AS cell_y", "int(floor(x / scale)) AS cell_x"
        )
        .groupBy("zoom", "cell_y", "cell_x")
        .agg(
            *(F.sum(name).alias(name) for name in ("event_count", "high_count")),
            *(F.max(name).alias(name) for name in ("max_mag", "max_depth_km")),
        )
    )


def stratified_sample(
    events: DataFrame, samples_per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``samples_per_stratum`` events per network and class, with sampling weights.

    Events are selected by a hash of the id, so the sample depends only on the input and the seed.
    """
    strata = with_sig_class(events).selectExpr(
        "event_id", "struct(net, sig_class) AS stratum"
    )
    stratum_sizes = strata.groupBy("stratum").agg(count("*").alias("stratum_size"))
    hash_order = [xxhash64(lit(seed), "event_id"), "event_id"]
    return (
        top_per_group(strata, ["stratum"], hash_order, samples_per_stratum)
        .join(stratum_sizes, "stratum")
        .selectExpr(
            "event_id",
            "stratum.*",
            "stratum_size",
            f"stratum_size / least(stratum_size, {samples_per_stratum}) AS weight",
        )
    )
