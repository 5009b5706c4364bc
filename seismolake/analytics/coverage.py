"""Coverage of scheduled pulls: request windows, gaps and required lookback periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, unix_date

from seismolake.functions.times import DAY_MS
from seismolake.operators.ordered import with_range_slice, with_running_aggregates
from seismolake.operators.payloads import is_usable, parse_payloads
from seismolake.operators.sizing import materialize_lookup
from seismolake.storage import materialize

# Date ranges are bucketed into blocks of this many days to turn a range join into an equi-join.
_BLOCK_DAYS = 32


def _explode_day_blocks(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each day-number range ``[start, end)`` into one row per overlapping ``block``."""
    first_block = f"floor({start} / {_BLOCK_DAYS})"
    last_block = f"floor(({end} - 1) / {_BLOCK_DAYS})"
    blocks_sql = f"explode(sequence({first_block}, {last_block})) AS block"
    return ranges.filter(f"{start} < {end}").selectExpr("*", blocks_sql)


def coverage_gaps(responses: DataFrame) -> DataFrame:
    """Find date ranges with no usable response and count the failed requests overlapping each."""
    windows = materialize(
        parse_payloads(responses).select(
            "request_id",
            unix_date("start_date").alias("first_day"),
            unix_date("end_date").alias("end_day"),
            is_usable().alias("usable"),
        )
    )
    gaps = materialize(_find_uncovered_ranges(windows))
    gap_blocks = broadcast(
        _explode_day_blocks(gaps, "gap_start", "gap_end")
    )  # At most one row per day
    failure_counts = (
        _explode_day_blocks(windows.filter("NOT usable"), "first_day", "end_day")
        .join(gap_blocks, "block")
        .filter("first_day < gap_end AND gap_start < end_day")
        .groupBy("gap_start")
        .agg(count_distinct("request_id").alias("requests"))
    )
    return gaps.join(failure_counts, "gap_start", "left").selectExpr(
        "date_from_unix_date(gap_start) AS gap_start",
        "date_from_unix_date(gap_end) AS gap_end",
        "gap_end - gap_start AS day_count",
        "nvl(requests, 0) AS failed_requests",
    )


def _find_uncovered_ranges(windows: DataFrame) -> DataFrame:
    # Add zero-length sentinel ranges at both ends of the period to detect leading and trailing gaps.
    period = windows.agg(
        F.min("first_day").alias("opens"), F.max("end_day").alias("closes")
    )
    sentinels = period.filter("opens < closes").selectExpr(
        "stack(2, opens, opens, closes, closes)"
    )
    covered = windows.filter("usable AND first_day < end_day").select(
        "first_day", "end_day"
    )
    # The unpartitioned window processes at most one row per calendar day.
    ranges = (
        covered.union(sentinels)
        .groupBy("first_day")
        .agg(F.max("end_day").alias("end_day"))
    )
    preceding_window = Window.orderBy("first_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gaps = ranges.select(F.max("end_day").over(preceding_window), "first_day").toDF(
        "gap_start", "gap_end"
    )
    return gaps.filter("gap_start < gap_end")


def lookback_capture_rates(events: DataFrame, max_lookback_days: int = 30) -> DataFrame:
    """Compute the share of final revisions captured by daily pulls, per network and lookback."""
    delay_sql = f"floor(updated_ms / {DAY_MS}) - floor(time_ms / {DAY_MS})"
    delay_counts = (
        events.filter("updated_ms IS NOT NULL")
        .groupBy(
            "net",
            expr(f"least(greatest({delay_sql}, 0), {max_lookback_days}) AS delay_days"),
        )
        .agg(expr("count(*) AS events"))
    )
    return (
        delay_counts.selectExpr(
            "*", f"explode(sequence(1, {max_lookback_days})) AS lookback_days"
        )
        .groupBy("net", "lookback_days")
        .agg(
            expr("sum(events) AS event_count"),
            expr("sum(if(delay_days < lookback_days, events, 0)) AS caught_count"),
        )
        .selectExpr("*", "caught_count / event_count AS caught_share")
    )


def window_counts(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count the events matching each resolved request's window and minimum magnitude.

    To avoid joining requests to individual events, events are pre-aggregated into a histogram by
    day and magnitude. A running sum in descending magnitude order gives each day's count at every
    threshold, and identical requests share one sum over their days.
    """
    neg_inf_sql = "double('-infinity')"
    selection_sql = (
        "struct(unix_date(window_start) AS first_day, unix_date(window_end) AS end_day, "
        f"nvl(min_magnitude, {neg_inf_sql}) AS mag) AS selection"
    )
    requests = requests.selectExpr("*", selection_sql)
    histogram = materialize(
        events.selectExpr(
            f"floor(time_ms / {DAY_MS}) AS day", f"nvl(mag, {neg_inf_sql}) AS mag"
        )
        .groupBy("day", "mag")
        .agg(expr("count(*) AS events"))
    )
    event_days = _explode_day_blocks(
        histogram.select("day").distinct(), "day", "day + 1"
    )
    selections = requests.select("selection").distinct().select("*", "selection.*")
    requested_days = (
        _explode_day_blocks(selections, "first_day", "end_day")
        .join(broadcast(event_days), "block")  # At most one row per day
        .filter("first_day <= day AND day < end_day")
    )
    daily_counts = _count_events_by_mag_floor(
        requested_days.select("day", "mag").distinct(), histogram
    )
    counts = (
        requested_days.join(daily_counts, ["day", "mag"])
        .groupBy("selection")
        .agg(expr("sum(events_from_floor) AS events"))
    )
    return requests.join(materialize_lookup(counts), "selection", "left").selectExpr(
        "request_id",
        "status",
        "window_start",
        "window_end",
        "if(status = 'ok', nvl(events, 0), NULL) AS event_count",
    )


def _count_events_by_mag_floor(
    thresholds: DataFrame, histogram: DataFrame
) -> DataFrame:
    """Count each day's events at or above each magnitude threshold."""
    combined = histogram.selectExpr("*", "true AS observed").union(
        thresholds.selectExpr("*", "0", "false")
    )
    order_by = ["mag", "observed"]
    running_sums = {"events_from_floor": col("events")}
    sliced = with_range_slice(combined, ["day"], order_by)
    return with_running_aggregates(
        sliced, ["day"], order_by, running_sums, descending=True
    ).filter("NOT observed")
