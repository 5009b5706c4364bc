"""Streaming activity aggregations: daily rollups, sliding windows and sessionization."""

from itertools import batched

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from seismolake.functions.geo import degree_cell, epicentre_columns
from seismolake.functions.times import HOUR_MS, event_date
from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.flatten import flatten
from seismolake.operators.intervals import with_island
from seismolake.sinks.batches import KeyedTable
from seismolake.storage import cached
from seismolake.streaming.job import TableUpdateJob, collect_distinct_with_batch_ids


class DeduplicatedRollup(TableUpdateJob):
    """Maintains the daily magnitude rollup, deduplicating records within and across batches."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)

        def merge_aggregates(grouped: GroupedData) -> DataFrame:
            return grouped.agg(
                expr("sum(quake_count) AS quake_count"),
                expr("max(max_magnitude) AS max_magnitude"),
                expr("min(min_magnitude) AS min_magnitude"),
                expr("sum(magnitude_sum) AS magnitude_sum"),
                expr("sum(magnitude_count) AS magnitude_count"),
            )

        schema = (
            "event_date date, quake_count bigint, max_magnitude double, min_magnitude double, "
            "magnitude_sum double, magnitude_count bigint"
        )
        self._days = KeyedTable(
            spark, f"{root}/days", schema, ["event_date"], combine=merge_aggregates
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        records = flatten(stream).select(
            "record_id",
            event_date(col("time_ms")).alias("event_date"),
            expr("nvl2(event_id, 1L, 0L) AS quake_count"),
            "mag",
        )
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
        is_new = expr("min(mark) = max(mark) AS is_new")
        return (
            self.marked(records).groupBy(*records.columns).agg(is_new).filter("is_new")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        mag_cols = dict.fromkeys(
            ("max_magnitude", "min_magnitude", "magnitude_sum"), col("mag")
        )
        with_counts = changes.withColumn("magnitude_count", expr("nvl2(mag, 1L, 0L)"))
        self._days.upsert(with_counts.withColumns(mag_cols), batch_id)

    def result(self) -> DataFrame:
        return self._days.read().selectExpr(
            "event_date",
            "quake_count",
            "max_magnitude",
            "try_divide(magnitude_sum, magnitude_count) AS avg_magnitude",
            "min_magnitude",
        )


class SlidingActivity(TableUpdateJob):
    """Counts reports and distinct events per network in sliding windows with a one-hour slide.

    Streaming state tracks the hours in which each network has reported each event. An event
    increments a window's count only if none of its previously seen hours fall in that window, so
    a batch never reads the stored table, regardless of the size of the affected windows.
    """

    def __init__(self, spark: SparkSession, root: str, window_hours: int = 6):
        super().__init__(spark, root)

        def merge_aggregates(grouped: GroupedData) -> DataFrame:
            return grouped.agg(
                expr("max(report_count) AS report_count"),
                expr("sum(event_count) AS event_count"),
                expr("max(max_mag) AS max_mag"),
            )

        schema = "start bigint, net string, report_count bigint, event_count bigint, max_mag double"
        keys = ["start", "net"]
        self._windows = KeyedTable(
            spark, f"{root}/windows", schema, keys, combine=merge_aggregates
        )
        self._hours = window_hours

    def _starts(self, hours_col: str) -> str:
        return f"flatten(transform({hours_col}, hour -> sequence(hour - {self._hours - 1}, hour)))"

    def changes(self, stream: DataFrame) -> DataFrame:
        hour_expr = f"floor(time_ms / {HOUR_MS}) AS hour"
        # Fan each report out to per-event state (null start) and per-window state (null event_id).
        start_expr = f"explode(array_append(sequence(hour - {self._hours - 1}, hour), NULL)) AS start"
        event_cols = {
            c: expr(f"if(start IS NULL, {c}, NULL)") for c in ("event_id", "hour")
        }
        aggregates = (
            filter_valid_reports(flatten(stream))
            .selectExpr("net", "event_id", "mag", hour_expr)
            .selectExpr("*", start_expr)
            .withColumns(event_cols)
            .transform(self.marked)
            .groupBy("net", "event_id", "start")
            .agg(
                count("*").alias("report_count"),
                F.max("mag").alias("max_mag"),
                collect_distinct_with_batch_ids("hour"),
            )
        )
        return self.split_seen(aggregates)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        totals = changes.filter("event_id IS NULL").select(
            "net", "start", "report_count", "max_mag"
        )
        new_starts_expr = (
            f"explode(array_except({self._starts('fresh')}, {self._starts('known')}))"
        )
        increments = changes.selectExpr(
            "net", f"{new_starts_expr} AS start", "1L AS event_count"
        )
        self._windows.upsert(
            totals.unionByName(increments, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self._windows.read().selectExpr(
            f"timestamp_millis(start * {HOUR_MS}) AS window_start",
            f"timestamp_millis((start + {self._hours}) * {HOUR_MS}) AS window_end",
            "net",
            "report_count",
            "event_count",
            "max_mag",
        )


class SwarmSessionizer(TableUpdateJob):
    """Detects swarms by grouping the reports in each one-degree cell into gap-based sessions.

    Time is bucketed into slots the length of the session gap. Reports in the same slot always
    belong to the same session (burst), so sessions are built from a few slots per day rather than
    from individual reports. A late report may bridge two stored sessions, which are then replaced.

    Distinct event counts are maintained incrementally. Each event ID contributes +1 per slot it
    appears in and -1 per consecutive pair of those slots, netting 1 in every session containing
    it. The delta for a pair that crosses a session boundary stays in ``pending`` and is applied
    if a later merge puts both slots in the same session.
    """

    _CELL = ("cell_lat", "cell_lon")
    _KEYS = (*_CELL, "first_ms", "last_ms", "last_day")

    def __init__(
        self, spark: SparkSession, root: str, gap_hours: int = 6, min_events: int = 5
    ):
        super().__init__(spark, root)
        schema = (
            "cell_lat int, cell_lon int, first_ms bigint, last_ms bigint, last_day date, "
            "event_count bigint, max_mag double, "
            "pending array<struct<low: bigint, high: bigint, events: bigint>>"
        )
        self._bursts = KeyedTable(
            spark, f"{root}/bursts", schema, self._KEYS, "last_day"
        )
        self._gap_ms = gap_hours * HOUR_MS
        self._min_events = min_events

    def _slot(self, millis_col: str) -> str:
        return f"floor({millis_col} / {self._gap_ms})"

    def changes(self, stream: DataFrame) -> DataFrame:
        slot = self._slot("time_ms")
        # Fan each report out to per-event state (null slot) and per-slot state (null event_id).
        fan_out_expr = f"stack(2, event_id, NULL, {slot}, NULL, {slot}, NULL) AS (event_id, slot, visited)"
        aggregates = (
            filter_valid_reports(flatten(stream))
            .select(
                *degree_cell(*epicentre_columns()), "time_ms", "mag", expr(fan_out_expr)
            )
            .transform(self.marked)
            .groupBy(*self._CELL, "event_id", "slot")
            .agg(
                expr("min(time_ms) AS first_ms"),
                expr("max(time_ms) AS last_ms"),
                expr("max(mag) AS max_mag"),
                collect_distinct_with_batch_ids("visited"),
            )
        )
        return self.split_seen(aggregates)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        cell_keys = list(self._CELL)
        slots = changes.filter("event_id IS NULL").drop("event_id", "known", "fresh")
        stored_sessions = self._bursts.read(batch_id, only=self._near(slots)).join(
            slots, cell_keys, "left_semi"
        )
        incoming_slots = slots.join(
            self._bookings(changes), [*cell_keys, "slot"], "left"
        )
        intervals = stored_sessions.unionByName(
            incoming_slots, allowMissingColumns=True
        )
        with cached(
            with_island(intervals, cell_keys, "first_ms", "last_ms", self._gap_ms)
        ) as sessionized:
            window = f"OVER (PARTITION BY {', '.join(cell_keys)}, island)"
            affected = sessionized.selectExpr(
                "*",
                f"max(last_ms) {window} AS island_end",
                f"count(slot) {window} AS new_slots",
            ).filter("new_slots > 0")
            is_superseded = (
                "slot IS NULL AND (first_ms != island OR last_ms != island_end)"
            )
            tombstones = affected.filter(is_superseded).selectExpr(
                *self._KEYS, "true AS removed"
            )
            updates = self._merged(affected).unionByName(
                tombstones, allowMissingColumns=True
            )
            self._bursts.upsert(updates, batch_id)

    def _near(self, slots: DataFrame) -> str:
        """Build a data-skipping predicate for sessions within about a day of the given slots.

        The number of ranges is bounded by the time span covered, not by the row count.
        """
        bucket_ms = 4 * self._gap_ms
        bucket_rows = slots.selectExpr("floor(slot / 4)").distinct().collect()
        buckets = {
            bucket + offset for (bucket,) in bucket_rows for offset in (-1, 0, 1)
        }
        starts = sorted(
            bucket * bucket_ms for bucket in buckets if bucket - 1 not in buckets
        )
        ends = sorted(
            (bucket + 1) * bucket_ms for bucket in buckets if bucket + 1 not in buckets
        )
        predicates = [
            f"last_ms >= {start} AND first_ms <= {end}"
            for start, end in zip(starts, ends)
        ]
        while (
            len(predicates) > 1
        ):  # Build a balanced OR tree to avoid a stack overflow.
            predicates = [f"({' OR '.join(pair)})" for pair in batched(predicates, 2)]
        return predicates[0]

    def _bookings(self, changes: DataFrame) -> DataFrame:
        """Compute event count deltas for the event IDs that are new to each slot.

        A delta applies to a session spanning slots ``low`` to ``high``. An event's new slots are
        inserted in ascending order, each splitting the pair formed by its previous and next slots.
        """
        new_slots = changes.selectExpr(
            *self._CELL, "known", "fresh", "explode(fresh) AS slot"
        )
        with_neighbours = new_slots.selectExpr(
            *self._CELL,
            "slot",
            "array_max(filter(known || fresh, other -> other < slot)) AS earlier",
            "array_min(filter(known, other -> other > slot)) AS later",
        )
        deltas_expr = """stack(4,
            slot, slot, 1,  earlier, slot, -1,  slot, later, -1,  earlier, later, 1
        ) AS (low, high, events)"""
        return (
            with_neighbours.selectExpr(*self._CELL, "slot", deltas_expr)
            .dropna()
            .groupBy(*self._CELL, "slot", "low", "high")
            .agg(F.sum("events").alias("events"))
            .groupBy(*self._CELL, "slot")
            .agg(expr("collect_list(struct(low, high, events)) AS pending"))
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge each island's stored sessions and incoming slots into a single session."""
        in_session = f"each.low >= {self._slot('island')} AND each.high <= {self._slot('island_end')}"
        count_delta = f"aggregate(filter(pending, each -> {in_session}).events, 0L, (a, b) -> a + b)"
        islands = intervals.groupBy(*self._CELL, "island", "island_end").agg(
            expr("nvl(sum(event_count), 0) AS event_count"),
            expr("max(max_mag) AS max_mag"),
            expr("flatten(collect_list(pending)) AS pending"),
        )
        return islands.selectExpr(
            *self._CELL,
            "island AS first_ms",
            "island_end AS last_ms",
            f"event_count + {count_delta} AS event_count",
            "max_mag",
            f"filter(pending, each -> NOT ({in_session})) AS pending",
        ).withColumn("last_day", event_date(col("last_ms")))

    def result(self) -> DataFrame:
        swarms = self._bursts.read().filter(col("event_count") >= self._min_events)
        return swarms.selectExpr(
            *self._CELL,
            "timestamp_millis(first_ms) AS first_ts",
            "timestamp_millis(last_ms) AS last_ts",
            "event_count",
            "max_mag",
        )
