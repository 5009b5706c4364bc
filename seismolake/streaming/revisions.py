"""Streaming jobs that track event revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    struct,
    when,
)

from seismolake.functions.significance import HIGH_SIG
from seismolake.functions.times import event_date, millis_to_ts
from seismolake.layout import in_runs, collect_run_dates
from seismolake.operators.enrich import enrich
from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.flatten import flatten
from seismolake.operators.nearest import nearest_place
from seismolake.operators.place_index import PlaceIndex
from seismolake.operators.revisions import revision_struct
from seismolake.operators.rollups import KPI_KEYS
from seismolake.sinks.batches import BatchLog, KeyedTable
from seismolake.streaming.job import TableUpdateJob


class LatestRevisions(TableUpdateJob):
    """Maintains a table of each event's latest revision, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            "event_id string, event_ts timestamp, updated_ms bigint, longitude double, "
            "latitude double, mag double, sig int, status string, delivery_count bigint"
        )
        self._events = KeyedTable(spark, f"{root}/events", schema, ["event_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        revision = revision_struct(
            "time_ms", "longitude", "latitude", "mag", "sig", "status"
        )
        return (
            filter_valid_reports(flatten(stream))
            .groupBy("event_id")
            .agg(F.max(revision).alias("latest"), count("*").alias("delivery_count"))
            .select("event_id", "delivery_count", "latest.*")
            .withColumn("event_ts", millis_to_ts(col("time_ms")))
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._events.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self._events.read()


class HighSignificanceAlerts(TableUpdateJob):
    """Logs one alert per event, in the first batch where a report reaches high significance.

    Reports are ordered by run date and record ID. ``place_index`` must use great-circle distance.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        place_index: PlaceIndex,
        min_sig: int = HIGH_SIG,
    ):
        super().__init__(spark, root)
        schema = (
            "event_id string, record_id bigint, run_date date, mag double, sig int, "
            "upgraded boolean, place_id bigint, country_code string, distance_km double"
        )
        self._log = BatchLog(spark, f"{root}/alerts", schema)
        self._towns = place_index
        self._min_sig = min_sig

    def changes(self, stream: DataFrame) -> DataFrame:
        is_high_sig = col("sig") >= self._min_sig
        order_cols = ("run_date", "record_id")
        alert = when(
            is_high_sig, struct(*order_cols, "mag", "sig", "latitude", "longitude")
        )
        mark = when(is_high_sig, col("mark"))
        events = (
            self.marked(filter_valid_reports(flatten(stream)))
            .groupBy("event_id")
            .agg(
                F.min(struct(*order_cols)).alias("first"),
                F.min(alert).alias("alert"),
                when(F.min(mark) == F.max(mark), F.min(mark)).alias("only_high_batch"),
            )
        )
        new_alerts = self.marked(events).filter("only_high_batch = mark")
        return new_alerts.selectExpr(
            "event_id", "alert.*", "first.record_id != alert.record_id AS upgraded"
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        geocoded = nearest_place(changes, self._towns)
        self._log.append(
            geocoded.withColumnRenamed("distance", "distance_km"), batch_id
        )

    def result(self) -> DataFrame:
        return self._log.read().drop("batch")


class RevisedKpis(TableUpdateJob):
    """Maintains KPIs by day, country and significance as revisions move events between groups.

    A maximum cannot be retracted incrementally, so the days affected by a batch are re-aggregated
    from a narrow event table. Streaming state tracks every date reported for each event ID, so
    only those date partitions are read.
    """

    def __init__(self, spark: SparkSession, root: str, countries: PlaceIndex):
        super().__init__(spark, root)
        group_fields = "event_date date, country_code string, sig_class string"
        date_col = "event_date"
        event_schema = f"event_id string, {group_fields}, mag double"
        self._events = KeyedTable(
            spark, f"{root}/events", event_schema, [date_col, "event_id"], date_col
        )
        kpi_fields = "event_count: bigint, avg_mag: double, max_mag: double"
        # Store a day's groups in one row, so an upsert also drops groups that have no events left.
        groups_type = (
            f"array<struct<country_code: string, sig_class: string, {kpi_fields}>>"
        )
        self._days = KeyedTable(
            spark, f"{root}/kpis", f"{date_col} date, groups {groups_type}", [date_col]
        )
        self._countries = countries

    def changes(self, stream: DataFrame) -> DataFrame:
        revision = revision_struct("event_date", "longitude", "latitude", "mag", "sig")
        return (
            filter_valid_reports(flatten(stream))
            .withColumn("event_date", event_date(col("time_ms")))
            .groupBy("event_id")
            .agg(
                F.max(revision).alias("latest"), collect_set("event_date").alias("days")
            )
            .select("event_id", "days", "latest.*")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        event_days = enrich(changes, self._countries).withColumn("day", explode("days"))
        upsert_cols = {"removed": expr("day != event_date"), "event_date": col("day")}
        self._events.upsert(event_days.withColumns(upsert_cols), batch_id)

        affected_dates = changes.selectExpr("explode(days) AS event_date").distinct()
        kpis = (
            self._events.read(
                only=in_runs(
                    collect_run_dates(affected_dates, "event_date"), "event_date"
                )
            )
            .groupBy(*KPI_KEYS)
            .agg(
                expr("count(*) AS event_count"),
                expr("avg(mag) AS avg_mag"),
                expr("max(mag) AS max_mag"),
            )
        )
        groups = collect_list(struct(*kpis.columns[1:])).alias("groups")
        daily_kpis = kpis.groupBy("event_date").agg(groups)
        self._days.upsert(
            affected_dates.join(daily_kpis, "event_date", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return self._days.read().select("event_date", inline("groups"))
