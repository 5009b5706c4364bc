"""Streaming jobs whose output is partitioned by run."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.streaming import DataStreamWriter

from seismolake import schemas
from seismolake.functions.times import event_date, millis_to_ts
from seismolake.layout import CuratedLake
from seismolake.operators.enrich import enrich
from seismolake.operators.filters import filter_valid_reports
from seismolake.operators.flatten import flatten
from seismolake.operators.payloads import (
    is_usable,
    validate_responses,
    payloads_to_records,
)
from seismolake.operators.place_index import PlaceIndex
from seismolake.operators.revisions import current_events, revision_struct
from seismolake.plans.curated import build_gold, build_silver
from seismolake.sinks.batches import BatchLog, KeyedTable
from seismolake.sinks.runs import add_batch
from seismolake.sources.layers import read_layer, read_runs
from seismolake.streaming.job import TableUpdateJob, collect_distinct_with_batch_ids


class IncrementalRuns(TableUpdateJob):
    """Incrementally loads record files into the curated bronze, silver and gold layers.

    Each micro-batch is appended to its runs' bronze partitions. The affected runs are then rebuilt
    from all their records, so the job is idempotent and matches the batch job in any arrival order.
    Other runs are neither read nor written. The root must not be shared with another job.
    """

    def __init__(self, spark: SparkSession, root: str, countries: PlaceIndex):
        super().__init__(spark, root)
        self.lake = CuratedLake(root)
        self._countries = countries

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._take_records(changes, batch_id)

    def _take_records(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Append records to bronze, rebuild the affected runs and return the records as stored."""
        runs, stored_records = add_batch(records, self.lake.records, batch_id)
        silver = build_silver(
            read_runs(self.spark, self.lake.records, runs), self.lake, runs
        )
        build_gold(self.spark, silver, self._countries, self.lake)
        return stored_records

    def result(self) -> DataFrame:
        return read_layer(self.spark, self.lake.kpis)


class FeedToCatalog(IncrementalRuns):
    """Loads feed responses into all layers and maintains a single ``catalog`` across runs.

    Usable payloads are archived and the rest are quarantined. The typed records are written from
    that archive, so every other stream and analysis can read from this job's bronze layer.
    """

    input_schema = schemas.RESPONSES

    _REVISED = (
        "run_date date, event_ts timestamp, longitude double, latitude double, mag double, "
        "sig int, net string, country_code string, sig_class string"
    )

    def __init__(self, spark: SparkSession, root: str, countries: PlaceIndex):
        super().__init__(spark, root, countries)

        def get_latest_revisions(events: GroupedData) -> DataFrame:
            revision = F.max(revision_struct(*schemas.names(self._REVISED))).alias(
                "latest"
            )
            return events.agg(revision).select("event_id", "latest.*")

        schema = (
            f"event_id string, updated_ms bigint, record_id bigint, {self._REVISED}"
        )
        self.catalog = KeyedTable(
            spark, f"{root}/catalog", schema, ["event_id"], combine=get_latest_revisions
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return validate_responses(stream_df).withColumn("run_date", col("start_date"))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        add_batch(changes.filter(~is_usable()), self.lake.rejected, batch_id)
        _, payloads = add_batch(
            changes.filter(is_usable()), self.lake.payloads, batch_id
        )
        events = current_events(
            flatten(self._take_records(payloads_to_records(payloads), batch_id))
        )
        events_with_ts = events.withColumn("event_ts", millis_to_ts(col("time_ms")))
        self.catalog.upsert(enrich(events_with_ts, self._countries), batch_id)

    def result(self) -> DataFrame:
        gold = read_layer(self.spark, self.lake.gold)
        gold_counts = gold.groupBy("event_id").agg(count("*").alias("gold_rows"))
        run_date, event_ts, *attribute_columns = schemas.names(self._REVISED)
        columns = (
            "event_id",
            run_date,
            event_ts,
            "updated_ms",
            *attribute_columns,
            "gold_rows",
        )
        return self.catalog.read().join(gold_counts, "event_id").select(*columns)


class LateArrivals(TableUpdateJob):
    """Reports late-arriving rows by run date and event date, and stores those rows.

    Runs must arrive in order, though one run may span several micro-batches. Streaming state tracks
    each id's first run and late event dates, so a batch does not need to read stored data.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)

        def merge_counts(grouped: GroupedData) -> DataFrame:
            return grouped.agg(
                expr("max(late_rows) AS late_rows"),
                expr("sum(event_count) AS event_count"),
                expr("sum(unseen_count) AS unseen_count"),
            )

        keys = ["run_date", "event_date"]
        count_fields = "late_rows bigint, event_count bigint, unseen_count bigint"
        report_schema = f"run_date date, event_date date, {count_fields}"
        late_schema = f"{schemas.RECORDS}, event_date date"
        self._report = KeyedTable(
            spark, f"{root}/report", report_schema, keys, combine=merge_counts
        )
        self.late_rows = BatchLog(spark, f"{root}/late", late_schema, day="run_date")

    def _dated(self, stream_df: DataFrame) -> DataFrame:
        reports = filter_valid_reports(
            flatten(stream_df.withColumn("record", struct("*")))
        )
        return reports.select(
            "record.*", event_date(col("time_ms")).alias("event_date")
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        late_df = self._dated(stream_df).filter("event_date < run_date")
        late_writer = late_df.writeStream.foreachBatch(self.late_rows.append)
        return super().writers(stream_df) | {"late": late_writer}

    def changes(self, stream_df: DataFrame) -> DataFrame:
        late_expr = (
            "if(event_date < run_date, struct(run_date, event_date), NULL) AS late"
        )
        # Each row updates the state keyed by its id and, if late, the state keyed by its dates.
        aggregated_df = (
            self._dated(stream_df)
            .selectExpr("id", "run_date", late_expr)
            .selectExpr(
                "run_date", "late", "stack(2, id, NULL, NULL, late) AS (id, day)"
            )
            .filter("id IS NOT NULL OR day IS NOT NULL")
            .transform(self.marked)
            .groupBy("id", "day")
            .agg(
                F.min("run_date").alias("first_run"),
                count("*").alias("rows"),
                collect_distinct_with_batch_ids("late"),
            )
        )
        return self.split_seen(aggregated_df)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        row_counts = changes.filter("id IS NULL").selectExpr(
            "day.*", "rows AS late_rows"
        )
        event_counts = (
            changes.filter("id IS NOT NULL")
            .selectExpr("first_run", "inline(fresh)")
            .selectExpr(
                "*", "1L AS event_count", "bigint(first_run = run_date) AS unseen_count"
            )
        )
        self._report.upsert(
            row_counts.unionByName(event_counts, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        days_late = "datediff(run_date, event_date) AS days_late"
        count_columns = ("late_rows", "event_count", "unseen_count")
        return self._report.read().selectExpr(
            "run_date", "event_date", days_late, *count_columns
        )
