"""Streaming jobs that ingest and monitor feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from seismolake import schemas
from seismolake.operators.flatten import flatten
from seismolake.operators.payloads import (
    explode_features,
    is_usable,
    parse_payloads,
    with_feature,
)
from seismolake.sinks.batches import KeyedTable
from seismolake.streaming.job import StreamJob, TableUpdateJob


class PayloadIngest(StreamJob):
    """Appends the features of each response exactly once and quarantines unusable responses."""

    input_schema = schemas.RESPONSES

    _FEATURES = (
        "response_id bigint, feature_index int, run_date date, event_id string, time_ms bigint, "
        "updated_ms bigint, longitude double, latitude double, mag double"
    )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        payloads = parse_payloads(stream).withColumn("run_date", col("start_date"))
        features = flatten(
            with_feature(explode_features(payloads, "response_id", "run_date"))
        )
        outputs = {
            "features": features.select(*schemas.names(self._FEATURES)),
            "rejected": payloads.filter(~is_usable()).select(
                *schemas.names(schemas.REJECTED_RESPONSES)
            ),
        }
        return {
            name: df.writeStream.format("parquet").option("path", f"{self.root}/{name}")
            for name, df in outputs.items()
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._FEATURES).parquet(f"{self.root}/features")

    def rejected(self) -> DataFrame:
        """Read the quarantined responses with their rejection reasons."""
        return self.spark.read.schema(schemas.REJECTED_RESPONSES).parquet(
            f"{self.root}/rejected"
        )


class FeedHealth(TableUpdateJob):
    """Counts attempts, retries, failures, unusable payloads and features per UTC hour."""

    input_schema = schemas.RESPONSES

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            "hour_start timestamp, response_count bigint, retry_count bigint, "
            "failed_count bigint, bad_payload_count bigint, feature_count bigint"
        )
        self._hours = KeyedTable(spark, f"{root}/hours", schema, ["hour_start"])

    def changes(self, stream: DataFrame) -> DataFrame:
        hour_start = expr(
            "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600)"
        )
        return (
            parse_payloads(stream)
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                expr("count(*) AS response_count"),
                expr("count_if(attempt > 1) AS retry_count"),
                expr("count_if(http_status IS DISTINCT FROM 200) AS failed_count"),
                expr(
                    "count_if(http_status = 200 AND shape != 'object') AS bad_payload_count"
                ),
                expr("sum(nvl(array_size(features), 0)) AS feature_count"),
            )
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._hours.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()
