"""Base classes for streaming jobs with a file source, checkpoints and persisted output."""

import uuid
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_except, current_timestamp, expr, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seismolake import schemas
from seismolake.session import overriding
from seismolake.storage import cached

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """A streaming job that consumes Parquet files as they arrive in a source folder (``inbox``).

    Output and checkpoints are stored under ``root`` and the object holds no state, so a new
    instance with the same root resumes where the previous one stopped. Watermarks are not used,
    because the feed sends revisions weeks late and timestamps that are years off.
    """

    input_schema: ClassVar[str] = schemas.RECORDS

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by stable names used in their checkpoint paths."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored output as of the last committed batch."""

    def start(
        self, inbox: str, every: str | None = None, **read_options: str
    ) -> list[StreamingQuery]:
        """Start the job's streaming queries.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the queries process all
        available data and stop. File source options like ``maxBytesPerTrigger`` limit batch size.
        """
        reader = self.spark.readStream.schema(self.input_schema).options(**read_options)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # The state partition count is fixed on first start. Default to the cluster's parallelism.
        num_cores = self.spark.sparkContext.defaultParallelism
        with overriding(
            self.spark,
            {
                _SHUFFLE_PARTITIONS_KEY: self.spark.conf.get(
                    _SHUFFLE_PARTITIONS_KEY, None
                )
                or num_cores
            },
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/_progress/{name}"
                )
                for name, writer in self.writers(reader.parquet(inbox)).items()
            ]

    def catch_up(self, inbox: str, **read_options: str) -> None:
        """Process all currently available files, then stop."""
        queries = self.start(inbox, **read_options)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class TableUpdateJob(StreamJob):
    """A streaming job that updates its output tables after each micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._instance = uuid.uuid4().hex

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a ``mark`` column that identifies the current micro-batch in streaming state.

        Marks are unordered hashes, so they are safe if the clock moves backwards across a restart.
        """
        return df.withColumn("mark", xxhash64(lit(self._instance), current_timestamp()))

    def split_seen(self, aggregates: DataFrame) -> DataFrame:
        """Split ``seen`` into ``known`` (from earlier batches) and ``fresh`` (new) values."""
        known_values = expr(
            "array_distinct(filter(seen, entry -> entry.mark != mark).value)"
        )
        df = self.marked(aggregates).withColumn("known", known_values)
        return df.withColumn("fresh", array_except("seen.value", "known")).drop(
            "seen", "mark"
        )

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. Aggregations emit only the groups updated by each batch."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a batch can be replayed after a restart."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(changes: DataFrame, batch_id: int) -> None:
            # Stateful streams disable AQE. Re-enable it, since this callback runs batch queries.
            with overriding(changes.sparkSession, {_AQE_ENABLED_KEY: "true"}), cached(
                changes
            ):
                # count() evaluates every partition, which is required to commit streaming state.
                if changes.count():
                    self.apply(changes, batch_id)

        writer = self.changes(stream).writeStream.outputMode("update")
        return {"main": writer.foreachBatch(process_batch)}


def collect_distinct_with_batch_ids(column: str) -> Column:
    """Collect a column's distinct non-null values, paired with their batch marks, as ``seen``."""
    return expr(
        f"collect_set(nvl2({column}, struct({column} AS value, mark), NULL)) AS seen"
    )
