"""Writers for layers partitioned by run date."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from enum import Enum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr

from seismolake import schemas, storage
from seismolake.layout import Layer, validate_run_dates, in_runs
from seismolake.session import overriding
from seismolake.sources.layers import empty_frame, read_folders, read_runs

_CONCURRENT_JOBS = 8
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

logger = logging.getLogger(__name__)


class FileLayout(Enum):
    """Strategy for distributing a run's rows across output files."""

    BALANCED = "files of an even size, so a hot run is shared among many tasks"
    AS_THEY_ARE = "no shuffle, for rows that were read from run folders"
    SINGLE = "one file per run, for aggregates only"


@dataclass(frozen=True)
class WrittenRuns:
    """Write result passed to the next stage: the output layer and the row count per run."""

    layer: Layer
    row_counts: Mapping[date, int]

    @property
    def run_dates(self) -> list[date]:
        """The dates of the overwritten runs, oldest first."""
        return sorted(self.row_counts)

    @property
    def filled_runs(self) -> list[date]:
        """The dates of the non-empty runs."""
        return [run for run in self.run_dates if self.row_counts[run]]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read only these run partitions from storage."""
        return read_runs(spark, self.layer, self.filled_runs)

    def report(self) -> list[dict]:
        """Return a JSON-serializable summary of each run for logging or storage."""
        return [
            {
                "run_date": run.isoformat(),
                "path": self.layer.run_path(run),
                "row_count": count,
            }
            for run, count in sorted(self.row_counts.items())
        ]

    @classmethod
    def from_storage(
        cls, spark: SparkSession, layer: Layer, run_dates: Iterable[date]
    ) -> "WrittenRuns":
        """Build an instance from run partitions written by an earlier job. Fail if any is missing."""
        runs = validate_run_dates(run_dates)
        counts = read_runs(spark, layer, runs).groupBy("run_date").count().collect()
        return cls(layer, dict.fromkeys(runs, 0) | dict(counts))

    @classmethod
    def from_report(cls, layer: Layer, report: Iterable[dict]) -> "WrittenRuns":
        """Build an instance from the output of ``report``."""
        return cls(
            layer,
            {date.fromisoformat(run["run_date"]): run["row_count"] for run in report},
        )


def run_summary(spark: SparkSession, **layers: WrittenRuns) -> DataFrame:
    """Return row counts with one row per run and one column per named layer."""
    runs = sorted({run for written in layers.values() for run in written.row_counts})
    counts = {
        name: pa.array([written.row_counts.get(run, 0) for run in runs], pa.int64())
        for name, written in layers.items()
    }
    return spark.createDataFrame(
        pa.table({"run_date": pa.array(runs, pa.date32()), **counts})
    )


def for_each_run(action: Callable[[date], None], run_dates: Iterable[date]) -> None:
    """Call ``action`` for each run date in a thread pool, so small Spark jobs run concurrently."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        list(pool.map(action, run_dates))


def write_runs(
    df: DataFrame,
    layer: Layer,
    run_dates: Iterable[date],
    file_layout: FileLayout = FileLayout.BALANCED,
    order: Sequence[str | Column] = (),
    keep_empty: bool = True,
) -> WrittenRuns:
    """Overwrite only the given run partitions of a layer with the matching rows of ``df``.

    A single job writes and counts all runs. A run with no rows is overwritten with a schema-only
    file, unless ``keep_empty`` is false and its partition does not exist yet.
    """
    spark = df.sparkSession
    runs = validate_run_dates(run_dates)
    output_df = df.filter(in_runs(runs)).selectExpr(*schemas.names(layer.schema))
    if file_layout is FileLayout.SINGLE:
        output_df = output_df.repartition("run_date")
    elif file_layout is FileLayout.BALANCED and len(runs) > 1:
        output_df = output_df.hint("rebalance", "run_date")
    counts = _overwrite_non_empty_runs(output_df, layer, runs, order)

    # Dynamic partition overwrite leaves stale rows in partitions that receive no new data.
    empty_runs = {run for run in runs if counts[run] == 0}
    if empty_runs and not keep_empty:
        empty_runs = {
            run for run in empty_runs if storage.exists(spark, layer.run_path(run))
        }
    empty_df = empty_frame(spark, layer.schema).drop("run_date")

    def truncate_partition(run: date) -> None:
        empty_df.write.save(
            layer.run_path(run), layer.format, "overwrite", **layer.options
        )

    for_each_run(truncate_partition, empty_runs)
    for run, count in counts.items():
        logger.info("wrote %d rows to %s", count, layer.run_path(run))
    return WrittenRuns(layer, counts)


def add_batch(
    df: DataFrame, layer: Layer, batch_id: int
) -> tuple[list[date], DataFrame]:
    """Write a micro-batch to its own subpartition of each run, so that a retry overwrites it.

    Returns the run dates in the batch and the batch's rows read back from storage.
    """
    observation = Observation()
    output_df = df.selectExpr(*schemas.names(layer.schema), f"{batch_id} AS batch")
    output_df = output_df.hint("rebalance", "run_date").observe(
        observation, collect_set("run_date")
    )
    options = {"partitionOverwriteMode": "dynamic", **layer.options}
    with overriding(df.sparkSession, {_MIN_PARTITION_SIZE_SETTING: "1b"}):
        output_df.write.save(
            layer.path, layer.format, "overwrite", ["run_date", "batch"], **options
        )
    runs = sorted(run for runs in observation.get.values() for run in runs)
    paths = [f"{layer.run_path(run)}/batch={batch_id}" for run in runs]
    return runs, read_folders(df.sparkSession, layer, paths)


def _overwrite_non_empty_runs(
    df: DataFrame, layer: Layer, runs: Sequence[date], order: Sequence[str | Column]
) -> dict[date, int]:
    """Overwrite the run partitions present in ``df``, counting rows per run during the write."""
    # Observations do not support grouping. A top-k sketch is exact when k exceeds the run count.
    observation, k = Observation(), len(runs) + 1
    counts_expr = expr(f"approx_top_k(run_date, {k}, {2 * k + 8}) AS tally")
    observed_df = df.observe(observation, counts_expr, expr("count(*) AS total"))
    writer = observed_df.sortWithinPartitions("run_date", *order).write.partitionBy(
        "run_date"
    )
    options = {"partitionOverwriteMode": "dynamic", **layer.options}
    # File-open overhead dominates for small files, so spread even small writes across all cores.
    with overriding(df.sparkSession, {_MIN_PARTITION_SIZE_SETTING: "1b"}):
        writer.save(layer.path, layer.format, "overwrite", **options)

    # Spark reports no observed metrics when it optimizes the plan to an empty relation.
    metrics = observation.get or {"tally": [], "total": 0}
    counts = dict.fromkeys(runs, 0) | dict(metrics["tally"])
    if sum(counts.values()) != metrics["total"]:
        raise RuntimeError(
            f"the counts per run do not add up to the rows written to {layer.path}"
        )
    return counts
