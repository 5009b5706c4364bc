"""Backfill a streaming job from historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seismolake import storage
from seismolake.layout import collect_run_dates
from seismolake.operators.sizing import ensure_min_partitions
from seismolake.streaming.job import StreamJob


def backfill(
    job_factory: Callable[[], StreamJob],
    history: DataFrame,
    inbox: str,
    run_column: str = "run_date",
    num_chunks: int = 2,
) -> DataFrame:
    """Replay history into ``inbox`` in chunks of runs, oldest first, and return the job's result.

    The job is stopped after each chunk and restarted from its checkpoint for the next.
    """
    spark = history.sparkSession
    run_dates = collect_run_dates(history, run_column)
    chunk_starts = [
        run_dates[len(run_dates) * i // num_chunks]
        for i in range(1, num_chunks)
        if run_dates
    ]
    chunk_id = sum(
        ((col(run_column) >= start).cast("int") for start in chunk_starts), lit(0)
    )
    with storage.staging_folder(spark, inbox) as staging_path:
        ensure_min_partitions(history).withColumn("span", chunk_id).write.parquet(
            staging_path, partitionBy="span"
        )
        for i in range(num_chunks):
            if storage.exists(spark, f"{staging_path}/span={i}"):
                storage.move_files(spark, f"{staging_path}/span={i}", inbox)
            job_factory().catch_up(inbox)
    return job_factory().result()
