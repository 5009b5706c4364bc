"""Helpers for paths, marker files and temporary storage on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, in the format used by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a marker file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _count_marker_versions(spark: SparkSession, folder: str) -> int:
    return sum(name.isdigit() for name in list_names(spark, folder))


def write_versioned_marker(spark: SparkSession, folder: str, text: str) -> None:
    """Write a new version of a marker as the next numbered file in ``folder``."""
    write_marker(spark, f"{folder}/{_count_marker_versions(spark, folder)}", text)


def read_latest_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the latest text written by ``write_versioned_marker``, if any."""
    return read_marker(spark, f"{folder}/{_count_marker_versions(spark, folder) - 1}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move newly written part files into a folder that may already contain files."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path)
    for status in file_system.listStatus(_resolve_hadoop_path(spark, source)[1]):
        source_file = status.getPath()
        # Avoid name collisions: a single write reuses file names across its partition folders.
        unique_name = source_file.getName().replace(
            "part-", f"part-{uuid.uuid4().hex[:8]}-", 1
        )
        if not file_system.rename(source_file, target_path.suffix(f"/{unique_name}")):
            raise OSError(f"could not move {source_file.toString()} to {target}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a newly written folder with a single rename, or file by file if the target exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        move_files(spark, source, target)
        return
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path under ``parent`` and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="seismolake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect metrics in the same pass. Metrics are 0 if it's empty."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in metrics.items())
    materialized = materialize(frame.observe(observation, *metric_exprs))
    return materialized, {name: observation.get.get(name) or 0 for name in metrics}


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for multiple writes and unpersist on exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
