"""Read stored layers using their declared schemas."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seismolake import schemas, storage
from seismolake.layout import Layer, validate_run_dates
from seismolake.operators.flatten import with_run_date
from seismolake.operators.payloads import parse_features, with_json_shape
from seismolake.session import overriding

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def read_folders(
    spark: SparkSession, layer: Layer, folders: Sequence[str], **options: str
) -> DataFrame:
    """Read the given folders of a layer. Partition columns get their declared position and type."""
    if not folders:
        return empty_frame(spark, layer.schema)
    options = {**layer.options, "basePath": layer.path, **options}
    # Cap listing parallelism; by default Spark launches one file-listing task per folder.
    with overriding(
        spark, {_LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        df = spark.read.load(list(folders), layer.format, layer.schema, **options)
    return df.selectExpr(*schemas.names(layer.schema))


def read_runs(
    spark: SparkSession, layer: Layer, run_dates: Iterable[date]
) -> DataFrame:
    """Read the given run partitions without listing any others. Fails if a partition is missing."""
    return read_folders(
        spark,
        layer,
        [layer.run_path(run_date) for run_date in validate_run_dates(run_dates)],
    )


def read_layer(spark: SparkSession, layer: Layer, recursive: bool = False) -> DataFrame:
    """Read a layer's full history, or return an empty DataFrame if its path does not exist.

    With ``recursive``, files are read from all subfolders, regardless of name or depth.
    """
    folders = [layer.path] if storage.exists(spark, layer.path) else []
    return read_folders(spark, layer, folders, recursiveFileLookup=str(recursive))


def list_runs(spark: SparkSession, layer: Layer) -> list[date]:
    """Return the dates of a layer's ``run_date`` partitions."""
    partition_specs = (
        name.partition("=") for name in storage.list_names(spark, layer.path)
    )
    return [
        date.fromisoformat(value)
        for key, _, value in partition_specs
        if key == "run_date"
    ]


def read_features(
    spark: SparkSession,
    run_dates: Iterable[date],
    path: str | None = None,
    dated_pattern: str | None = None,
) -> DataFrame:
    """Read the bronze JSON Lines for the given runs and parse them into typed features.

    ``path`` is the root of the ``run_date=`` partitions. If omitted, the legacy layout is read,
    with folder paths built by substituting ``{run_date}`` in ``dated_pattern``.
    """
    if path:
        lines = read_runs(spark, Layer(path, schemas.FEATURE_LINES, "text"), run_dates)
    elif dated_pattern:
        run_dfs = (
            with_run_date(
                spark.read.text(dated_pattern.format(run_date=run_date)), run_date
            )
            for run_date in validate_run_dates(run_dates)
        )
        lines = reduce(
            DataFrame.union, run_dfs, empty_frame(spark, schemas.FEATURE_LINES)
        )
    else:
        raise ValueError("a bronze path is required")
    return parse_features(lines)


def read_feature_arrays(
    spark: SparkSession, layer: Layer, run_dates: Iterable[date]
) -> DataFrame:
    """Read each JSON array file of the given runs as ``run_date, file_path, file_text, shape``.

    Each file is validated in full, so a truncated file is ``invalid`` even if its prefix parses.
    """
    existing_dates = sorted(
        set(validate_run_dates(run_dates)) & set(list_runs(spark, layer))
    )
    files = read_folders(
        spark, layer, [layer.run_path(run_date) for run_date in existing_dates]
    )
    file_path = col("_metadata.file_path") if existing_dates else lit("")
    return with_json_shape(files.withColumn("file_path", file_path), "file_text")
