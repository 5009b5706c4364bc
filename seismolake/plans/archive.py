"""Append to and migrate the legacy archive of gold rows stored in nested folders."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    unix_millis,
    when,
    zeroifnull,
)

from seismolake import storage
from seismolake.functions.significance import normalize_class
from seismolake.functions.times import event_month
from seismolake.layout import Layer
from seismolake.storage import materialize

_ROW_SCHEMA = (
    "id string, event_ts timestamp, mag double, country_code string, sig_class string"
)

_RELATIVE_PATH_PATTERN = r"\A(?!/)[\w/-]*\z"


def append_to_folders(df: DataFrame, root: str) -> Layer:
    """Append rows as Parquet files under ``root``, at the relative path in their ``folder`` column.

    Spark only writes ``column=value`` partition folders, so one job stages those and they are then
    moved into place. A new folder needs a single rename, regardless of its file count.
    """
    spark = df.sparkSession
    path_error = raise_error(
        concat_ws(" ", lit("not a plain relative path:"), "folder")
    )
    # The trailing slash stops the empty path (the root itself) from becoming a null partition value.
    is_relative = col("folder").rlike(_RELATIVE_PATH_PATTERN)
    folder = when(is_relative, concat("folder", lit("/"))).otherwise(path_error)
    validated_df = df.withColumn("folder", folder).hint("rebalance", "folder")
    with storage.staging_folder(spark, root) as staging_path:
        validated_df.write.parquet(staging_path, partitionBy="folder")
        for name in storage.list_names(spark, staging_path):
            if name.startswith("folder="):
                target_path = f"{root}/{unquote(name.removeprefix('folder='))}"
                storage.move_folder(spark, f"{staging_path}/{name}", target_path)
    return Layer(root, _ROW_SCHEMA)


def migrate_archive(archive: DataFrame, path: str) -> Layer:
    """Rewrite the archive partitioned by month, normalizing labels and deduplicating rows.

    ``copies`` counts each row's occurrences. Nothing is published unless the counts sum to the
    archive's row count.
    """
    target_path = storage.qualify_path(archive.sparkSession, path)
    if any(f"{file}/".startswith(f"{target_path}/") for file in archive.inputFiles()):
        raise ValueError(f"{path} holds the archive itself; migrate to another folder")
    normalized_df = archive.withColumn("sig_class", normalize_class(col("sig_class")))
    counts_df = normalized_df.groupBy(
        "id", "event_ts", "mag", "country_code", "sig_class"
    ).count()
    deduplicated_df = materialize(counts_df.withColumnRenamed("count", "copies"))
    actual_count = deduplicated_df.agg(zeroifnull(F.sum("copies"))).first()[0]
    expected_count = archive.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"the new table stands for {actual_count} of the archive's {expected_count} rows"
        )
    output_df = deduplicated_df.withColumn(
        "event_month", event_month(unix_millis("event_ts"))
    )
    output_df.hint("rebalance", "event_month").write.save(
        path,
        "parquet",
        "overwrite",
        partitionBy="event_month",
        partitionOverwriteMode="static",
    )
    return Layer(path, f"{_ROW_SCHEMA}, event_month date, copies bigint")
