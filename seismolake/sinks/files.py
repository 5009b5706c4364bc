"""Writers for unpartitioned layers and JSON array files."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, collect_list, expr

from seismolake import schemas
from seismolake.layout import Layer
from seismolake.operators.payloads import explode_features
from seismolake.sinks.runs import FileLayout, WrittenRuns, write_runs

ARRAY_FILE_BYTES = 4 * 1024 * 1024


def _save(df: DataFrame, layer: Layer, mode: str) -> int:
    observation = Observation()
    output_df = df.selectExpr(*schemas.names(layer.schema))
    output_df.observe(observation, expr("count(*) AS rows")).write.save(
        layer.path, layer.format, mode, **layer.options
    )
    return observation.get.get("rows", 0)


def append_layer(df: DataFrame, layer: Layer) -> int:
    """Append to a layer without modifying existing files and return the number of rows written."""
    return _save(df, layer, "append")


def replace_layer(df: DataFrame, layer: Layer) -> int:
    """Overwrite a layer and return the number of rows written."""
    return _save(df, layer, "overwrite")


def export_report(
    report_df: DataFrame, layer: Layer, sort_columns: Iterable[str]
) -> int:
    """Overwrite a report with a single sorted file. The upstream aggregation stays parallel."""
    return replace_layer(
        report_df.repartition(1).sortWithinPartitions(*sort_columns), layer
    )


def write_feature_arrays(
    payloads: DataFrame,
    layer: Layer,
    run_dates: Iterable[date],
    file_bytes: int = ARRAY_FILE_BYTES,
) -> WrittenRuns:
    """Overwrite run partitions with one JSON array per file. Runs without features get no files.

    ``payloads`` must include ``body``, ``features`` and ``run_date``. The file count scales with
    each run's payload size, so that every array fits in a single task.
    """
    file_counts = payloads.groupBy("run_date").agg(
        expr(f"ceil(sum(octet_length(body)) / {file_bytes}) AS files")
    )
    lines = explode_features(payloads, "run_date", "response_id")
    arrays = (
        lines.join(
            broadcast(file_counts), "run_date"
        )  # Safe to broadcast: one row per run
        .groupBy("run_date", expr("pmod(xxhash64(response_id, feature_index), files)"))
        .agg(collect_list("line_text").alias("lines"))
        .selectExpr(
            "run_date", r"concat('[\n', array_join(lines, ',\n'), '\n]') AS file_text"
        )
    )
    return write_runs(
        arrays, layer, run_dates, FileLayout.AS_THEY_ARE, keep_empty=False
    )
