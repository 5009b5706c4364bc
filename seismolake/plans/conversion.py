"""Convert bronze JSON Lines to typed Parquet, which is far cheaper to reprocess."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr

from seismolake.layout import Layer, validate_run_dates
from seismolake.operators.flatten import flatten
from seismolake.operators.payloads import parse_features, with_json_shape
from seismolake.sinks.runs import WrittenRuns, write_runs

# The raw line is kept in a separate column, which typed readers skip through column pruning.
_CONVERTED_SCHEMA = (
    "line_id bigint, id string, geometry struct<type: string, coordinates: array<double>>, "
    "properties struct<time: bigint, updated: bigint, mag: double, magtype: string, sig: int, "
    "place: string, title: string, url: string>, line_text string, run_date date"
)
_QUARANTINE_SCHEMA = "line_id bigint, outcome string, line_text string, run_date date"


@dataclass(frozen=True)
class ConversionResult:
    """The two outputs of a conversion. Every line is in exactly one of them."""

    stored: WrittenRuns
    quarantined: WrittenRuns

    def line_report(self, spark: SparkSession) -> DataFrame:
        """Read both outputs back as one row per line, with its outcome and typed values."""
        stored_df = self.stored.read(spark)
        quarantined_df = self.quarantined.read(spark)
        flattened_df = flatten(
            stored_df.withColumn("coordinate_count", array_size("geometry.coordinates"))
        )
        return flattened_df.selectExpr(
            "line_id",
            "run_date",
            "'stored' AS outcome",
            "event_id",
            "coordinate_count",
            "longitude",
            "latitude",
            "depth_km",
            "time_ms",
            "updated_ms",
            "mag",
            "sig",
        ).unionByName(quarantined_df.drop("line_text"), allowMissingColumns=True)


def convert_lines(
    lines: DataFrame, root: str, run_dates: Iterable[date]
) -> ConversionResult:
    """Overwrite the given runs with nested Parquet, and quarantine blank and corrupt lines."""
    runs = validate_run_dates(run_dates)
    outcome = expr("if(shape = 'empty', 'blank', 'corrupt')")
    invalid_lines = (
        with_json_shape(lines, "line_text")
        .filter("shape != 'object'")
        .withColumn("outcome", outcome)
    )
    return ConversionResult(
        write_runs(
            parse_features(lines), Layer(f"{root}/features", _CONVERTED_SCHEMA), runs
        ),
        write_runs(
            invalid_lines,
            Layer(f"{root}/quarantine", _QUARANTINE_SCHEMA),
            runs,
            keep_empty=False,
        ),
    )
