"""Nearest-rank quantiles: the observed value at ascending rank ceil(percent * n / 100)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct, when

from seismolake.operators.ordered import with_range_slice, with_running_aggregates

# A sketch with this accuracy has a rank error of at most n / 10000.
SKETCH_ACCURACY = 10_000


def approx_quantile(value: str | Column, percent: int | Sequence[int]) -> Column:
    """Return an aggregate that estimates one or more quantiles in bounded memory."""
    fraction = percent / 100 if isinstance(percent, int) else [p / 100 for p in percent]
    return percentile_approx(value, fraction, SKETCH_ACCURACY)


def ranked_histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a cumulative histogram for ``exact_quantile`` without a single-task sort per group.

    There is one row per group and value, including null, with its frequency (``copies``), the
    cumulative non-null count (``up_to_here``) and the group's non-null count (``total``).
    """
    histogram = df.groupBy(*keys, column).agg(count("*").alias("copies"))
    histogram = with_range_slice(histogram, keys, [column]).withColumn(
        "group", struct(*keys)
    )
    non_null_count = when(col(column).isNotNull(), col("copies")).otherwise(0)
    totals = histogram.groupBy("group").agg(F.sum(non_null_count).alias("total"))
    ranked = with_running_aggregates(
        histogram, keys, [column], {"up_to_here": non_null_count}
    )
    return ranked.join(totals, "group").drop("group", "slice")


def exact_quantile(column: str, percent: int) -> Column:
    """Return an aggregate that computes an exact quantile per group of a ``ranked_histogram``."""
    return F.min(when(expr(f"100 * up_to_here >= {percent} * total"), col(column)))
