"""Aggregations published in the gold layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count, desc, expr, lit

from seismolake.operators.quantiles import (
    approx_quantile,
    exact_quantile,
    ranked_histogram,
)
from seismolake.operators.ranking import preview

KPI_KEYS = ("event_date", "country_code", "sig_class")

CLASS_COUNTS_SQL = """
SELECT country_code,
       count_if(label = 'low') AS low_count,
       count_if(label IN ('medium', 'moderate')) AS medium_count,
       count_if(label = 'high') AS high_count
FROM (SELECT country_code, lower(sig_class) AS label FROM {gold})
GROUP BY country_code
"""


def daily_rollup(silver_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate basic silver by day. Rows with a null id affect magnitude stats but not the count."""
    return silver_df.groupBy(*group_cols, "event_date").agg(
        count("event_id").alias("quake_count"),
        F.max("magnitude").alias("max_magnitude"),
        avg("magnitude").alias("avg_magnitude"),
        F.min("magnitude").alias("min_magnitude"),
    )


def sort_by_date(rollup: DataFrame) -> DataFrame:
    """Sort by ``event_date`` ascending, with nulls last."""
    return rollup.orderBy(asc_nulls_last("event_date"))


def kpi_rollup(gold_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute event counts and magnitude statistics per day, country and significance class."""
    return gold_df.groupBy(*group_cols, *KPI_KEYS).agg(
        count("*").alias("event_count"),
        avg("mag").alias("avg_mag"),
        F.max("mag").alias("max_mag"),
        approx_quantile("mag", 95).alias("p95_mag"),
    )


def top_groups(kpis: DataFrame, k: int = 20) -> DataFrame:
    """Rank the top ``k`` KPI groups by event count, breaking ties on the grouping keys."""
    return preview(kpis, [desc("event_count"), *KPI_KEYS], k)


def class_counts(gold_df: DataFrame) -> DataFrame:
    """Count low, medium and high rows per country, matching labels case-insensitively."""
    return gold_df.sparkSession.sql(CLASS_COUNTS_SQL, gold=gold_df)


def magnitude_quantile(
    events: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (95,),
    exact: bool = False,
) -> DataFrame:
    """Compute ``event_count``, ``mag_count`` and one ``pNN_mag`` per percentile for each group."""
    weighted_df = (
        ranked_histogram(events, group_cols, "mag")
        if exact
        else events.withColumn("copies", lit(1))
    )
    quantile_fn = exact_quantile if exact else approx_quantile
    return weighted_df.groupBy(*group_cols).agg(
        expr("sum(copies) AS event_count"),
        expr("sum(nvl2(mag, copies, 0)) AS mag_count"),
        *(
            quantile_fn("mag", percentile).alias(f"p{percentile}_mag")
            for percentile in percentiles
        ),
    )
