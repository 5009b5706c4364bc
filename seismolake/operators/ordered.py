"""Skew-tolerant running aggregates over ordered groups.

A window sorts each group in a single task, which fails when one country or id holds a third of
the rows. Instead, rows are range-partitioned into even slices regardless of group boundaries.
Windows run within each slice and are then combined with the aggregates of the group's preceding
slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    expr,
    spark_partition_id,
    struct,
)

from seismolake.storage import materialize


def with_range_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``slice``, the range partition id, which is non-decreasing along ``order_by``.

    It is null for groups that don't start a partition and so can't have been split. Range
    boundaries are sampled, so the partitioning is materialized to keep it stable across uses.
    """
    # Sort so that a slice's total has the same floating-point rounding as its running sum.
    # Otherwise the running sum could decrease at a slice boundary.
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = materialize(partitioned.withColumn("slice", spark_partition_id()))
    # A split group is always the first group of some slice, so one key per slice covers them all.
    group_key = struct(*keys)
    boundary_keys = (
        partitioned.groupBy("slice")
        .agg(F.min(group_key).alias("cut"))
        .select("cut")
        .distinct()
    )
    joined = partitioned.join(
        broadcast(materialize(boundary_keys)), group_key == col("cut"), "left"
    )
    return joined.withColumn("slice", expr("nvl2(cut, slice, NULL)")).drop("cut")


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    earlier_maxima: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates to the output of ``with_range_slice`` for the same keys and order.

    Both mappings map an output column name to an input expression. ``totals`` are running sums
    that include the current row. ``earlier_maxima`` are running maxima that exclude it, so they
    are null in each group's first row.
    """
    totals, maxima = totals or {}, earlier_maxima or {}
    direction = desc if descending else asc
    start = Window.unboundedPreceding
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*map(direction, order_by))
    local_aggs = {
        n: F.sum(value).over(slice_window.rowsBetween(start, 0))
        for n, value in totals.items()
    }
    local_aggs |= {
        n: F.max(value).over(slice_window.rowsBetween(start, -1))
        for n, value in maxima.items()
    }

    agg_fns = dict.fromkeys(totals, F.sum) | dict.fromkeys(maxima, F.max)
    prefix_window = (
        Window.partitionBy(*keys).orderBy(direction("slice")).rowsBetween(start, -1)
    )
    prefix_aggs = struct(
        *(agg_fn(n).over(prefix_window).alias(n) for n, agg_fn in agg_fns.items())
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*keys, "slice")
    prefixes = (
        sliced.filter("slice IS NOT NULL")
        .groupBy(*keys, "slice")
        .agg(
            *(
                agg_fns[name](value).alias(name)
                for name, value in {**totals, **maxima}.items()
            )
        )
        .select(join_key.alias("piece"), prefix_aggs.alias("carried"))
    )

    merged_aggs = {
        name: expr(f"nvl({name}, 0) + nvl(carried.{name}, 0)") for name in totals
    }
    merged_aggs |= {name: expr(f"greatest({name}, carried.{name})") for name in maxima}
    return (
        sliced.withColumns(local_aggs)
        .join(
            broadcast(prefixes), join_key == col("piece"), "left"
        )  # At most two rows per slice
        .withColumns(merged_aggs)
        .drop("piece", "carried")
    )
