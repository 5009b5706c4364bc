"""Merge overlapping or nearly adjacent intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_island(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int = 0,
) -> DataFrame:
    """Add ``island``: the start of the contiguous range that each interval belongs to.

    A gap larger than ``max_gap`` starts a new island. Each group is sorted in a single task, so
    callers should pre-aggregate to a few intervals per calendar period.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(
        prev_max_end.isNull() | (col(start_col) > prev_max_end + max_gap),
        col(start_col),
    )
    with_starts = intervals.withColumn("island", island_start)
    return with_starts.withColumn("island", F.max("island").over(window))
