"""Deterministic sampling based on hashed row values, so results are stable across task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform(*cols: Column | str) -> Column:
    """Hash column values to a number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def sample_distinct(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample ``max_rows`` distinct rows, or return all distinct rows if there are fewer."""
    distinct_df = df.distinct()
    sample_key = uniform(lit(seed), *df.columns)
    # Pre-filter to bound the rows merged by the final task, regardless of the partition count.
    fraction = (2 * max_rows + 100) / max(distinct_df.count(), 1)
    return (
        distinct_df.filter(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
