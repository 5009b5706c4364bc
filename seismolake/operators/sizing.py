"""Choose join strategies and partitioning from a DataFrame's measured size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from seismolake.storage import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.seismolake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    terms = [str(8 * len(schema) + 8)]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_bytes_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"8 + nvl(octet_length({name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"cannot measure {name} of type {field.dataType.simpleString()}"
            )
    return " + ".join(terms)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates in-memory size in bytes. Arrays and maps are unsupported."""
    return expr(f"nvl(sum({_row_bytes_sql(df.schema)}), 0)")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast join hint if the DataFrame's measured size is within the threshold.

    Larger inputs use a sort-merge join, where adaptive query execution (AQE) splits skewed keys.
    Measuring triggers a job, so pass a materialized or cheap DataFrame, or provide ``size_bytes``.
    """
    if size_bytes is None:
        size_bytes = df.agg(total_bytes(df)).first()[0]
    is_small = size_bytes <= get_broadcast_limit(df.sparkSession)
    return broadcast(df) if is_small else df.hint("merge")


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize an aggregate for joining back to a large DataFrame with skewed join keys.

    Materializing lets its size be measured. It also removes the aggregation from the query plan,
    where it would prevent AQE from splitting skewed partitions.
    """
    materialized_df, metrics = materialize_with_metrics(
        lookup_df, bytes=total_bytes(lookup_df)
    )
    return broadcast_if_small(materialized_df, metrics["bytes"])


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows with a match in ``keys_df``, broadcasting small key sets to avoid shuffling ``df``."""
    matched_df = df.join(
        materialize_lookup(keys_df.distinct()), keys_df.columns, "left_semi"
    )
    return matched_df.selectExpr(*df.columns)


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the current partitions would use at most half of them."""
    parallelism = get_parallelism(df)
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
