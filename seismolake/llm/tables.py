"""Corpus table schemas and reader. Each table is a Parquet file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which has at least the columns in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
