"""Register layers as external SQL tables. No data is copied, and DROP TABLE keeps the files."""

from pyspark.sql import SparkSession

from seismolake import schemas
from seismolake.layout import Layer


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_layer(spark: SparkSession, table_name: str, layer: Layer) -> None:
    """Register a layer with its declared schema, replacing any external table of the same name."""
    identifier = f"IDENTIFIER({_quote_sql_string(table_name)})"
    if spark.catalog.tableExists(table_name):
        # Dropping a managed table would delete its data.
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {identifier}")
    options = ", ".join(
        f"{key} {_quote_sql_string(value)}"
        for key, value in {"path": layer.path, **layer.options}.items()
    )
    ddl = f"CREATE TABLE {identifier} ({layer.schema}) USING {layer.format} OPTIONS ({options})"
    if "run_date" in schemas.names(layer.schema):
        spark.sql(f"{ddl} PARTITIONED BY (run_date)")
        refresh_partitions(spark, table_name)
    else:
        spark.sql(ddl)


def refresh_partitions(spark: SparkSession, table_name: str) -> None:
    """Update the catalog with partitions added or overwritten since the table was registered."""
    spark.catalog.recoverPartitions(table_name)
    spark.catalog.refreshTable(table_name)
