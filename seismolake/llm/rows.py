"""Helpers for rejoining documents after a shuffle and materializing shuffle-heavy results."""

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from seismolake.session import overriding
from seismolake.storage import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPARK_CONF_LOCK = threading.Lock()


def row_key(documents: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a null-safe join key from the document id and a hash of its text."""
    return struct(
        documents[id_col].alias("id"), xxhash64(documents[text_col]).alias("tag")
    )


def keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the row ``key`` and ``text`` to avoid column name collisions."""
    key = row_key(documents, id_col, text_col)
    return documents.select(key.alias("key"), documents[text_col].alias("text"))


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its shuffle files immediately."""
    # The setting is read at DataFrame creation, so other queries in the session are unaffected.
    with _SPARK_CONF_LOCK, overriding(
        df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        df_with_cleanup = df.select("*")
    return materialize(df_with_cleanup)
