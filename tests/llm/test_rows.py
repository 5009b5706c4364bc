"""Tests that a materialized result no longer depends on its upstream shuffle files."""

import time
from pathlib import Path

from seismolake.llm.rows import materialize_and_release


def test_deletes_shuffle_files_and_preserves_rows(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    materialized_df = materialize_and_release(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert materialized_df.count() == 1000
