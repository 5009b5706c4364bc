"""Crash-safe Parquet tables that are updated incrementally in batches.

Each batch writes its own directory, then a commit marker. Readers only see committed batches. A
retried batch is skipped if already committed and overwritten otherwise, so a restart neither loses
nor duplicates rows. Write volume scales with the batch size, not the table size.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, desc, struct

from seismolake import schemas, storage
from seismolake.layout import Layer
from seismolake.operators.ranking import first_per_group
from seismolake.sources.layers import read_folders

_NO_LIMIT = 2**63 - 1


class BatchRange(NamedTuple):
    """An inclusive range of batch ids stored in one directory."""

    first: int
    last: int

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"


class BatchLog:
    """An append-only table. Reads include each row's batch id in the ``batch`` column.

    The latest ``merge_after`` directories are merged whenever they hold a similar number of
    batches, so the directory count grows logarithmically with the batch count. ``day`` is the date
    column used to partition each directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str | None = None,
        merge_after: int | None = 8,
    ):
        self._spark = spark
        self._layer = Layer(path, f"{schema}, batch bigint")
        self._columns = schemas.names(schema)
        self._day = day
        self._merge_after = merge_after

    def folder(self, batch_range: BatchRange) -> str:
        """Return the directory path for a batch range."""
        return f"{self._layer.path}/batches={batch_range}"

    def _finished(self) -> list[BatchRange]:
        names = storage.list_names(self._spark, f"{self._layer.path}/_finished")
        return [
            BatchRange(*map(int, name.split("_"))) for name in names if "." not in name
        ]

    def spans(self) -> list[BatchRange]:
        """List the committed batch ranges in order, excluding those superseded by a merge."""
        active_ranges: list[BatchRange] = []
        for batch_range in sorted(self._finished(), key=lambda r: (r.first, -r.last)):
            if not active_ranges or batch_range.first > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by merges, for cleanup by a retention job."""
        return [
            self.folder(r) for r in sorted(set(self._finished()) - set(self.spans()))
        ]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it or a later batch is already committed."""
        ranges = self.spans()
        if ranges and batch_id <= ranges[-1].last:
            return
        ranges.append(BatchRange(batch_id, batch_id))
        self._write(df.selectExpr(*self._columns, f"{batch_id}L AS batch"), ranges[-1])
        while (
            self._merge_after
            and len(latest := ranges[-self._merge_after :]) == self._merge_after
        ):
            merged = BatchRange(latest[0].first, batch_id)
            if 2 * (latest[0].last - merged.first + 1) > batch_id - latest[0].last:
                break  # Limit write amplification: the oldest of these ranges is too large to merge
            self._write(self._read(latest).hint("rebalance"), merged)
            ranges[-self._merge_after :] = [merged]

    def read(self, first: int = 0, before: int = _NO_LIMIT) -> DataFrame:
        """Read the committed batches with ids in ``[first, before)``; all of them by default."""
        ranges = [r for r in self.spans() if r.last >= first and r.first < before]
        return self._read(ranges).filter(col("batch").between(first, before - 1))

    def size_bytes(self, first: int) -> int:
        """Return the total size of the directories containing batch ``first`` or later."""
        paths = (self.folder(r) for r in self.spans() if r.last >= first)
        return sum(storage.size_bytes(self._spark, path) for path in paths)

    def _read(self, ranges: Sequence[BatchRange]) -> DataFrame:
        return read_folders(self._spark, self._layer, list(map(self.folder, ranges)))

    def _write(self, df: DataFrame, batch_range: BatchRange) -> None:
        df = df.hint("rebalance", self._day) if self._day else df
        df.write.parquet(self.folder(batch_range), "overwrite", partitionBy=self._day)
        storage.write_marker(self._spark, f"{self._layer.path}/_finished/{batch_range}")


class KeyedTable:
    """A merge-on-read table with one row per key that supports batch upserts and deletes.

    It is stored as a snapshot plus a change log, so a batch need not read the rows it updates. The
    log is compacted into a new snapshot once ``compact_after`` batches have passed and it is at
    least as large as the snapshot. This bounds average write amplification as the table ages.

    ``day`` is a date column among the keys, used for partition pruning. With ``combine``, a new row
    is aggregated with the existing row (by sum, min or max) instead of replacing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: str | None = None,
        combine: Callable[[GroupedData], DataFrame] | None = None,
        compact_after: int = 8,
    ):
        self._keys = list(keys)
        self._columns = schemas.names(schema)
        self._combine = combine
        self._compact_after = compact_after
        self._path = path
        self._snapshots = BatchLog(
            spark, f"{path}/snapshots", schema, day, merge_after=None
        )
        self._change_log = partial(
            BatchLog, spark, schema=f"{schema}, removed boolean", day=day
        )

    def _changes_after(self, snapshot_id: int) -> BatchLog:
        """Return a snapshot's change log. Each has its own, so merges skip compacted changes."""
        return self._change_log(f"{self._path}/changes/from_{snapshot_id + 1}")

    def _snapshot(self, before: int = _NO_LIMIT) -> int:
        """Return the batch id of the latest snapshot, or -1 if there is none."""
        return max(
            (r.last for r in self._snapshots.spans() if r.last < before), default=-1
        )

    def next_batch(self) -> int:
        """Return the next available batch id."""
        snapshot_id = self._snapshot()
        return (
            max(
                (r.last for r in self._changes_after(snapshot_id).spans()),
                default=snapshot_id,
            )
            + 1
        )

    def read(self, before: int = _NO_LIMIT, only: Column | str = "true") -> DataFrame:
        """Read the table's current state, or its state before a given batch.

        ``only`` is a predicate on the key columns, pushed down to skip non-matching files.
        """
        snapshot_id = self._snapshot(before)
        changes_df = self._changes_after(snapshot_id).read(before=before).filter(only)
        if snapshot_id < 0:
            return self._resolved(changes_df)
        snapshot_df = self._snapshots.read(snapshot_id, snapshot_id + 1).filter(only)
        # A struct key makes the join null-safe. With few changes, the snapshot is not shuffled.
        changed_keys_df = changes_df.select(struct(*self._keys).alias("changed_key"))
        join_args = changed_keys_df, struct(*self._keys) == col("changed_key")
        if self._combine:
            matched_df = snapshot_df.join(*join_args, "left_semi")
            changes_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
        return (
            snapshot_df.join(*join_args, "left_anti")
            .drop("batch")
            .union(self._resolved(changes_df))
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        if self._combine:
            return self._combine(df.groupBy(*self._keys)).select(*self._columns)
        latest_df = first_per_group(df, self._keys, [desc("batch")])
        return latest_df.filter("removed IS NOT TRUE").select(*self._columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, unless it is already committed.

        Without ``combine``, keys must be unique in the batch, and ``removed = true`` deletes a key.
        """
        snapshot_id = self._snapshot()
        if batch_id <= snapshot_id:
            return
        df = self._resolved(df) if self._combine else df
        if "removed" not in df.columns:
            df = df.selectExpr("*", "false AS removed")
        change_log = self._changes_after(snapshot_id)
        change_log.append(df, batch_id)
        if batch_id - snapshot_id >= self._compact_after:
            if change_log.size_bytes(0) >= self._snapshots.size_bytes(snapshot_id):
                self.compact()

    def compact(self) -> None:
        """Compact all changes into a new snapshot so that reads need no shuffle."""
        if (last_batch_id := self.next_batch() - 1) >= 0:
            self._snapshots.append(
                self.read().sortWithinPartitions(*self._keys), last_batch_id
            )

    def superseded_folders(self) -> list[str]:
        """List the directories that no reader or retried batch needs, for a retention job."""
        retained_id = self._snapshot(before=self.next_batch() - 1)
        expired_ranges = [r for r in self._snapshots.spans() if r.last < retained_id]
        paths = [*map(self._snapshots.folder, expired_ranges)]
        for snapshot_id in {-1, *(r.last for r in expired_ranges), retained_id}:
            change_log = self._changes_after(snapshot_id)
            paths += change_log.superseded_folders()
            paths += map(
                change_log.folder,
                change_log.spans() if snapshot_id < retained_id else [],
            )
        return sorted(paths)
