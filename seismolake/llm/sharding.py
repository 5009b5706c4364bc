"""Hash-based sharding with a fixed number of virtual slots.

A record's slot is a hash of its id and never changes. A small, versioned map assigns slots to
shards. Rebalancing or changing the shard count updates a few map entries, and only the records in
those slots move. No Python runs on the executors.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from seismolake import storage


class SlotLoad(NamedTuple):
    records: int = 0
    bytes: int = 0


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: ``owners[slot]`` is the shard assigned to that slot."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def initial(cls, num_shards: int, slots: int = 8192) -> "SlotMap":
        """Assign slots round-robin. Use enough slots that a single task can sort the largest."""
        if not 0 < num_shards <= slots:
            raise ValueError(f"{slots} slots cannot fill {num_shards} shards")
        return cls(1, num_shards, tuple(slot % num_shards for slot in range(slots)))

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        if version is None:
            names = [
                name
                for name in storage.list_names(spark, map_dir)
                if name.endswith(".json")
            ]
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=1
            )
        payload = storage.read_marker(spark, f"{map_dir}/{version}.json")
        if payload is None:
            raise FileNotFoundError(f"{map_dir} has no slot map of version {version}")
        fields = json.loads(payload)
        return cls(version, fields["shards"], tuple(fields["owners"]))

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. Existing versions are never overwritten."""
        payload = json.dumps({"shards": self.shards, "owners": self.owners})
        storage.write_marker(spark, f"{map_dir}/{self.version}.json", payload)

    def rebalanced(
        self,
        loads: Sequence[SlotLoad],
        num_shards: int | None = None,
        tolerance: float = 0.002,
    ) -> "SlotMap":
        """Return the next version of the map, with shards balanced by size in bytes.

        Slots move from larger shards to the smallest until sizes differ by at most ``tolerance``
        times the mean, or no move or swap helps. ``num_shards`` adds or removes trailing shards.
        """
        num_shards = num_shards or self.shards
        shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
        for slot, owner in enumerate(self.owners):
            insort(
                shard_slots[owner if owner < num_shards else slot % num_shards],
                (loads[slot].bytes, slot),
            )
        shard_bytes = [sum(size for size, _ in slots) for slots in shard_slots]
        max_gap = tolerance * sum(shard_bytes) / num_shards

        def move_slot(entry: tuple[int, int], source: int, target: int) -> None:
            shard_slots[source].remove(entry)
            insort(shard_slots[target], entry)
            shard_bytes[source] -= entry[0]
            shard_bytes[target] += entry[0]

        def try_reduce_skew() -> bool:
            smallest, *others = sorted(range(num_shards), key=shard_bytes.__getitem__)
            for larger in reversed(others):
                gap = shard_bytes[larger] - shard_bytes[smallest]
                if gap > max_gap and (
                    moves := _find_best_move_or_swap(
                        shard_slots[larger], shard_slots[smallest], gap
                    )
                ):
                    move_slot(moves[0], larger, smallest)
                    for swap_entry in moves[1:]:
                        move_slot(swap_entry, smallest, larger)
                    return True
            return False

        while try_reduce_skew():
            pass
        owners = {
            slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
        }
        return SlotMap(
            self.version + 1, num_shards, tuple(owners[slot] for slot in sorted(owners))
        )


def _find_best_move_or_swap(source_slots: list, target_slots: list, gap: int) -> tuple:
    """Return the (bytes, slot) whose move best reduces the gap, else a pair to swap, else ``()``."""
    for swap_options in ([()], [(entry,) for entry in target_slots]):
        candidates = []
        for swap_entries in swap_options:
            swap_bytes = sum(size for size, _ in swap_entries)
            idx = bisect_left(source_slots, (swap_bytes + gap / 2,))
            for source_entry in source_slots[max(idx - 1, 0) : idx + 1]:
                candidates.append(
                    (
                        abs(gap - 2 * (source_entry[0] - swap_bytes)),
                        source_entry,
                        *swap_entries,
                    )
                )
        if candidates and min(candidates)[0] < gap:
            return min(candidates)[1:]
    return ()


def record_bytes(text: Column | str) -> Column:
    """Return the record size: the text's UTF-8 byte length (0 if null) plus 8 bytes for the id."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 8


def _virtual_slot(slots: int, id_col: str, text_col: str) -> Column:
    fallback_key = when(col(id_col).isNull(), col(text_col))
    return (
        pmod(xxhash64(id_col, fallback_key), lit(slots))
        .cast("int")
        .alias("virtual_slot")
    )


def measure_slots(
    documents: DataFrame, slots: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[SlotLoad]:
    """Return the record count and total bytes for each slot."""
    by_slot = documents.groupBy(_virtual_slot(slots, id_col, text_col))
    slot_stats = by_slot.agg(count("*"), F.sum(record_bytes(text_col))).collect()
    loads = {
        slot: SlotLoad(num_records, size) for slot, num_records, size in slot_stats
    }
    return [loads.get(slot, SlotLoad()) for slot in range(slots)]


def assign_shards(
    documents: DataFrame,
    slot_map: SlotMap,
    loads: Sequence[SlotLoad],
    target_file_bytes: int = 64 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row as a ``record`` with its ``shard``, ``virtual_slot`` and ``position``.

    ``loads`` must be measured on these documents. Positions are zero-based and contiguous per shard,
    ordered by slot, id and text. They are computed in slot groups of about ``target_file_bytes``,
    offset by the record counts of preceding slots, so no task has to process a whole shard.

    Rows with the same id share a slot but get distinct positions. Rows with a null id are hashed by
    text. All input columns are nested in ``record``, and empty input returns an empty result.
    """
    shard_loads = [SlotLoad()] * slot_map.shards
    layout = []
    for slot, (shard, load) in enumerate(zip(slot_map.owners, loads, strict=True)):
        offset = shard_loads[shard]
        layout.append([slot, shard, offset.bytes // target_file_bytes, offset.records])
        shard_loads[shard] = SlotLoad(
            offset.records + load.records, offset.bytes + load.bytes
        )
    entries = explode(from_json(lit(json.dumps(layout)), "array<array<long>>"))
    slot_lookup = documents.sparkSession.range(0, 1, 1, 1).select(
        entries.alias("entry")
    )
    slot_lookup = slot_lookup.selectExpr(
        "int(entry[0]) AS virtual_slot",
        "int(entry[1]) AS shard",
        "entry[2] AS run",
        "entry[3] AS records_before",
    )

    record = col("record")
    slot_window = Window.partitionBy("shard", "run", "virtual_slot")
    rank = row_number().over(slot_window.orderBy(record[id_col], record[text_col]))
    slot = _virtual_slot(len(slot_map.owners), id_col, text_col)
    return (
        documents.select(slot, struct("*").alias("record"))
        .join(
            broadcast(slot_lookup), "virtual_slot"
        )  # Safe to broadcast: one row per slot
        .repartition("shard", "run")
        .withColumn("position", col("records_before") + rank - 1)
        .select("shard", "position", "virtual_slot", "record")
    )


def publish_shards(
    documents: DataFrame,
    root: str,
    num_shards: int,
    slots: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rebalance the map in ``<root>/slot_maps``, write the sharded documents and read them back.

    The first call creates the map with ``slots`` slots. Each call saves a new map version and writes
    Parquet partitioned by shard under ``<root>/version=N``. Earlier versions are left unchanged.
    """
    spark = documents.sparkSession
    map_dir = f"{root}/slot_maps"
    if not storage.exists(spark, f"{map_dir}/1.json"):
        SlotMap.initial(num_shards, slots).save(spark, map_dir)
    current_map = SlotMap.load(spark, map_dir)
    loads = measure_slots(documents, len(current_map.owners), id_col, text_col)
    new_map = current_map.rebalanced(loads, num_shards)
    new_map.save(spark, map_dir)

    sharded = assign_shards(documents, new_map, loads, id_col=id_col, text_col=text_col)
    output_dir = f"{root}/version={new_map.version}"
    sharded.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return (
        spark.read.schema(sharded.schema).parquet(output_dir).select(*sharded.columns)
    )
