"""Tests that slot maps balance bytes with little data movement and shards hold each row once."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seismolake.llm.sharding import SlotLoad, SlotMap, assign_shards, publish_shards
from tests.compare import rows
from tests.llm.corpus import make_documents_df


def sum_bytes_per_shard(slot_map, loads):
    totals = Counter()
    for shard, load in zip(slot_map.owners, loads):
        totals[shard] += load.bytes
    return [totals[shard] for shard in range(slot_map.shards)]


@pytest.fixture
def loads():
    rng = random.Random(14)
    return [SlotLoad(1, int(rng.lognormvariate(8, 1))) for _ in range(2048)]


@pytest.mark.parametrize("shards", [12, 13, 11])
def test_rebalances_bytes_with_bounded_data_movement(loads, shards):
    before = SlotMap.initial(12, 2048).rebalanced(loads)
    after = before.rebalanced(loads, shards)
    totals = sum_bytes_per_shard(after, loads)
    assert (after.version, sum(totals)) == (3, sum(load.bytes for load in loads))
    assert max(totals) <= 1.003 * min(totals)
    moved_bytes = sum(
        load.bytes for load, a, b in zip(loads, before.owners, after.owners) if a != b
    )
    assert moved_bytes <= (0 if shards == 12 else 0.16 * sum(totals))


def test_skewed_slot_gets_dedicated_shard(loads):
    loads[5] = SlotLoad(1, sum(load.bytes for load in loads) // 2)
    *others, largest = sorted(
        sum_bytes_per_shard(SlotMap.initial(12, 2048).rebalanced(loads), loads)
    )
    assert largest == loads[5].bytes and others[-1] <= 1.01 * others[0]


def test_each_version_preserves_rows_with_contiguous_positions(spark, root):
    edge_cases = [
        *[(1, "twice")] * 2,
        (None, None),
        (None, "é"),
        (2, None),
        (3, ""),
        (4, "x" * 10**6),
    ]
    docs_df = make_documents_df(
        spark, edge_cases + [(n, "y" * (n % 90)) for n in range(5, 900)]
    )
    for version, shards in ((2, 4), (3, 5)):
        published_df = publish_shards(docs_df, root, shards, slots=256)
        assert rows(published_df, "record.*") == rows(docs_df)
        slot_map, positions_by_shard = SlotMap.load(
            spark, f"{root}/slot_maps"
        ), defaultdict(list)
        for shard, position, slot in rows(
            published_df, "shard", "position", "virtual_slot"
        ):
            assert slot_map.owners[slot] == shard
            positions_by_shard[shard].append(position)
        assert (slot_map.version, list(positions_by_shard)) == (
            version,
            list(range(shards)),
        )
        assert all(
            positions == list(range(len(positions)))
            for positions in positions_by_shard.values()
        )

    assert SlotMap.load(spark, f"{root}/slot_maps", 1) == SlotMap.initial(4, 256)
    with pytest.raises(FileExistsError):
        slot_map.save(spark, f"{root}/slot_maps")


def test_shard_assignment_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assign_shards(docs_df, SlotMap.initial(2, 8), [SlotLoad()] * 8).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|RDD", plan
    )
