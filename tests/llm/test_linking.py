"""Tests that comparison tiles cover every required pair without quadratic growth in group size."""

from collections import defaultdict
from itertools import combinations

from seismolake.llm.linking import (
    TILE_KEYS,
    assign_comparison_tiles,
    intra_block_probe_mask,
)
from tests.builders import make_df


def test_probes_are_compared_with_each_member_once_in_bounded_tiles(spark):
    hot_group = [(1, n, 1, n < 3) for n in range(600)]
    all_probe_group = [(2, n, 1, True) for n in range(70)]
    no_pair_groups = [(3, 0, 1, True), (4, 0, 1, False), (4, 1, 1, False)]
    members = make_df(
        spark,
        hot_group + all_probe_group + no_pair_groups,
        "group bigint, id bigint, size int, probe boolean",
    )
    assignments = assign_comparison_tiles(members, 20).toArrow().sort_by("id")
    tiles = defaultdict(list)
    for row, is_intra_block_probe in zip(
        assignments.to_pylist(), intra_block_probe_mask(assignments)
    ):
        tiles[tuple(row[name] for name in TILE_KEYS)].append(
            (row["id"], row["block"], is_intra_block_probe)
        )

    compared_pairs = [
        (group, a, b)
        for (group, *_), tile_rows in tiles.items()
        for (a, block_a, is_intra_block_probe), (b, block_b, _) in combinations(
            tile_rows, 2
        )
        if is_intra_block_probe or block_a != block_b
    ]
    expected_hot_pairs = [(1, a, b) for a in range(3) for b in range(a + 1, 600)]
    assert sorted(compared_pairs) == expected_hot_pairs + [
        (2, *pair) for pair in combinations(range(70), 2)
    ]
    assert max(map(len, tiles.values())) < 60
    assert (
        sum(len(tile_rows) for tile_key, tile_rows in tiles.items() if tile_key[0] == 1)
        < 700
    )
    assert (
        sum(len(tile_rows) for tile_key, tile_rows in tiles.items() if tile_key[0] == 2)
        == 3 * 70
    )
