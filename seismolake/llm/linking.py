"""Blocking and connected-component helpers shared by the two near-duplicate operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from seismolake.operators.graph import connected_components
from seismolake.storage import materialize

TILE_KEYS = ("group", "low_block", "high_block")


def assign_comparison_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Partition the pairwise comparisons within each group into tiles of bounded size.

    ``members`` has ``group``, ``id``, ``size`` and ``probe`` columns. A probe must be compared with
    every other member of its group; pairs of non-probes can be skipped. Large groups are split
    into blocks of about ``block_size``, and each block pair to compare forms a tile. The cost of a
    large group with few probes is therefore linear in its size, and member pairs are never
    materialized as rows. A block is paired with itself only if it is the whole group; see
    ``intra_block_probe_mask``.

    Returns one row per member and tile, with the member's ``block`` and the ``TILE_KEYS`` columns.
    """
    group_sizes = members.groupBy("group").agg(
        expr(f"sum(if(probe, size, 0)) / {block_size} AS probes"),
        expr(f"sum(if(probe, 0, size)) / {block_size} AS others"),
        count("*").alias("members"),
    )
    block_counts = group_sizes.filter("members > 1 AND probes > 0").selectExpr(
        "group",
        "ceil(probes) AS probe_blocks",
        "if(probes + others <= 1, 0, ceil(others)) AS other_blocks",
    )
    block_sql = """if(probe OR other_blocks = 0,
                  pmod(xxhash64(group, id), probe_blocks),
                  probe_blocks + pmod(xxhash64(group, id), other_blocks))"""
    partners_sql = f"""if(probe_blocks + other_blocks = 1, array(0L),
        array_remove(sequence(0, probe_blocks + if(probe, other_blocks, 0) - 1), {block_sql}))"""
    return (
        members.join(materialize(block_counts), "group")
        .selectExpr(
            *members.columns,
            f"{block_sql} AS block",
            f"explode({partners_sql}) AS partner",
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
    )


def intra_block_probe_mask(tile: pa.Table) -> np.ndarray:
    """Flag the probes to compare within their own block, which happens only in its first tile."""
    block, low, high = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    return tile["probe"].to_numpy() & (low == 0) & ((block == high) | (high == 1))


def find_component_min_ids(edges: DataFrame) -> DataFrame:
    """Map each ``id`` linked by an ``a``-``b`` edge to its component's minimum id, ``least``."""
    components = materialize(connected_components(edges))
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return components.join(min_ids, "component").selectExpr("node AS id", "least")
