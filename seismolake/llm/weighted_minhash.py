"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF shingle vectors.

1. Deduplicate identical texts.
2. Compute corpus-wide shingle frequencies, weights and MinHash sketches (``shingle_vectors``).
3. Group texts into LSH buckets by band hash and verify each against its bucket's leader.
4. In buckets that still span several clusters, verify the unmatched texts against all members.

This yields the same clusters as verifying every pair in every bucket, while the cost of a large
cluster of near duplicates stays linear in its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, xxhash64

from seismolake.llm.linking import (
    TILE_KEYS,
    assign_comparison_tiles,
    find_component_min_ids,
    intra_block_probe_mask,
)
from seismolake.llm.rows import materialize_and_release
from seismolake.llm.shingle_vectors import MinHashSettings, build_minhash_sketches
from seismolake.operators.sizing import materialize_lookup
from seismolake.storage import materialize


def cluster_near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return one row per id, with ``class_id`` and ``kept``.

    Documents are linked if their texts are identical or meet the similarity threshold.
    ``class_id`` is the minimum id in the connected component, and that document is marked ``kept``.

    Case and ASCII punctuation are ignored. A text shorter than a shingle counts as one shingle,
    texts without words only match exactly, and long texts are not truncated. Rows with a null id or
    text match nothing. Rows with the same id form one document, linked through any of their texts.
    Other columns are ignored, and empty input returns an empty result.
    """
    rows = documents.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    texts = rows.dropna().withColumn("tag", xxhash64("text"))
    digest_exprs = (
        "id",
        "tag",
        "unhex(sha2(text, 256)) AS digest",
        "octet_length(text) AS bytes",
    )
    digests = materialize(texts.selectExpr(*digest_exprs).distinct())
    by_text = digests.groupBy("digest", "tag", "bytes")
    distinct_texts = materialize(
        by_text.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    duplicate_digests = distinct_texts.filter("copies > 1").selectExpr(
        "digest", "id AS b"
    )
    exact_edges = digests.join(duplicate_digests, "digest").selectExpr("id AS a", "b")

    near_edges = _find_near_duplicate_edges(
        build_minhash_sketches(texts, distinct_texts, settings), settings
    )
    return (
        rows.select("id")
        .distinct()
        .join(find_component_min_ids(exact_edges.union(near_edges)), "id", "left")
        .select(
            col("id").alias(id_col),
            expr("nvl(least, id) AS class_id"),
            expr("nvl(least = id, true) AS kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster and every row with a null id, preserving all columns.

    If several rows share the retained id, keep one whose text sorts last.
    """
    clusters = cluster_near_duplicates(documents, settings, id_col, text_col)
    id_counts = documents.groupBy(col(id_col).alias("id")).count()
    duplicates = materialize(
        clusters.toDF("id", "class_id", "kept")
        .join(id_counts, "id")
        .filter("NOT kept OR count > 1")
    )
    affected_ids = materialize_lookup(duplicates.selectExpr("id AS special"))
    repeated_ids = materialize_lookup(
        duplicates.filter("kept").selectExpr("id AS repeated")
    )
    unique_rows = documents.join(
        affected_ids, documents[id_col] == affected_ids["special"], "left_anti"
    )
    repeated_rows = documents.join(
        repeated_ids, documents[id_col] == repeated_ids["repeated"], "left_semi"
    )
    max_text_row = max_by(struct("*"), struct(text_col)).alias("chosen")
    return unique_rows.union(
        repeated_rows.groupBy(col(id_col).alias("id"))
        .agg(max_text_row)
        .select("chosen.*")
    )


def _find_near_duplicate_edges(
    vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that span each near-duplicate cluster."""
    postings = vectors.selectExpr(
        "id", "shared", "private", "size", "explode(bands) AS bucket"
    )
    # The leader has the lowest private weight, so it is the most likely to match all other members.
    leaders = postings.groupBy("bucket").agg(
        expr("min(struct(private, id)) AS leader"), count("*").alias("members")
    )
    # Prune by the similarity upper bound against the leader: members that fail it can't match any.
    members = materialize(
        postings.join(materialize(leaders.filter("members > 1")), "bucket")
        .filter(
            expr("shared / (shared + private + leader.private)")
            >= settings.least_similarity
        )
        .selectExpr("bucket", "id", "size", "leader.id AS leader")
    )
    leader_candidates = members.selectExpr(
        "leader AS group", "id", "size", "id = leader AS probe"
    )
    leader_edges = _verify_candidates(
        leader_candidates.withColumn("label", col("id")), vectors, settings
    )

    with_components = members.join(
        materialize(find_component_min_ids(leader_edges)), "id", "left"
    )
    labelled = materialize(with_components.withColumn("label", expr("nvl(least, id)")))
    buckets = labelled.groupBy("bucket").agg(
        expr("nvl(min(if(id = leader, label, NULL)), min(label)) AS group"),
        expr("min(label) < max(label) AS divided"),
    )
    remaining_candidates = labelled.join(
        materialize(buckets.filter("divided")), "bucket"
    ).selectExpr("group", "id", "size", "label != group AS probe", "label")
    return leader_edges.union(
        _verify_candidates(remaining_candidates, vectors, settings)
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    tiles = assign_comparison_tiles(candidates.distinct(), settings.block_bytes).drop(
        "size"
    )
    by_tile = tiles.join(vectors, "id").groupBy(*TILE_KEYS)
    edges = by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, settings), "a long, b long"
    )
    return materialize_and_release(edges)


def _find_tile_edges(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Verify each probe against members that share an LSH band and are in a different component."""
    tile = tile.sort_by([("private", "ascending"), ("id", "ascending")])
    ids, labels, blocks, is_probe, shared_weight, private_weight = (
        tile[name].to_numpy().copy()
        for name in ("id", "label", "block", "probe", "shared", "private")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    shingles = [np.frombuffer(data, np.uint64) for data in tile["shingles"].to_pylist()]
    weights = [np.frombuffer(data) for data in tile["weights"].to_pylist()]
    total_weight = shared_weight + private_weight
    unvisited = np.ones(len(tile), bool)
    intra_block_mask = intra_block_probe_mask(tile)

    def meets_threshold(overlap, x, y):
        return overlap >= settings.least_similarity * (
            total_weight[x] + total_weight[y] - overlap
        )

    edges = []
    for x in np.flatnonzero(is_probe):
        unvisited[x] = False
        should_compare = intra_block_mask[x] | (blocks != blocks[x])
        candidates = np.flatnonzero(unvisited & should_compare & (labels != labels[x]))
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_weight[x], shared_weight[candidates]), x, candidates
            )
        ]
        for y in candidates[(bands[candidates] == bands[x]).any(axis=1)]:
            if labels[y] == labels[x]:
                continue
            idx = np.searchsorted(shingles[x], shingles[y]) % len(shingles[x])
            overlap = np.minimum(weights[x][idx], weights[y]) @ (
                shingles[x][idx] == shingles[y]
            )
            if meets_threshold(overlap, x, y):
                labels[labels == labels[y]] = labels[x]
                edges.append((ids[x], ids[y]))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
