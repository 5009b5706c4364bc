"""Detect near-duplicate embeddings using a pivot-permutation index.

Each vector is indexed by a ranked list of its nearest reference points (pivots). Similar vectors
rank the pivots in nearly the same order, so only pairs that co-occur in enough inverted lists are
compared (Téllez, Chávez and Navarro, "Succinct nearest neighbor search", 2013).

The number of pivots is capped, so the inverted lists grow with the table. Long lists are
partitioned by the next pivot that a pair shares. This preserves the candidate set and avoids
pairing a vector with the many members that share only that list's pivot.

Each vector belongs to many lists, so it is shuffled as an int8-quantized code along with its
quantization error. By the triangle inequality, the codes are enough to accept or reject most
candidate pairs. Full-precision vectors are shuffled only for the pairs that remain uncertain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    lit,
    size,
)

from seismolake.llm.linking import (
    TILE_KEYS,
    assign_comparison_tiles,
    find_component_min_ids,
    intra_block_probe_mask,
)
from seismolake.llm.rows import materialize_and_release
from seismolake.llm.sampling import sample_distinct
from seismolake.llm.words import positions_within_runs
from seismolake.operators.graph import find_min_reachable_nodes
from seismolake.storage import materialize

_SCORE_BATCH_SIZE = 1 << 21

# 128-bit vector hash, used as the join key between exact duplicates and their representative.
_DIGEST_SQL = "struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high) AS digest"

_TILE_MEMBER_COLUMNS = (*TILE_KEYS, "block", "id", "probe")
_NULL_RESULT_COLUMNS = [
    f"bigint(NULL) AS {name}" for name in ("links", "partner", "doubts")
]


@dataclass(frozen=True)
class PivotSettings:
    """Pivot index settings. The defaults give over 95% recall for pairs at the threshold."""

    threshold: float = 0.9
    """Minimum cosine similarity for two vectors to match."""
    nearest: int = 16
    """Number of nearest pivots stored per vector."""
    min_shared: int = 3
    """Minimum number of pivots that two vectors must share to be compared."""
    max_pivots: int = 65_536
    max_pivot_values: int = 1 << 23
    """The pivot sample has ``nearest * sqrt(vectors)`` vectors, capped by these two limits."""
    block_rows: int = 1024
    """Inverted lists longer than this are split across multiple tasks."""


def dedup_embeddings(
    embeddings_df: DataFrame,
    settings: PivotSettings = PivotSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per id, with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a double-precision cosine similarity at or above
    the threshold. ``component_id`` is the minimum id in the connected component, and the vector
    with that id is flagged ``kept``.

    Vectors that are null, empty or all zeros, contain a null or non-finite value, or have a null id
    match nothing. Vectors of different dimensions never match each other. Duplicate ids are reduced
    to their minimum valid vector. Other columns are ignored, and empty input produces an empty
    result.
    """
    df = embeddings_df.select(col(id_col).cast("long"), vector_col).toDF("id", "vector")
    if (
        dict(df.dtypes)["vector"] != "array<float>"
    ):  # Floats are upcast only inside the tasks
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    valid_df = df.filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    )
    vectors_df = materialize_and_release(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    distinct_df = materialize_and_release(
        vectors_df.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    edges_df = _find_similarity_edges(build_index(distinct_df, settings), settings)

    counts_df = edges_df.groupBy("id").agg(F.sum("links").alias("links"))
    components_df = find_component_min_ids(
        edges_df.selectExpr("id AS a", "partner AS b")
    )
    representatives_df = distinct_df.selectExpr("id", "copies", _DIGEST_SQL)
    results_df = representatives_df.join(counts_df, "id", "left").join(
        components_df, "id", "left"
    )
    results_df = results_df.selectExpr(
        "digest", "nvl(links, 0) + copies - 1 AS links", "nvl(least, id) AS least"
    )
    results_df = materialize(results_df.filter("links > 0"))
    matched_df = vectors_df.selectExpr("id", _DIGEST_SQL).join(results_df, "digest")
    return (
        df.select("id")
        .distinct()
        .join(matched_df, "id", "left")
        .select(
            col("id").alias(id_col),
            expr("nvl(links, 0) AS n_links"),
            expr("nvl(least, id) AS component_id"),
            expr("nvl(least = id, true) AS kept"),
        )
    )


def choose_pivots(vectors_df: DataFrame, settings: PivotSettings) -> np.ndarray:
    """Sample well-separated unit vectors to use as pivots.

    If a dense cluster supplied many pivots, noise would determine its members' nearest pivots.
    """
    dim_counts_df = vectors_df.groupBy(size("vector").alias("width")).count()
    dim, count = dim_counts_df.agg(
        expr("max(struct(count, width)).width"), F.sum("count")
    ).first()
    if not count:
        return np.ones((1, 1))
    sample_size = math.ceil(settings.nearest * math.sqrt(count))
    sample_size = max(
        1, min(sample_size, settings.max_pivots, settings.max_pivot_values // dim)
    )
    eligible_df = vectors_df.filter(size("vector") == dim)
    sample_df = eligible_df.join(
        broadcast(sample_distinct(eligible_df.select("id"), sample_size, seed=0)), "id"
    )
    pivots = _to_unit_vectors(
        sample_df.select("id", "vector").toArrow().sort_by("id")["vector"], dim
    )

    keep_masks = []
    pivots_f32 = pivots.astype(np.float32)
    step = max(1, _SCORE_BATCH_SIZE // len(pivots))
    for start in range(0, len(pivots), step):
        is_close = (
            pivots_f32[start : start + step] @ pivots_f32[: start + step].T
            >= settings.threshold**2
        )
        keep_masks.append(~np.tril(is_close, start - 1).any(axis=1))
    return pivots[np.concatenate(keep_masks)]


def build_index(vectors_df: DataFrame, settings: PivotSettings) -> DataFrame:
    """Add each ``vector``'s ``pivots``, nearest first, and its enclosing ``ball``, if any.

    A ball is centered on a pivot with a radius of half the threshold angle, so all its members
    match each other. ``code`` is the int8-quantized vector, and ``error`` is an upper bound on the
    distance between the vector and its code after both are normalized.
    """
    pivots_bc = vectors_df.sparkSession.sparkContext.broadcast(
        choose_pivots(vectors_df, settings)
    )
    ball_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-9
    column_types = {
        "pivots": "array<int>",
        "ball": "int",
        "code": "binary",
        "error": "float",
    }
    schema = vectors_df.withColumns(
        {name: lit(None).cast(column_types[name]) for name in column_types}
    ).schema

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = pivots_bc.value
        top_k = min(settings.nearest, len(pivots))
        step = max(1, _SCORE_BATCH_SIZE // len(pivots))
        for batch in batches:
            for start in range(0, len(batch), step):
                chunk = batch.slice(start, step)
                cosines = _to_unit_vectors(chunk["vector"], pivots.shape[1]) @ pivots.T
                nearest = np.argpartition(cosines, -top_k, axis=1)[:, -top_k:]
                order = np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1)
                nearest = np.take_along_axis(nearest, order, 1).astype(np.int32)
                dim_mismatch = (
                    chunk["vector"].value_lengths().to_numpy() != pivots.shape[1]
                )
                ball = pa.array(
                    nearest[:, 0],
                    mask=dim_mismatch | (cosines.max(axis=1) < ball_cosine),
                )
                ranked_pivots = pa.array(list(nearest), pa.list_(pa.int32()))
                columns = [
                    *chunk.columns,
                    ranked_pivots,
                    ball,
                    *_quantize(chunk["vector"]),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return materialize(vectors_df.mapInArrow(index_batches, schema))


def _quantize(vectors: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Quantize vector directions to int8, returning the codes and their error bounds."""
    lengths = vectors.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths

    def l2_norms(values: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(values**2, starts))

    values = vectors.flatten().to_numpy().astype(float)
    values /= np.maximum.reduceat(np.abs(values), starts).repeat(lengths)
    quantized = np.rint(127 * values)
    residuals = values / l2_norms(values).repeat(lengths) - quantized / l2_norms(
        quantized
    ).repeat(lengths)
    codes = [code.tobytes() for code in np.split(quantized.astype(np.int8), starts[1:])]
    return pa.array(codes, pa.binary()), pa.array(
        (l2_norms(residuals) + 1e-6).astype(np.float32)
    )


def inverted_lists(index_df: DataFrame, settings: PivotSettings) -> DataFrame:
    """Return one row per ``id`` and ``group``, a partition of a pivot's inverted list.

    A pair is compared in the list of its lowest shared pivot id, in the partition determined by the
    next lowest. Members of a list's largest ball need not be compared with each other; every other
    member is flagged as a ``probe``.
    """

    def eligible_pivots_sql(rank: int) -> str:
        """Return SQL for the pivots that can have this rank among a pair's shared pivots."""
        return f"slice(pivots, 1, greatest(size(pivots) - {settings.min_shared}, 0) + {rank})"

    postings_df = (
        index_df.selectExpr(
            "id", "ball", "size(vector) AS width", "sort_array(pivots) AS pivots"
        )
        .selectExpr("*", f"explode({eligible_pivots_sql(1)}) AS list")
        .selectExpr(
            "*", f"filter({eligible_pivots_sql(2)}, other -> other > list) AS later"
        )
    )
    ball_stats_df = postings_df.groupBy("list", "ball").agg(
        F.count("*").alias("members"), F.sum(size("later")).alias("entries")
    )
    list_stats_df = ball_stats_df.groupBy("list").agg(
        expr("max(struct(members, ball)) FILTER (WHERE ball IS NOT NULL) AS largest"),
        F.sum("members").alias("members"),
        expr(f"int(ceil(2 * sum(entries) / {settings.block_rows})) AS proposed"),
    )
    list_stats_df = broadcast(materialize(list_stats_df))  # At most one row per pivot
    postings_df = postings_df.join(list_stats_df, "list").selectExpr(
        "*", "nvl(ball != largest.ball, true) probe"
    )
    split_lists_df = broadcast(materialize(_find_lists_to_split(postings_df, settings)))
    return (
        postings_df.join(split_lists_df, "list", "left")
        .withColumn("parts", expr("nvl(parts, 1)"))
        .withColumn("part", _explode_list_parts())
        .selectExpr(
            "struct(width, list, parts, part) AS group", "id", "1 AS size", "probe"
        )
    )


def _explode_list_parts() -> Column:
    part_ids_expr = "array_distinct(transform(later, other -> other % parts))"
    return expr(f"explode(if(parts > 1, {part_ids_expr}, array(0)))")


def _find_lists_to_split(postings_df: DataFrame, settings: PivotSettings) -> DataFrame:
    """Return each ``list`` that needs fewer tile assignments when split, with its ``parts`` count.

    Assignments are counted because splitting does not always help: the members of a single cluster
    would be grouped together again in each of their partitions.
    """

    def count_assignments(n_members: Column, n_probes: Column) -> Column:
        return n_members * greatest(ceil(n_probes / settings.block_rows) - 1, lit(1))

    n_probes = expr("members - nvl(largest.members, 0)")
    oversized_df = postings_df.filter(
        (n_probes > 2 * settings.block_rows) & lit(settings.min_shared > 1)
    )
    unsplit_cost = count_assignments(col("members"), n_probes).alias("whole")
    return (
        oversized_df.withColumnRenamed("proposed", "parts")
        .select(
            "list", "parts", "probe", unsplit_cost, _explode_list_parts().alias("part")
        )
        .groupBy("list", "parts", "whole", "part")
        .agg(count_assignments(F.count("*"), count_if("probe")).alias("seats"))
        .groupBy("list", "parts", "whole")
        .agg(F.sum("seats").alias("seats"))
        .filter("seats < whole")
        .select("list", "parts")
    )


def _find_similarity_edges(index_df: DataFrame, settings: PivotSettings) -> DataFrame:
    """Return partial ``links`` counts per ``id``, and ``partner`` edges spanning each component."""
    balls = index_df.filter("ball IS NOT NULL").groupBy("ball")
    balls = materialize(
        balls.agg(F.sum("copies").alias("total"), F.min("id").alias("partner"))
    )
    ball_members_df = index_df.join(
        broadcast(balls), "ball"
    )  # At most one ball per pivot

    def compare_tiles(
        assignments_df: DataFrame, features_df: DataFrame, compare_fn
    ) -> DataFrame:
        tiles = (
            assignments_df.select(*_TILE_MEMBER_COLUMNS)
            .join(features_df, "id")
            .groupBy(*TILE_KEYS)
        )
        schema = assignments_df.selectExpr(
            *_TILE_MEMBER_COLUMNS, *_NULL_RESULT_COLUMNS
        ).schema
        results_df = tiles.applyInArrow(
            lambda tile: compare_fn(tile.sort_by("id"), settings), schema
        )
        return materialize_and_release(results_df)

    assignments_df = assign_comparison_tiles(
        inverted_lists(index_df, settings), settings.block_rows
    )
    screened_df = compare_tiles(assignments_df, index_df.drop("vector"), _screen_tile)
    verified_df = compare_tiles(
        screened_df.filter("doubts > 0"), index_df, _verify_uncertain_pairs
    )
    edges_df = (
        screened_df.union(verified_df)
        .filter("links > 0")
        .select("id", "links", "partner")
    )
    return edges_df.union(ball_members_df.selectExpr("id", "total - copies", "partner"))


def _screen_tile(tile: pa.Table, settings: PivotSettings) -> pa.Table:
    """Count confirmed matches (``links``) and uncertain pairs (``doubts``) from quantized codes."""
    a, b, confirmed = _filter_quantized_pairs(tile, settings)
    return _aggregate_tile_results(
        tile, a[confirmed], b[confirmed], np.append(a[~confirmed], b[~confirmed])
    )


def _verify_uncertain_pairs(tile: pa.Table, settings: PivotSettings) -> pa.Table:
    """Count matches among the uncertain pairs using exact cosine similarity."""
    a, b, confirmed = _filter_quantized_pairs(tile, settings)
    a, b = a[~confirmed], b[~confirmed]
    vectors = _rescale(_to_matrix(tile["vector"]).astype(float))
    is_match = _cosine_similarities(vectors, a, b) >= settings.threshold
    return _aggregate_tile_results(tile, a[is_match], b[is_match], np.empty(0, int))


def _filter_quantized_pairs(
    tile: pa.Table, settings: PivotSettings
) -> tuple[np.ndarray, ...]:
    """Return the row pairs that pass the quantized distance check, and a mask of confirmed matches.

    Codes are integers, so the result for a pair does not depend on the other rows in the tile.
    """
    group, low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    blocks = tile["block"].to_numpy()
    errors = tile["error"].to_numpy()
    left, right = (
        np.flatnonzero((blocks == block) | intra_block_probe_mask(tile))
        for block in (low, high)
    )
    pivots = _to_matrix(tile["pivots"])
    balls = tile["ball"].fill_null(-1).to_numpy()

    mask = _candidate_mask(pivots, left, right, group, settings.min_shared)
    mask &= (balls[left, None] != balls[right]) | (balls[right] < 0)
    order = blocks * len(tile) + np.arange(len(tile))
    mask &= order[left, None] < order[right]
    a, b = np.nonzero(mask)
    a, b = left[a], right[b]

    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    distances = np.sqrt(
        np.maximum(2 - 2 * _cosine_similarities(codes.astype(float), a, b), 0)
    )
    excess = distances - math.sqrt(2 - 2 * settings.threshold)
    error_bound = errors[a] + errors[b]
    may_match = excess <= error_bound
    return a[may_match], b[may_match], (excess < -error_bound)[may_match]


def _cosine_similarities(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity with one matrix product over the referenced rows."""
    (left, row), (right, column) = (
        np.unique(indices, return_inverse=True) for indices in (a, b)
    )
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors[left] @ vectors[right].T)[row, column] / (norms[a] * norms[b])


def _aggregate_tile_results(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, uncertain_rows: np.ndarray
) -> pa.Table:
    """Aggregate match and uncertain-pair counts per tile member, dropping members with neither."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    n_uncertain = np.bincount(uncertain_rows, minlength=len(ids))
    component_ids = ids[find_min_reachable_nodes(a, b, len(ids))]
    results = {
        "links": n_links.astype(np.int64),
        "partner": component_ids,
        "doubts": n_uncertain,
    }
    return pa.table(
        {name: tile[name] for name in _TILE_MEMBER_COLUMNS} | results
    ).filter(n_links + n_uncertain > 0)


def _candidate_mask(
    pivots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    group: dict[str, int],
    min_shared: int,
) -> np.ndarray:
    """Flag pairs that share enough pivots and whose lowest shared pivots map to this group."""
    pivot_ids, local_ids = np.unique(pivots, return_inverse=True)
    sentinel = len(pivot_ids)
    list_pivot = group["list"]
    in_list = np.zeros((sentinel + 1, len(right)), np.uint8)
    in_list[local_ids[right], np.arange(len(right))[:, None]] = 1
    n_shared = sum(in_list[column] for column in local_ids[left].T)
    n_shared_lower = sum(
        in_list[column]
        for column in np.where(pivots < list_pivot, local_ids, sentinel)[left].T
    )
    mask = (n_shared >= min(min_shared, pivots.shape[1])) & (n_shared_lower == 0)
    if group["parts"] > 1:
        a, b = np.nonzero(mask)
        second_pivot = np.full(len(a), sentinel)
        for column in np.where(pivots > list_pivot, local_ids, sentinel)[left].T:
            np.minimum(
                second_pivot,
                column[a],
                out=second_pivot,
                where=in_list[column[a], b] == 1,
            )
        mask[a, b] = pivot_ids[second_pivot] % group["parts"] == group["part"]
    return mask


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return ``dim``-dimensional unit vectors, zero-padding short inputs and wrapping long ones."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    flat_indices = (
        np.repeat(np.arange(len(vectors)) * dim, lengths)
        + positions_within_runs(lengths) % dim
    )
    wrapped = np.bincount(
        flat_indices, vectors.flatten().to_numpy(), len(vectors) * dim
    )
    wrapped = _rescale(wrapped.reshape(-1, dim))
    return wrapped / np.linalg.norm(wrapped, axis=1, keepdims=True).clip(1e-300)
