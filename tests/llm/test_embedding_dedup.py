"""Tests for pivot-index deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from seismolake.llm.embedding_dedup import (
    PivotSettings,
    build_index,
    dedup_embeddings,
    inverted_lists,
)
from seismolake.llm.linking import assign_comparison_tiles
from seismolake.operators.graph import find_min_reachable_nodes
from tests.compare import rows
from tests.llm.corpus import make_documents_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_at_cosine_similarity(rng, centres, cosine):
    noise = rng.normal(size=centres.shape)
    orthogonal = l2_normalize(
        noise - centres * (noise * centres).sum(axis=1, keepdims=True)
    )
    return cosine * centres + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = find_min_reachable_nodes(*np.nonzero(adjacency), len(vectors))
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def run_dedup(spark, vectors, **settings):
    df = make_documents_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    return rows(dedup_embeddings(df, PivotSettings(**settings)))


@pytest.mark.parametrize(("width", "topic_weight"), [(64, 0), (384, 0), (64, 1.3)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, topic_weight):
    rng = np.random.default_rng(1)
    topics = np.tile(rng.normal(size=(5, width)), (400, 1))
    centres = l2_normalize(rng.normal(size=(2000, width)) + topic_weight * topics)
    neighbours = sample_at_cosine_similarity(
        rng, centres[:600], 0.9001
    ), sample_at_cosine_similarity(rng, centres[600:900], 0.8999)
    vectors = np.vstack([centres, *neighbours])
    link_counts, expected_counts = np.array(
        [run_dedup(spark, vectors), brute_force_dedup(vectors)]
    )[:, :, 1]
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() >= 0.95 * expected_counts.sum() == 0.95 * 1200


def test_deduplicates_dense_clusters_exact_copies_and_chains_in_split_lists(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(300, 32)))
    core_vectors = sample_at_cosine_similarity(
        rng, np.repeat(centres[:1], 250, axis=0), 0.999
    )
    border_vectors = sample_at_cosine_similarity(
        rng, np.repeat(centres[:1], 10, axis=0), 0.97
    )
    chain = [centres[2:3]]
    for _ in range(2):
        chain.append(sample_at_cosine_similarity(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.vstack([centres, core_vectors, border_vectors, *[centres[1:2]] * 80, *chain])
    )
    assert run_dedup(spark, vectors, block_rows=32) == brute_force_dedup(vectors)


def build_inverted_lists(spark, vectors, **settings):
    df = make_documents_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    df = df.selectExpr("vec_id id", "embedding vector")
    pivot_settings = PivotSettings(**settings)
    return inverted_lists(build_index(df, pivot_settings), pivot_settings)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_splitting_long_inverted_lists_preserves_links(spark, min_shared):
    rng = np.random.default_rng(4)
    centres = l2_normalize(rng.normal(size=(700, 12)))
    vectors = np.vstack(
        [centres, sample_at_cosine_similarity(rng, centres[:300], 0.9001)]
    )
    settings = {"max_pivots": 40, "nearest": 5, "min_shared": min_shared}
    split_lists = build_inverted_lists(
        spark, vectors, block_rows=32, **settings
    ).filter("group.parts > 1")
    assert split_lists.isEmpty() == (min_shared == 1)
    assert run_dedup(spark, vectors, block_rows=32, **settings) == run_dedup(
        spark, vectors, **settings
    )


def test_tiles_per_vector_stay_bounded_as_inverted_lists_grow(spark):
    def compute_tiles_per_vector(num_vectors):
        vectors = np.random.default_rng(5).normal(size=(num_vectors, 32))
        lists_df = build_inverted_lists(
            spark, vectors, max_pivots=128, nearest=5, block_rows=32
        )
        return assign_comparison_tiles(lists_df, 32).count() / num_vectors

    assert compute_tiles_per_vector(16_000) < 1.2 * compute_tiles_per_vector(4_000)


def test_inverted_lists_of_a_single_loose_cluster_are_not_split(spark):
    rng = np.random.default_rng(6)
    cluster = sample_at_cosine_similarity(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 32))), 500, axis=0), 0.8
    )
    assert (
        build_inverted_lists(spark, cluster, max_pivots=8, block_rows=32)
        .filter("group.parts > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("element", ["float", "double"])
def test_pairs_within_quantization_error_of_threshold_are_counted_exactly_once(
    spark, element
):
    rng = np.random.default_rng(3)
    cluster = sample_at_cosine_similarity(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 48))), 120, axis=0), 0.9**0.5
    )
    near_threshold = sample_at_cosine_similarity(
        rng, cluster[:20], 0.9 + 1e-9
    ), sample_at_cosine_similarity(rng, cluster[20:40], 0.9 - 1e-9)
    vectors = np.vstack([cluster, *near_threshold]).astype(
        {"float": "f4", "double": "f8"}[element]
    )
    schema = f"vec_id bigint, embedding array<{element}>"
    single_pivot_settings = PivotSettings(max_pivots=1, block_rows=50)
    result = dedup_embeddings(
        make_documents_df(spark, enumerate(vectors.tolist()), schema),
        single_pivot_settings,
    )
    assert rows(result) == brute_force_dedup(vectors.astype(float))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    input_rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1.1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.1]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    assert rows(
        dedup_embeddings(make_documents_df(spark, input_rows, EMBEDDING_SCHEMA))
    ) == [
        *((n, 0, n, True) for n in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (24, 0, 24, True),
        (None, 0, None, True),
    ]
