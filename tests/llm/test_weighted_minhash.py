"""Tests for weighted MinHash clustering against all-pairs weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from seismolake.llm.shingle_vectors import MinHashSettings, weighted_samples
from seismolake.llm.weighted_minhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from seismolake.operators.graph import find_min_reachable_nodes
from tests.compare import rows
from tests.llm.corpus import make_documents_df, replace_random_words, random_text


def brute_force_dedup(texts):
    counts = []
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        counts.append(Counter(zip(*(words[shift:] for shift in range(5)))))
    doc_frequency = Counter(shingle for count in counts for shingle in count)
    idf = {
        s: 1 - math.log(n) / math.log(len(texts) + 1) / 2
        for s, n in doc_frequency.items()
    }
    total_weights = [
        sum(n * idf[shingle] for shingle, n in count.items()) for count in counts
    ]

    def weighted_jaccard(a, b):
        common = counts[a].keys() & counts[b].keys()
        overlap = sum(min(counts[a][s], counts[b][s]) * idf[s] for s in common)
        return overlap / (total_weights[a] + total_weights[b] - overlap)

    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if weighted_jaccard(*pair) >= 0.8
    ]
    cluster_ids = find_min_reachable_nodes(*np.array(edges).T, len(texts))
    return [(n, cluster_ids[n], cluster_ids[n] == n) for n in range(len(texts))]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_collision_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(3)
    features = rng.integers(1 << 63, size=300, dtype=np.uint64)
    weights = rng.lognormal(size=300)
    noisy_weights = weights * rng.lognormal(sigma=spread, size=300)
    collisions = weighted_samples(features, weights, 4000) == weighted_samples(
        features, noisy_weights, 4000
    )
    expected = (
        np.minimum(weights, noisy_weights).sum()
        / np.maximum(weights, noisy_weights).sum()
    )
    assert collisions.mean() == pytest.approx(expected, abs=0.025)


def test_clusters_match_brute_force_across_chunks_and_tiles(spark):
    rng = random.Random(4)
    texts = [random_text(rng, 15) for _ in range(50)]
    texts += [replace_random_words(rng, text, rng.randint(1, 4)) for text in texts[:25]]
    texts += [
        replace_random_words(rng, texts[30], rng.randint(1, 3)) for _ in range(120)
    ]
    texts += [texts[31]] * 30
    texts += [f"{texts[32]} {random_text(rng, rng.randint(1, 3))}" for _ in range(30)]
    texts += [" ".join([texts[33]] * repeats) for repeats in (2, 4, 5)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 3))
    rng.shuffle(texts)
    settings = MinHashSettings(chunk_bytes=40_000, block_bytes=30_000)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), settings
    )
    assert rows(clusters_df) == brute_force_dedup(texts)


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rng = random.Random(5)
    long_text = random_text(rng, 30_000)
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (5, "?!"),
        (6, "Två ord"),
        (8, long_text),
        (10, long_text[: len(long_text) // 2] + random_text(rng, 15_000)),
        (11, "the greater text of this id"),
        (None, "Två ord"),
    ]
    near_duplicate = replace_random_words(rng, long_text, 50)
    duplicates = [
        (4, ""),
        (6, "Två ord"),
        (7, "TVÅ, ord!"),
        (9, near_duplicate),
        (11, "a"),
    ]
    docs_df = make_documents_df(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == expected
