"""Tests for training the quality model from positive labels only, on synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from seismolake.llm.quality import QualityModel, QualitySettings
from seismolake.llm.sampling import sample_distinct
from seismolake.llm.text_features import NUM_SHAPE_FEATURES, text_features
from tests.compare import rows
from tests.llm.corpus import make_documents_df, random_text, random_words


def random_low_quality_text(rng):
    words = random_words(rng, rng.randint(20, 200))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
    )


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in rows(scored_df)]


def fit(spark, good_share):
    rng = random.Random(12)
    num_good = int(1500 * good_share)
    texts = [
        (
            random_text(rng, rng.randint(2, 40))
            if n < num_good
            else random_low_quality_text(rng)
        )
        for n in range(1500)
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "kalo"), (1500, None)]
    )
    trusted_df = spark.range(0, num_good, 3).toDF("doc_id")
    return QualityModel.fit(docs_df, trusted_df, QualitySettings(sample_rows=1200))


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_recovers_prior_and_classifies_unseen_texts(spark, good_share):
    rng = random.Random(13)
    model = fit(spark, good_share)
    assert model.prior == pytest.approx(good_share, abs=0.06)
    good = [random_text(rng, rng.randint(2, 40)) for _ in range(100)]
    bad = [random_low_quality_text(rng) for _ in range(100)]
    mostly_bad = random_text(rng, 40) + "!! ".join(random_words(rng, 200_000)).upper()
    *scores, null_score, empty_score = score_texts(
        spark, model, [*good, *bad, mostly_bad, None, ""]
    )
    assert [score >= 0.3 for score in scores] == [True] * 100 + [False] * 101
    assert 0 <= null_score == empty_score <= 1


@pytest.mark.parametrize("unnamed", [[], [None, "kalo", "kalo"]])
def test_statistics_and_prior_use_full_corpus_not_sample(spark, unnamed):
    rng = random.Random(14)
    settings = QualitySettings(sample_rows=400)
    sample_df = sample_distinct(
        spark.range(2000), settings.sample_rows, settings.seed + 1
    )
    # High-quality documents make up 75% of the sample but only 15% of the corpus.
    good_ids = {n for (n,) in rows(sample_df)[:300]}
    texts = [
        (
            random_text(rng, rng.randint(2, 40))
            if n in good_ids
            else random_low_quality_text(rng)
        )
        for n in range(2000)
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *((None, text) for text in unnamed)]
    )
    model = QualityModel.fit(
        docs_df, docs_df.filter(docs_df.doc_id.isin(good_ids)), settings
    )

    shape_features = text_features(pa.array(texts + unnamed))[:, :NUM_SHAPE_FEATURES]
    assert model.prior == pytest.approx(0.15, abs=0.03)
    np.testing.assert_array_equal(model.centres, np.median(shape_features, axis=0))
    np.testing.assert_allclose(
        model.spreads, shape_features.std(axis=0, dtype=float) + 0.01, rtol=1e-6
    )


def test_scores_default_to_half_without_trusted_documents(spark):
    model = QualityModel.fit(
        make_documents_df(spark, [(1, "kalo")]), spark.range(5, 9).toDF("doc_id")
    )
    assert score_texts(spark, model, ["kalo", None]) == [0.5, 0.5]
