"""Tests for compression-based language identification, using synthetic languages."""

import random

import pytest

from seismolake.llm.language_id import LanguageModel
from tests.compare import rows
from tests.llm.corpus import SYLLABLES, make_documents_df, random_text

LABELLED_SCHEMA = "text string, lang string"
PREDICTION_COLUMNS = ("doc_id", "language.best", "language.accepted")


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    samples = [
        (random_text(rng, 8, lang), lang)
        for lang in [*SYLLABLES, "aa"]
        for _ in range(30)
    ]
    return make_documents_df(
        spark,
        samples + [samples[30]] * 200 + [(None, "zz"), ("x", None)],
        LABELLED_SCHEMA,
    )


def test_identifies_language_from_full_text_and_rejects_low_margins(spark, labelled):
    rng = random.Random(7)
    texts = [
        *(random_text(rng, 3, lang) for lang in SYLLABLES),
        random_text(rng, 5, "cc").upper(),
        random_text(rng, 400, "aa") + random_text(rng, 20_000, "bb"),
        "qx",
        None,
        "",
        "12 + 3 = 15 ‽",
    ]
    predictions = LanguageModel.fit(labelled).identify(
        make_documents_df(spark, enumerate(texts))
    )
    assert rows(predictions, *PREDICTION_COLUMNS) == [
        *((n, lang, lang) for n, lang in enumerate([*SYLLABLES, "cc", "bb"])),
        (5, "aa", "und"),
        *((n, "und", "und") for n in (6, 7, 8)),
    ]
    scores = [score for _, score in rows(predictions, "doc_id", "language.score")]
    assert scores == pytest.approx([1] * 5 + [1 / 3] + [0] * 3, abs=0.01)


def test_model_is_bounded_in_size_and_independent_of_partitioning(labelled):
    model, repartitioned_model = (
        LanguageModel.fit(
            labelled.repartition(n), texts_per_language=5, excerpt_chars=50
        )
        for n in (1, 5)
    )
    assert model == repartitioned_model and sorted(model.dictionaries) == sorted(
        SYLLABLES
    )
    assert all(
        200 < len(content.decode()) < 255 for content in model.dictionaries.values()
    )
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(labelled, max_languages=2)


def test_language_is_undetermined_without_training_data(spark):
    model = LanguageModel.fit(make_documents_df(spark, [], LABELLED_SCHEMA))
    predictions = model.identify(make_documents_df(spark, [(None, "kalo")]))
    assert rows(predictions, *PREDICTION_COLUMNS) == [(None, "und", "und")]
