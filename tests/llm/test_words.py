"""Tests that vectorised tokenisation matches a regex and hashes match iff tokens are equal."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seismolake.llm.words import CHUNK_BYTES, Words, split_batches

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB1é語 _.\n\x00", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_match_regex_and_hash_consistently(texts):
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    words = Words.of(pa.array(texts, pa.string()))
    actual = [words.folded[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == [word for tokens in expected for word in tokens]
    assert list(words.counts) == [len(tokens) for tokens in expected]
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )

    bigrams = [bigram for tokens in expected for bigram in zip(tokens, tokens[1:])]
    hashes = words.grams(2)[words.gram_starts(2)]
    assert (
        len(set(bigrams))
        == len(set(hashes))
        == len(set(zip(bigrams, hashes, strict=True)))
    )


def test_split_batches_preserves_rows_and_order():
    texts = ["x" * (3 * CHUNK_BYTES), None, *["short"] * 5000, ""]
    chunks = list(split_batches([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert 1 < len(chunks) < 10
