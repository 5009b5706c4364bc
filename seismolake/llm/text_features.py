"""Feature extraction for the quality classifier: text shape statistics and hashed word frequencies."""

import string

import numpy as np
import pyarrow as pa

from seismolake.llm.words import Words, join_lines, encode_utf8

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
    bytes([*range(9), *range(14, 32), 127]),
)
_BYTE_CLASS_TABLE = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_NGRAM_SIZES = (1, 2, 5)

NUM_SHAPE_FEATURES = len(_BYTE_CLASSES) + len(_NGRAM_SIZES) + 3
NUM_WORD_FEATURES = 256


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: ``NUM_SHAPE_FEATURES`` statistics, then hashed word frequencies."""
    encoded = encode_utf8(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    byte_class_ratios = (
        histograms
        @ _BYTE_CLASS_TABLE
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    words = Words.of_joined(*join_lines(encoded))
    word_counts = np.maximum(words.counts, 1)

    def average_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(encoded)) / word_counts

    bigram_starts = words.gram_starts(2)
    adjacent_repeats = bigram_starts[
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    ]
    flat_indices = words.rows * NUM_WORD_FEATURES + (
        words.hashes % NUM_WORD_FEATURES
    ).astype(np.int32)
    frequencies = np.bincount(flat_indices, minlength=len(encoded) * NUM_WORD_FEATURES)
    columns = [
        byte_class_ratios,
        np.log(word_counts),
        np.log1p(average_per_word(words.rows, words.ends - words.starts)),
        average_per_word(words.rows[adjacent_repeats]),
        *(
            average_per_word(_find_repeated_ngrams(words, ngram_size))
            for ngram_size in _NGRAM_SIZES
        ),
        np.sqrt(frequencies.reshape(-1, NUM_WORD_FEATURES) / word_counts[:, None]),
    ]
    return np.column_stack(columns).astype(np.float32)


def _find_repeated_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    """Return the row index of each word n-gram that repeats an earlier one in the same text."""
    starts = words.gram_starts(ngram_size)
    keys = np.sort(
        words.rows[starts].astype(np.uint64) << 44
        | words.grams(ngram_size)[starts] >> 20
    )
    return (keys[1:][keys[1:] == keys[:-1]] >> 44).astype(np.int64)
