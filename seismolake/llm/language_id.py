"""Compression-based language identification.

A text compresses best with a dictionary in its own language. Each dictionary is a concatenation
of text samples from one language, which Zstandard uses as a raw content dictionary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    row_number,
    substring,
)
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from seismolake.llm.sampling import uniform
from seismolake.llm.words import encode_utf8

UNDETERMINED = "und"

_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)

# Compress long texts in chunks; otherwise matches within the text outweigh dictionary matches.
_CHUNK_BYTES = 8192
# Faster levels take the first match, which often saves nothing, so they misclassify short texts.
_COMPRESSION_LEVEL = 5


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, in descending order of language frequency."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        texts_per_language: int = 200,
        excerpt_chars: int = 600,
        max_languages: int = 256,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Build each language's dictionary from excerpts of a sample of its distinct texts.

        The three limits bound the model size; more than ``max_languages`` labels raise ValueError.
        Rows with no label or no letters are ignored, and duplicate texts count once.
        """
        rows = train_df.select(col(lang_col).alias("lang"), col(text_col).alias("text"))
        rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        counts = rows.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
        counts = dict(counts.orderBy(desc("texts"), "lang").take(max_languages + 1))
        if len(counts) > max_languages:
            raise ValueError(
                f"{lang_col} has more than {max_languages} different labels"
            )
        if not counts:
            return cls({})

        count_map = create_map(
            *(lit(value) for pair in counts.items() for value in pair)
        )
        max_offset = greatest(length("text") - excerpt_chars, lit(0))
        start = 1 + (uniform("text", lit(1)) * max_offset).cast("int")
        excerpts = (
            rows.withColumn("draw", uniform("text"))
            .filter(col("draw") * count_map[col("lang")] < 2 * texts_per_language + 20)
            .select(
                "lang", "draw", substring("text", start, excerpt_chars).alias("text")
            )
            .distinct()
            .withColumn(
                "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .filter(col("rank") <= texts_per_language)
            .toArrow()
            .sort_by("rank")
        )
        by_language = {
            lang: excerpts.filter(pc.field("lang") == lang) for lang in counts
        }
        return cls(
            {
                lang: b" ".join(_normalize_texts(sample["text"]))
                for lang, sample in by_language.items()
            }
        )

    def identify(
        self, documents: DataFrame, min_margin: float = 0.01, text_col: str = "text"
    ) -> DataFrame:
        """Add a ``language`` struct column, replacing any existing column of that name.

        ``best`` is the language with the smallest compressed size for the full text; ties go to
        the more frequent language. ``margin`` is the fraction of bytes saved over the runner-up,
        and ``score`` is the softmax of ``-bytes`` over all languages. ``accepted`` equals ``best``,
        or "und" if the margin is below ``min_margin``. If the text is null or has no letters, or
        the model has no languages, both labels are "und" and the margin and score are 0.
        """
        dictionaries_bc = documents.sparkSession.sparkContext.broadcast(
            self.dictionaries
        )

        @arrow_udf("best string, accepted string, margin double, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _build_compressor(content) for content in dictionaries_bc.value.values()
            ]
            labels = np.array([*dictionaries_bc.value, UNDETERMINED], object)
            for texts in batches:
                best, margin, score = _rank_compressors(texts, compressors)
                accepted = np.where(margin >= min_margin, best, -1)
                label_arrays = (
                    pa.array(labels[idx], pa.string()) for idx in (best, accepted)
                )
                yield pa.StructArray.from_arrays(
                    [*label_arrays, margin, score],
                    ["best", "accepted", "margin", "score"],
                )

        return documents.withColumn("language", predict_language(documents[text_col]))


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and encode texts, strip digits and punctuation, and map whitespace to spaces."""
    return [
        text.translate(_WHITESPACE_TABLE, _NON_LETTER_BYTES)
        for text in encode_utf8(pc.utf8_lower(texts))
    ]


def _build_compressor(content: bytes) -> ZstdCompressor:
    dictionary = ZstdCompressionDict(content, DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(_COMPRESSION_LEVEL)
    return ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _compressed_sizes(text: bytes, compressors: list[ZstdCompressor]) -> list[int]:
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]


def _rank_compressors(
    texts: pa.Array, compressors: list[ZstdCompressor]
) -> tuple[np.ndarray, ...]:
    """Return the best compressor's index (-1 if none), margin and score for each text."""
    best = np.full(len(texts), -1)
    margin = np.zeros(len(texts))
    score = np.zeros(len(texts))
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    )
    for start in range(0, len(valid_indices) if compressors else 0, 256):
        indices = valid_indices[start : start + 256]
        sizes = np.array(
            [
                _compressed_sizes(text, compressors)
                for text in _normalize_texts(texts.take(indices))
            ]
        )
        sorted_sizes = np.sort(sizes, axis=1)
        best[indices] = sizes.argmin(axis=1)
        margin[indices] = (
            1 - sorted_sizes[:, 0] / sorted_sizes[:, 1] if len(compressors) > 1 else 1
        )
        score[indices] = 1 / np.exp(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
    return best, margin, score
