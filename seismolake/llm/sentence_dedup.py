"""Remove repeated passages by hashing sliding windows of sentences (spans).

A sentence ends at a line break, at ``.``, ``!`` or ``?`` followed by whitespace, or at their
full-width forms. Sentences are compared by their words, ignoring punctuation and ASCII case.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    length,
    lit,
    sort_array,
)

from seismolake.llm.rows import keyed_texts, materialize_and_release
from seismolake.llm.words import (
    Words,
    hash_runs,
    join_lines,
    mix64,
    split_batches,
    positions_within_runs,
    encode_utf8,
)
from seismolake.storage import materialize

_FULL_WIDTH_TERMINATORS = [terminator.encode() for terminator in "。！？"]
_STOP, _CLOSER, _SPACE, _LINE_BREAK = 1, 2, 3, 4
_BYTE_CLASSES = {_STOP: b".!?", _CLOSER: b"\"')]", _SPACE: b" \t\r", _LINE_BREAK: b"\n"}
_BYTE_CLASS_TABLE = bytes(
    sum(byte_class for byte_class, members in _BYTE_CLASSES.items() if b in members)
    for b in range(256)
)


@dataclass(frozen=True)
class SpanSettings:
    """Thresholds for consecutive sentences to form a span. Sizes count UTF-8 bytes of words only."""

    sentences: int = 3
    min_bytes: int = 64
    """Minimum size of a span of ``sentences`` sentences. Shorter ones may repeat by chance."""
    ample_bytes: int = 96
    """Size (about 20 words) at which fewer than ``sentences`` sentences also form a span."""
    part_words: int | None = 5
    """Minimum words per segment when splitting long sentences. None disables splitting.

    Splitting detects passages that are pasted mid-sentence or have no punctuation.
    """


def remove_repeated_spans(
    documents: DataFrame,
    settings: SpanSettings = SpanSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and deduplicated text, with ``removed_chars`` and a ``changed`` flag.

    A sentence is removed if it belongs to a span that already occurred under a lower id or earlier
    in the same text. All other characters are preserved, and long texts are not truncated.

    Null and empty texts are unchanged. Null ids sort first, and distinct texts with the same id are
    ordered by hash. Identical rows get the same output and are not deduplicated against each other.
    Other columns are ignored, and empty input returns an empty result.
    """
    texts = keyed_texts(documents, id_col, text_col)
    spans_type = "array<struct<hash: long, start: int, end: int, again: boolean>>"
    schema = texts.select("key", lit(None).cast(spans_type).alias("spans")).schema

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"key": batch["key"], "spans": _extract_spans(batch["text"], settings)}
            )

    spans = materialize(texts.mapInArrow(find_spans, schema)).select(
        "key", inline("spans")
    )
    # Filter by count first: it needs no sort and leaves few spans for the first-occurrence lookup.
    duplicate_hashes = spans.groupBy("hash").count().filter("count > 1").select("hash")
    duplicate_spans = materialize_and_release(
        spans.join(materialize_and_release(duplicate_hashes), "hash")
    )
    first_occurrences = materialize(
        duplicate_spans.groupBy("hash").agg(F.min("key").alias("first"))
    )
    removal_ranges = (
        duplicate_spans.join(first_occurrences, "hash")
        .filter("again OR key != first")
        .groupBy("key")
        .agg(sort_array(collect_set(array("start", "end"))).alias("cuts"))
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            cleaned = map(
                _remove_byte_ranges,
                batch["text"].to_pylist(),
                batch["cuts"].to_pylist(),
            )
            columns = {name: batch[name] for name in ("key", "chars")}
            yield pa.record_batch(
                columns | {"text": pa.array(cleaned, batch["text"].type)}
            )

    with_lengths = texts.select("key", length("text").alias("chars"), "text")
    with_ranges = with_lengths.join(
        materialize_and_release(removal_ranges), "key", "left"
    )
    removed_chars = expr("bigint(nvl(chars - length(text), 0))")
    return with_ranges.mapInArrow(remove_spans, with_lengths.schema).select(
        col("key.id").alias(id_col),
        col("text").alias(text_col),
        removed_chars.alias("removed_chars"),
        (removed_chars > 0).alias("changed"),
    )


def _remove_byte_ranges(text: str | None, cuts: list[list[int]] | None) -> str | None:
    """Remove sorted, possibly overlapping UTF-8 byte ranges from the text."""
    if not cuts:
        return text
    data, segments, cursor = text.encode(), [], 0
    for start, end in cuts:
        segments.append(data[cursor:start])
        cursor = max(cursor, end)
    return b"".join([*segments, data[cursor:]]).decode()


def _sentence_ends(joined: bytes) -> np.ndarray:
    """Return the offsets just past each line break or whitespace byte following a terminator."""
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    after_terminator = np.flatnonzero(byte_classes == _STOP) + 1
    after_terminator += byte_classes[after_terminator] == _CLOSER
    trailing_spaces = after_terminator[byte_classes[after_terminator] == _SPACE]
    return (
        np.sort(
            np.concatenate(
                [trailing_spaces, np.flatnonzero(byte_classes == _LINE_BREAK)]
            )
        )
        + 1
    )


def _find_split_points(
    words: Words, first_words: np.ndarray, radius: int
) -> np.ndarray:
    """Return the word indices at which to split long sentences, using content-defined chunking.

    A split point is the second word of a bigram with the minimum hash within ``radius`` words, all
    in the same sentence. Repeated passages therefore split at the same points.
    """
    lengths = np.diff(first_words, append=len(words.hashes))
    candidate_counts = np.maximum(lengths - 2 * radius - 1, 0)
    idx = (
        np.repeat(first_words, candidate_counts)
        + radius
        + positions_within_runs(candidate_counts)
    )
    bigrams = words.grams(2)
    for offset in range(1, radius + 1):
        idx = idx[
            (bigrams[idx] < bigrams[idx - offset])
            & (bigrams[idx] <= bigrams[idx + offset])
        ]
    return idx + 1


def _extract_spans(texts: pa.Array, settings: SpanSettings) -> pa.ListArray:
    """Return each text's spans with their hash, byte range and a flag for repeats within the text."""
    joined, offsets = join_lines(encode_utf8(texts))
    for terminator in _FULL_WIDTH_TERMINATORS:
        joined = joined.replace(terminator, b"\n".rjust(len(terminator)))
    words = Words.of_joined(joined, offsets)
    boundaries = _sentence_ends(joined)
    starts = boundaries[
        np.flatnonzero(np.diff(np.searchsorted(words.starts, boundaries)))
    ]
    if settings.part_words:
        split_points = _find_split_points(
            words, np.searchsorted(words.starts, starts), settings.part_words
        )
        starts = np.sort(np.concatenate([starts, words.starts[split_points]]))
    first_words = np.searchsorted(words.starts, starts)
    sentence_hashes = hash_runs(
        words.hashes, np.diff(first_words, append=len(words.hashes))
    )
    rows = words.rows[first_words]
    sizes = np.add.reduceat(words.ends - words.starts, first_words)
    # Segments without words, such as blank lines, are attached to the preceding sentence.
    ends = np.minimum(np.append(starts, len(joined))[1:], offsets[rows + 1])

    first, last = _shortest_spans(sizes, settings)
    in_same_text = rows[first] == rows[last]
    first = first[in_same_text]
    last = last[in_same_text]
    lengths, rows = last - first + 1, rows[first]
    hashes = hash_runs(
        sentence_hashes[np.repeat(first, lengths) + positions_within_runs(lengths)],
        lengths,
    )
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[
        np.unique(hashes + mix64(rows.astype(np.uint64)), return_index=True)[1]
    ] = False
    spans = {
        "hash": hashes.view(np.int64),
        "start": (starts[first] - offsets[rows]).astype(np.int32),
        "end": (ends[last] - offsets[rows]).astype(np.int32),
        "again": is_repeat,
    }
    list_offsets = np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(spans).to_struct_array()
    )


def _shortest_spans(
    sizes: np.ndarray, settings: SpanSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sentence of the shortest spans that start or end at each sentence.

    These cover every longer span, so they are the only ones that need hashing.
    """
    num_sentences = len(sizes)
    end_offset = settings.sentences - 1
    indices = np.arange(num_sentences)

    def find_span_ends(sizes: np.ndarray) -> np.ndarray:
        cumulative_sizes = np.cumsum(sizes)
        min_bytes_end, ample_bytes_end = (
            np.searchsorted(cumulative_sizes, cumulative_sizes - sizes + threshold)
            for threshold in (settings.min_bytes, settings.ample_bytes)
        )
        return np.minimum(
            np.maximum(indices + end_offset, min_bytes_end),
            np.maximum(indices, ample_bytes_end),
        )

    first = np.concatenate([indices, num_sentences - 1 - find_span_ends(sizes[::-1])])
    last = np.concatenate([find_span_ends(sizes), indices[::-1]])
    in_bounds = (first >= 0) & (last < num_sentences)
    return np.divmod(
        np.unique(first[in_bounds] * num_sentences + last[in_bounds]),
        max(num_sentences, 1),
    )
