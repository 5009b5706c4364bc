"""Detect benchmark contamination in training text using winnowing fingerprints.

Text is lowercased (A-Z only) and split into words on non-alphanumeric ASCII characters. A window's
fingerprint is the minimum hash of its word n-grams (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). Identical windows have identical fingerprints, so the fingerprint join has no false
negatives. Each match is then expanded to its surrounding windows, which are compared word for word.

The corpus is read once and never shuffled. A size-capped Bloom filter discards nearly all corpus
fingerprints map-side, and the benchmark may be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    shiftright,
    split,
)

from seismolake.llm.rows import keyed_texts, row_key
from seismolake.llm.words import Words, split_batches, run_starts
from seismolake.operators.sizing import materialize_lookup
from seismolake.storage import materialize

# ``stretch`` is the span of words, beginning at ``start``, whose windows share the fingerprint.
_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: long, width: int, start: int, stretch: string>>"
)

_FILTER_BITS_PER_FINGERPRINT = 4096
_MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class WinnowSettings:
    """Every overlap of ``window_words`` words is detected; ``gram_words`` only affects the cost."""

    window_words: int = 10
    gram_words: int = 5


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    settings: WinnowSettings = WinnowSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, ``hit_words`` and ``item_ids``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Each sequence of ``window_words`` words
    in an item is a window, and a shorter item is a single window. ``hit_words`` lists the
    zero-based positions of the words in any matching window, and ``item_ids`` lists the items that
    contain those windows. Both arrays are sorted.

    Null or empty text has no words and matches nothing. Long texts are not truncated. Duplicate
    rows and rows with null ids each produce an output row. Items that share an id are listed once;
    an item with a null id contributes to ``hit_words`` but not to ``item_ids``. Other columns are
    ignored, and either input may be empty.
    """
    word_counts_df, matches_df = _find_window_matches(
        keyed_texts(documents_df, id_col, text_col), benchmark_df, settings
    )

    def union_arrays(array_expr: str) -> Column:
        return expr(f"sort_array(array_distinct(flatten(collect_set({array_expr}))))")

    contamination_df = matches_df.groupBy("key").agg(
        union_arrays("sequence(start, start + width - 1)").alias("hit_words"),
        union_arrays("item_ids").alias("item_ids"),
    )
    return word_counts_df.join(contamination_df, "key", "left").select(
        col("key.id").alias(id_col),
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    settings: WinnowSettings = WinnowSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    _, matches_df = _find_window_matches(
        keyed_texts(documents_df, id_col, text_col), benchmark_df, settings
    )
    contaminated_df = materialize_lookup(
        matches_df.selectExpr("key AS leaked").distinct()
    )
    return documents_df.join(
        contaminated_df,
        row_key(documents_df, id_col, text_col) == contaminated_df[0],
        "left_anti",
    )


def _find_window_matches(
    texts_df: DataFrame, benchmark_df: DataFrame, settings: WinnowSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` per text, and every benchmark window match with its ``item_ids``."""
    items_df = _fingerprint_texts(
        benchmark_df.selectExpr("item_id AS key", "text"), settings
    )
    item_spans_df = items_df.select("key", inline("marks"))
    fingerprints_df = materialize(
        item_spans_df.select("fingerprint", "width").distinct()
    )
    windows_df = (
        _expand_to_windows(item_spans_df)
        .groupBy("words")
        .agg(collect_set("key").alias("item_ids"))
    )

    documents_df = _fingerprint_texts(texts_df, settings, _Sieve.of(fingerprints_df))
    doc_spans_df = documents_df.select("key", inline("marks"))
    candidates_df = doc_spans_df.join(
        fingerprints_df, ["fingerprint", "width"], "left_semi"
    )
    return documents_df.drop("marks"), _expand_to_windows(candidates_df).join(
        materialize(windows_df), "words"
    )


def _expand_to_windows(spans_df: DataFrame) -> DataFrame:
    """Explode each fingerprinted span into one row per window, with ``start`` and ``words``."""
    tokenized_df = spans_df.withColumn("stretch", split("stretch", " +"))
    exploded_df = tokenized_df.withColumn(
        "shift", expr("explode(sequence(0, size(stretch) - width))")
    )
    words_expr = "array_join(slice(stretch, shift + 1, width), ' ') AS words"
    return exploded_df.selectExpr("key", "width", "start + shift AS start", words_expr)


@dataclass(frozen=True)
class _Sieve:
    """A single-hash Bloom filter of benchmark fingerprints, plus the benchmark's window widths."""

    widths: list[int]
    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints_df: DataFrame) -> "_Sieve":
        count, widths = fingerprints_df.agg(F.count("*"), collect_set("width")).first()
        n_bits = min((count + 1) * _FILTER_BITS_PER_FINGERPRINT, _MAX_FILTER_BITS)
        cells = np.zeros(1 << (n_bits // 64 - 1).bit_length(), np.int64)
        cell_index = shiftright("fingerprint", 6).bitwiseAND(len(cells) - 1)
        bitmask = expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS flags")
        cell_masks = (
            fingerprints_df.groupBy(cell_index.alias("cell")).agg(bitmask).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["flags"].to_numpy()
        return cls(sorted(widths), cells)

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        bitmasks = self.cells[(fingerprints >> 6) & (len(self.cells) - 1)]
        return (bitmasks >> (fingerprints & 63)) & 1 == 1


def _fingerprint_texts(
    texts_df: DataFrame, settings: WinnowSettings, bloom_filter: _Sieve | None = None
) -> DataFrame:
    """Return each text's ``key``, ``n_words`` and fingerprinted spans (``marks``).

    Benchmark items are passed without a filter and fingerprinted at their own window width.
    Documents are fingerprinted at every width in ``bloom_filter``.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            spans = _select_fingerprints(words, settings, bloom_filter)
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.counts, "marks": spans}
            )

    template_df = texts_df.selectExpr(
        "key",
        "bigint(NULL) AS n_words",
        f"cast(NULL AS {_FINGERPRINTS_SCHEMA}) AS marks",
    )
    return materialize(texts_df.mapInArrow(fingerprint_batches, template_df.schema))


def _select_fingerprints(
    words: Words, settings: WinnowSettings, bloom_filter: _Sieve | None
) -> pa.ListArray:
    text_widths = np.minimum(words.counts, settings.window_words)
    spans = [np.empty((4, 0), np.int64)]
    for width in (
        bloom_filter.widths if bloom_filter else np.unique(text_widths[text_widths > 0])
    ):
        starts = words.gram_starts(width)
        min_hashes = _min_ngram_hashes(words, width, min(width, settings.gram_words))[
            starts
        ]
        mask = (
            bloom_filter.passes(min_hashes)
            if bloom_filter
            else text_widths[words.rows[starts]] == width
        )
        starts = starts[mask]
        min_hashes = min_hashes[mask]
        # Adjacent windows usually share a fingerprint, so merge each such run into one span.
        run_offsets = run_starts(
            min_hashes, words.rows[starts], starts - np.arange(len(starts))
        )
        lengths = np.diff(run_offsets, append=len(starts)) + width - 1
        widths = np.full(len(run_offsets), width)
        spans.append(
            np.stack([starts[run_offsets], lengths, min_hashes[run_offsets], widths])
        )

    spans = np.concatenate(spans, axis=1)
    starts, lengths, fingerprints, widths = spans[
        :, np.argsort(spans[0], kind="stable")
    ]
    ranges = zip(
        words.starts[starts].tolist(), words.ends[starts + lengths - 1].tolist()
    )
    columns = {
        "fingerprint": fingerprints,
        "width": widths.astype(np.int32),
        "start": (starts - words.bounds[words.rows[starts]]).astype(np.int32),
        "stretch": pa.array(
            [words.folded[start:end] for start, end in ranges], pa.string()
        ),
    }
    offsets = np.searchsorted(starts, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(columns).to_struct_array())


def _min_ngram_hashes(words: Words, width: int, ngram_size: int) -> np.ndarray:
    """Return the minimum n-gram hash in each sliding window of ``width`` words."""
    hashes = words.grams(ngram_size).view(np.int64)
    min_hashes = hashes[: max(len(hashes) - width + ngram_size, 0)].copy()
    for shift in range(1, width - ngram_size + 1):
        np.minimum(min_hashes, hashes[shift : shift + len(min_hashes)], out=min_hashes)
    return min_hashes
