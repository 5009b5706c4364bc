"""TF-IDF vectors of word shingles and their MinHash sketches, using consistent weighted sampling.

Document frequencies are computed over the whole corpus without exploding to one row per shingle.
Texts are hash-partitioned into chunks by id. Each chunk emits partial counts, packed by hash range.
These are summed per range, and only totals that differ from a chunk's local counts are sent back.
A shingle that occurs in every text therefore costs one entry per chunk.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from seismolake.llm.rows import materialize_and_release
from seismolake.llm.words import (
    Words,
    hash_runs,
    mix64,
    split_batches,
    run_starts,
    positions_within_runs,
)

_COUNTS_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "chunk": pa.int64(),
        "first": pa.int64(),
        "residues": pa.binary(),
        "counts": pa.list_(pa.int64()),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "terms": pa.list_(pa.int32()), "totals": pa.list_(pa.int64())}
)
_VECTORS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "shared": pa.float64(),
        "private": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "size": pa.int64(),
    }
)

# A hash range holds about a million shingles, so this many hash bytes suffice to distinguish them.
_RESIDUE_BYTES = 6
_ROW_BYTES = 100
_SAMPLE_BATCH_SIZE = 12_000


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The defaults miss 1 in 14,000 pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    idf_floor: float = 0.5
    """Weight of a shingle that occurs in every document. A unique shingle has a weight near 1.

    Near duplicates make their shingles common, so plain IDF would compare a large cluster only on
    its few differences. With 0.5, texts that share 8 of 9 shingles always count as similar.
    """
    chunk_bytes: int = 8 << 20
    """Approximate bytes of text to shingle per chunk."""
    block_bytes: int = 8 << 20
    """Buckets whose vectors exceed this size are split across multiple tasks."""

    @property
    def least_similarity(self) -> float:
        """The threshold minus a floating-point tolerance, so pairs exactly at it still match."""
        return self.threshold - 1e-9

    def idf(self, doc_freqs: np.ndarray, num_documents: int) -> np.ndarray:
        """Return IDF weights for the given document frequencies, scaled to [``idf_floor``, 1]."""
        normalized_idf = 1 - np.log(doc_freqs) / math.log(num_documents + 1)
        return self.idf_floor + (1 - self.idf_floor) * normalized_idf


def build_minhash_sketches(
    texts: DataFrame, distinct_texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the vector and sketch of every distinct text that could have a near duplicate.

    ``texts`` has ``id``, ``text`` and the text hash ``tag``. ``distinct_texts`` identifies one row
    per distinct text by ``id`` and ``tag``, with its size in ``bytes`` and number of ``copies``.

    A vector lists the ``shingles`` that also occur in other texts; their ``weights`` sum to
    ``shared``. The rest cannot overlap, so similarity needs only their total weight, ``private``.
    Texts with too much private weight to match are dropped. ``bands`` holds the LSH band hashes.
    """
    num_documents, total_bytes = distinct_texts.selectExpr(
        "nvl(sum(copies), 0)", f"nvl(sum(copies * (bytes + {_ROW_BYTES})), 1)"
    ).first()
    num_chunks = math.ceil(total_bytes / settings.chunk_bytes)
    by_chunk = (
        texts.unionByName(
            distinct_texts.select("id", "tag", "copies"), allowMissingColumns=True
        )
        .withColumn("chunk", pmod(xxhash64("id"), lit(num_chunks)))
        .repartition("chunk")  # Both passes reuse this shuffle
        .groupBy("chunk")
    )
    partial_counts = by_chunk.applyInArrow(
        lambda chunk: _count_document_frequencies(
            chunk, num_chunks, settings.shingle_words
        ),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    totals = partial_counts.groupBy("range").applyInArrow(
        _merge_document_frequencies, from_arrow_schema(_TOTALS_SCHEMA)
    )
    vectors = by_chunk.cogroup(totals.groupBy("chunk")).applyInArrow(
        lambda chunk, totals: _weight_and_sketch(
            chunk, totals, num_documents, settings
        ),
        from_arrow_schema(_VECTORS_SCHEMA),
    )
    return materialize_and_release(vectors)


@dataclass(frozen=True)
class _TermMatrix:
    """Sparse matrix of shingle counts for a chunk's distinct texts, sorted by text and hash."""

    originals: pa.Table
    shingles: np.ndarray
    """Sorted distinct shingle hashes. A term is an index into this array."""
    rows: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, chunk: pa.Table, shingle_words: int) -> "_TermMatrix":
        distinct_texts = chunk.filter(pc.field("copies").is_valid()).drop_columns(
            "text"
        )
        text_hashes = pc.if_else(pc.is_valid(chunk["text"]), chunk["tag"], None)
        texts = chunk.select(["text"]).take(
            pc.index_in(distinct_texts["tag"], text_hashes)
        )
        hashes = [np.empty(0, np.uint64)]
        rows = [np.empty(0, np.int32)]
        row_offset = 0
        for batch in split_batches([texts]):
            words = Words.of(pc.utf8_lower(batch["text"]))
            starts = words.gram_starts(shingle_words)
            is_short = (words.counts > 0) & (words.counts < shingle_words)
            hashes.append(words.grams(shingle_words)[starts])
            hashes.append(
                hash_runs(words.hashes[is_short[words.rows]], words.counts[is_short])
            )
            rows += [
                row_offset + words.rows[starts],
                row_offset + np.flatnonzero(is_short),
            ]
            row_offset += len(batch)
        shingles, terms = np.unique(np.concatenate(hashes), return_inverse=True)
        terms |= np.concatenate(rows, dtype=np.int64) << 32
        packed_keys, term_counts = np.unique(terms, return_counts=True)
        return cls(
            distinct_texts,
            shingles,
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            term_counts,
        )

    @property
    def copies(self) -> np.ndarray:
        return self.originals["copies"].to_numpy()[self.rows]

    def frequencies(self) -> np.ndarray:
        """Return each shingle's document frequency in this chunk, including exact duplicates."""
        return np.bincount(self.terms, self.copies, len(self.shingles)).astype(np.int64)


def _count_document_frequencies(
    chunk: pa.Table, num_ranges: int, shingle_words: int
) -> pa.Table:
    """Pack a chunk's local document frequencies into one row per hash range."""
    matrix = _TermMatrix.of(chunk, shingle_words)
    range_ids = ((matrix.shingles >> 32) * num_ranges >> 32).astype(np.int64)
    range_starts = run_starts(range_ids)
    offsets = np.append(range_starts, len(range_ids)).astype(np.int32)
    truncated_hashes = (
        matrix.shingles.view(np.uint8).reshape(-1, 8)[:, :_RESIDUE_BYTES].tobytes()
    )
    buffers = [
        None,
        pa.py_buffer(offsets * _RESIDUE_BYTES),
        pa.py_buffer(truncated_hashes),
    ]
    columns = [
        range_ids[range_starts],
        pa.repeat(chunk["chunk"][0], len(range_starts)),
        range_starts,
        pa.Array.from_buffers(pa.binary(), len(range_starts), buffers),
        pa.ListArray.from_arrays(offsets, matrix.frequencies()),
    ]
    return pa.table(columns, schema=_COUNTS_SCHEMA)


def _merge_document_frequencies(counted: pa.Table) -> pa.Table:
    """Sum one hash range's counts and return, per chunk, totals for shingles also in other chunks."""
    lengths = pc.list_value_length(counted["counts"]).to_numpy()
    counts = pc.list_flatten(counted["counts"]).to_numpy()
    packed = np.frombuffer(
        b"".join([*counted["residues"].to_pylist(), bytes(8)]), np.uint8
    )
    truncated_hashes = np.ndarray(len(counts), "<u8", packed, strides=(_RESIDUE_BYTES,))
    _, shingle_ids = np.unique(
        truncated_hashes << (64 - 8 * _RESIDUE_BYTES), return_inverse=True
    )
    totals = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]

    in_other_chunks = totals > counts
    source_rows = np.repeat(np.arange(len(counted)), lengths)[in_other_chunks]
    terms = (
        counted["first"].to_numpy()[source_rows]
        + positions_within_runs(lengths)[in_other_chunks]
    )
    row_starts = run_starts(source_rows)
    offsets = np.append(row_starts, len(source_rows)).astype(np.int32)
    columns = [
        counted["chunk"].take(source_rows[row_starts]),
        pa.ListArray.from_arrays(offsets, terms.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, totals[in_other_chunks]),
    ]
    return pa.table(columns, schema=_TOTALS_SCHEMA)


def _weight_and_sketch(
    chunk: pa.Table, totals: pa.Table, num_documents: int, settings: MinHashSettings
) -> pa.Table:
    """Apply corpus-wide TF-IDF weights to a chunk and sketch the texts with enough shared weight."""
    matrix = _TermMatrix.of(chunk, settings.shingle_words)
    doc_freqs = matrix.frequencies()
    if len(totals):
        terms, global_freqs = (
            pc.list_flatten(totals[name]).to_numpy() for name in ("terms", "totals")
        )
        doc_freqs[terms] = global_freqs
    doc_freqs = doc_freqs[matrix.terms]
    weights = matrix.repeats * settings.idf(doc_freqs, num_documents)
    is_shared = doc_freqs > matrix.copies
    num_texts = len(matrix.originals)
    private_weight = np.bincount(matrix.rows, weights * ~is_shared, num_texts)

    rows = matrix.rows[is_shared]
    weights = weights[is_shared]
    shingles = matrix.shingles[matrix.terms[is_shared]]
    shared_weight = np.bincount(rows, weights, num_texts)
    offsets = np.searchsorted(rows, np.arange(num_texts + 1))
    ids = matrix.originals["id"].to_numpy()
    text_hashes = matrix.originals["tag"].to_numpy()
    vectors = []
    for row in np.flatnonzero(
        shared_weight > settings.least_similarity * (shared_weight + private_weight)
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        features = shingles[row_slice]
        feature_weights = weights[row_slice]
        if private_weight[row]:
            features = np.append(features, text_hashes.view(np.uint64)[row])
            feature_weights = np.append(feature_weights, private_weight[row])
        samples = weighted_samples(
            features, feature_weights, settings.bands * settings.band_samples
        )
        vectors.append(
            {
                "id": ids[row],
                "shared": shared_weight[row],
                "private": private_weight[row],
                "shingles": shingles[row_slice].tobytes(),
                "weights": weights[row_slice].tobytes(),
                "bands": samples.reshape(settings.bands, -1).sum(axis=1).view(np.int64),
                "size": _ROW_BYTES + 8 * settings.bands + 16 * len(features),
            }
        )
    return pa.Table.from_pylist(vectors, _VECTORS_SCHEMA)


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw MinHash samples whose collision probability equals the weighted Jaccard similarity.

    Implements Ioffe's "Improved consistent sampling, weighted minhash and L1 sketching" (2010),
    using the paper's notation. Random variables are hashes of the feature and the sample index.
    """
    seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64))
    sample_indices = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    batch_size = max(1, _SAMPLE_BATCH_SIZE // num_samples)
    for start in range(0, len(features), batch_size):
        r_bits = mix64(seeds[:, None] + features[start : start + batch_size])
        c_bits = mix64(r_bits)
        r = _sample_gamma(r_bits)
        c = _sample_gamma(c_bits)
        beta = ((r_bits >> 24) ^ (c_bits >> 24)).astype(np.uint16) * np.float32(2**-16)
        t = np.floor(log_weights[start : start + batch_size] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = sample_indices, log_a.argmin(axis=1)
        batch_samples = mix64(
            c_bits[min_idx] + t[min_idx].astype(np.int64).view(np.uint64)
        )
        samples = np.where(log_a[min_idx] < min_log_a, batch_samples, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_idx])
    return samples


def _sample_gamma(bits: np.ndarray) -> np.ndarray:
    """Derive a Gamma(2, 1) sample from the highest and lowest 23 bits of each value."""
    high = (bits >> 41).astype(np.int32).astype(np.float32) + np.float32(0.5)
    low = (bits.astype(np.int32) & 0x7FFFFF).astype(np.float32) + np.float32(0.5)
    return -np.log(high * low * np.float32(2**-46))
