"""Vectorised tokenisation and hashing of text with NumPy. These helpers run on executors."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 32
    for byte in range(256)
).lower()


def split_batches[Rows: (pa.RecordBatch, pa.Table)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    """Split batches on row boundaries into chunks with about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def join_lines(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Join texts with newlines, including one at each end, and return the buffer and offsets.

    Text ``i`` is ``joined[offsets[i] : offsets[i + 1] - 1]``.
    """
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return b"\n".join([b"", *texts, b""]), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each consecutive run. Runs must be non-empty."""
    element_hashes = mix64(
        mix64(values) + (positions_within_runs(lengths) + 1).view(np.uint64)
    )
    return np.add.reduceat(element_hashes, np.cumsum(lengths) - lengths)


@dataclass(frozen=True)
class Words:
    """Tokenised texts. A word is a run of ASCII letters, digits and non-ASCII characters."""

    folded: bytes
    """The joined texts, with A-Z lower-cased and all separators replaced by spaces."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    """Word offsets: text ``i`` has the words in ``bounds[i] : bounds[i + 1]``."""
    rows: np.ndarray
    """The index of the text that each word belongs to."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.of_joined(*join_lines(encode_utf8(texts)))

    @classmethod
    def of_joined(cls, joined: bytes, offsets: np.ndarray) -> "Words":
        folded = joined.translate(_NORMALIZATION_TABLE)
        edges = run_starts(np.frombuffer(folded, np.uint8) != 32)[1:]
        starts, ends = edges[0::2], edges[1::2]
        bounds = np.searchsorted(starts, offsets)
        rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        return cls(
            folded, starts, ends, _hash_bytes(folded, starts, ends), bounds, rows
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def grams(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        count = max(len(self.hashes) - length + 1, 0)
        ngram_hashes = np.zeros(count, np.uint64)
        for shift in range(length):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes += self.hashes[shift : shift + count]
        return mix64(ngram_hashes)

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of ``length`` words that lie within one text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)


def _hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks."""
    block_counts = (ends - starts + 7) >> 3
    positions = np.repeat(starts, block_counts) + 8 * positions_within_runs(
        block_counts
    )
    surplus_bits = 8 * np.maximum(positions + 8 - np.repeat(ends, block_counts), 0)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    return hash_runs(
        uint64_view[positions] << surplus_bits.view(np.uint64), block_counts
    )
