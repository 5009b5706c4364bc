"""Small NumPy helpers for work on Arrow batches inside tasks."""

import numpy as np
import pyarrow as pa


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return positions on the unit sphere as three rows: x, y and z."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count up from each start, and lay the ranges end to end."""
    shift = np.repeat(starts + counts - np.cumsum(counts), counts)
    return shift + np.arange(len(shift))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut values that lie end to end into lists of the given lengths."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), values)


def range_maxima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the maximum of each non-empty range, from two overlapping runs of a power of two."""
    maxima, width = values[starts], 1
    while (wide := stops - starts >= width).any():
        maxima[wide] = np.maximum(values[starts[wide]], values[stops[wide] - width])
        values = np.maximum(values[:-width], values[width:])
        width = 2 * width
    return maxima


def decayed_sums(values: np.ndarray, fading: np.ndarray) -> np.ndarray:
    """Solve ``sums[n] = values[n] + fading[n] * sums[n - 1]`` down the rows, by halving."""
    if len(values) < 2:
        return values
    pairs = 2 * (len(values) // 2)
    sums, odd_fading = values.copy(), fading[1::2]
    sums[1::2] = decayed_sums(
        values[1::2] + odd_fading * values[:pairs:2], odd_fading * fading[:pairs:2]
    )
    sums[2::2] += fading[2::2] * sums[1:-1:2]
    return sums
