"""NumPy helpers for ragged arrays: many short runs stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers with good bit dispersion: the golden ratio constant and the two SplitMix64 finalizer constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to uint64 hashes, so each output bit depends on every input bit."""
    for multiplier in _MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 31)) * multiplier
    return hashes ^ (hashes >> 31)


def sliding_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values. Results are indexed by window start."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + num_windows]
    return mix_hashes(window_hashes)
