"""NumPy helpers for arrays made up of contiguous segments."""

import numpy as np


def segment_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each segment of consecutive equal keys."""
    is_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def sizes_from_starts(starts: np.ndarray, end: int) -> np.ndarray:
    """Compute segment sizes from their start indices, with the last segment ending at `end`."""
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], end
    return ends - starts


def find_segments(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each segment of consecutive equal keys."""
    starts = segment_starts(keys)
    return starts, sizes_from_starts(starts, len(keys))


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets: each segment's start, followed by the end of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    sizes.cumsum(out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + (starts - bounds[:-1]).repeat(sizes)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any range `[start, end)`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integer keys.

    Where they fit, each key and its index are bit-packed to allow a much faster plain sort.
    """
    index_bits = len(keys).bit_length()
    total_bits = int(keys.max(initial=0)).bit_length() + index_bits
    if total_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int32 if total_bits < 32 else np.int64) << index_bits
    packed |= np.arange(len(keys), dtype=packed.dtype)
    packed.sort()
    return packed & np.int64((1 << index_bits) - 1)
