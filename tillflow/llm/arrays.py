"""NumPy helpers for ragged arrays, stored as one flat array plus group offsets."""

import numpy as np

# Any odd number is invertible modulo 2**64, which allows a span's hash to be computed from prefix sums.
POLYNOMIAL_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each group independently along the first axis. Empty groups sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair. ``left`` must already be hashed."""
    return splitmix64(
        left * np.uint64(POLYNOMIAL_HASH_BASE) + right.astype(np.uint64, copy=False)
    )


class SpanHasher:
    """Computes 64-bit polynomial hashes of arbitrary spans of a hash sequence, in constant time per span."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), POLYNOMIAL_HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes) + 1, pow(POLYNOMIAL_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
