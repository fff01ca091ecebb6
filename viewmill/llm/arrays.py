"""Vectorized NumPy helpers for processing rows within a partition."""

from collections.abc import Iterator, Sequence

import numpy as np

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each row of integers using the SplitMix64 finalizer."""
    state = np.zeros(np.shape(columns[0]), np.uint64)
    for column in columns:
        state += np.asarray(column).astype(np.uint64, copy=False)
        state += _ODD_MULTIPLIER
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return state


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a rolling hash of each sliding window, in time independent of ``window_size``."""
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(hashes), _ODD_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(_ODD_MULTIPLIER, -1, 2**64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return hash_rows(
        (prefix_sums[window_size:] - prefix_sums[:num_windows]) * inverse_powers
    )


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative integer rows and the sorted rows' `run_start_mask`.

    Sorting plain integers is several times faster than ``lexsort``, so this uses a radix sort:
    each pass sorts one digit with the current row position packed into the low bits.
    """
    positions = np.arange(len(columns[0]))
    if not len(positions):
        return positions, np.empty(0, bool)
    position_bits = len(positions).bit_length()
    digits = _pack_columns(columns, 63 - position_bits)
    order = None
    for digit in reversed(digits):
        keys = (digit if order is None else digit[order]) << position_bits
        keys |= positions
        keys.sort()
        permutation = keys & (2**position_bits - 1)
        order = permutation if order is None else order[permutation]
    return order, run_start_mask(
        keys >> position_bits, *(digit[order] for digit in digits[1:])
    )


def group_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct row's first index, ordered by value, and every row's dense rank."""
    order, is_run_start = sort_rows(columns)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the zero-based dense rank of each row of non-negative integers."""
    return group_rows(columns)[1]


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group and return them sorted."""
    if not len(group_ids):
        return group_ids, starts, ends
    offsets = np.unique(group_ids, return_inverse=True)[1] * (int(ends.max()) + 1)
    order = np.argsort(starts + offsets)
    group_ids = group_ids[order]
    starts = starts[order]
    offsets = offsets[order]
    max_ends = np.maximum.accumulate(ends[order] + offsets)
    is_start = np.append(True, (starts + offsets)[1:] > max_ends[:-1])
    return (
        group_ids[is_start],
        starts[is_start],
        (max_ends - offsets)[np.roll(is_start, -1)],
    )


def _pack_columns(columns: Sequence[np.ndarray], max_bits: int) -> list[np.ndarray]:
    """Bit-pack the columns into integers of at most ``max_bits`` bits."""
    digits: list[np.ndarray] = []
    free_bits = -1
    for column in columns:
        column = np.subtract(column, column.min(), dtype=np.int64)
        bit_width = int(column.max()).bit_length()
        if bit_width > max_bits:
            digits += [column >> max_bits, column & (2**max_bits - 1)]
            free_bits = 0
        elif bit_width > free_bits:
            digits.append(column)
            free_bits = max_bits - bit_width
        elif bit_width:
            digits[-1] <<= bit_width
            digits[-1] |= column
            free_bits -= bit_width
    return digits
