"""NumPy helpers for variable-length segments stored contiguously in a flat array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Odd 64-bit multipliers with well-distributed bits.
_LEFT_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINAL_MIX = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which every column is constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by a span. Spans may overlap."""
    deltas = np.bincount(starts, minlength=size + 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas, out=deltas)[:size] > 0


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left >> np.uint64(32)
    mixed ^= left
    mixed *= _LEFT_MIX
    mixed += right
    mixed *= _FINAL_MIX
    return mixed


def find_first_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence, using sort-based grouping."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(np.minimum.reduceat(order, starts), lengths)
    return first_indices
