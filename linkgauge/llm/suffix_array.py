"""Suffix array construction for one shard, using the two-stage sort of Itoh and Tanaka (1999).

Suffixes are compared on their first ``depth`` bytes, zero-padded past the end of the text.
This is enough to find repeats of that length, and it bounds the worst-case running time.
"""

from __future__ import annotations

import numpy as np

from linkgauge.llm.arrays import concat_ranges, find_runs


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start offsets of the byte array ``text``, in ascending suffix order."""
    s_type_mask = _is_s_type(text)
    return _induced_sort(
        text,
        s_type_mask,
        _radix_sort_suffixes(text, np.flatnonzero(s_type_mask), depth),
    )


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, up to ``depth`` bytes."""
    prefix_keys = _pack_prefix_keys(text, depth)
    lcp = np.zeros(len(suffixes), np.int32)
    tied = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    for offset in range(0, depth, 8):
        differing_bits = prefix_keys[offset:][left] ^ prefix_keys[offset:][right]
        differs = differing_bits != 0
        trailing_bytes = np.searchsorted(
            byte_thresholds, differing_bits[differs], side="right"
        )
        lcp[tied[differs]] = offset + 8 - trailing_bytes
        tied = tied[~differs]
        left = left[~differs]
        right = right[~differs]
    lcp[tied] = depth
    return np.minimum(lcp, depth)


def _pack_prefix_keys(text: np.ndarray, depth: int) -> np.ndarray:
    """Pack the eight bytes starting at each position into an order-preserving integer key."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(np.uint64)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the suffix starting one position later.

    A suffix is S-type if the first byte that differs from its leading byte is greater.
    """
    run_starts, run_lengths = find_runs(text)
    is_s_type_run = np.zeros(len(run_starts), bool)
    is_s_type_run[:-1] = text[run_starts[:-1]] < text[run_starts[1:]]
    return np.repeat(is_s_type_run, run_lengths)


def _radix_sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Stage one: MSD radix sort a few bytes per round, refining only the suffixes still tied."""
    prefix_keys = _pack_prefix_keys(text, depth)
    step = (63 - len(suffixes).bit_length()) // 8
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    for offset in range(0, depth, step):
        tied_suffixes = suffixes[tied]
        keys = (
            group_ids << 8 * step | prefix_keys[offset:][tied_suffixes] >> 64 - 8 * step
        )
        # After the first round the keys are nearly sorted, which suits a merge-based sort.
        order = np.argsort(keys, stable=offset > 0)
        suffixes[tied] = tied_suffixes[order]
        run_starts, run_lengths = find_runs(keys[order])
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[still_tied]
        group_ids = np.repeat(run_starts.astype(np.uint64), run_lengths)[still_tied]
        if not len(tied):
            break
    return suffixes


def _induced_sort(
    text: np.ndarray, s_type_mask: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan the buckets in ascending order, inserting each suffix's L-type predecessor.

    A bucket holds the suffixes with the same first byte. S-type suffixes fill its tail. L-type
    suffixes fill its head in sorted order, because each is induced from a smaller suffix.
    """
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    next_free = bucket_ends - bucket_sizes
    s_type_counts = np.bincount(text[sorted_s_suffixes], minlength=256)
    suffixes = np.empty(len(text), np.int64)
    suffixes[concat_ranges(bucket_ends - s_type_counts, s_type_counts)] = (
        sorted_s_suffixes
    )

    def induce_predecessors(scanned: np.ndarray) -> None:
        predecessors = scanned[scanned > 0] - 1
        predecessors = predecessors[~s_type_mask[predecessors]]
        buckets = text[predecessors]
        insert_counts = np.bincount(buckets, minlength=256)
        suffixes[concat_ranges(next_free, insert_counts)] = predecessors[
            np.argsort(buckets, stable=True)
        ]
        next_free[:] += insert_counts

    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < bucket_ends[byte]:
            stop = next_free[byte] if cursor < next_free[byte] else bucket_ends[byte]
            induce_predecessors(suffixes[cursor:stop])
            cursor = stop
    return suffixes
