"""Task-local shingle set operations: hashing, blocking, bitmap filtering and Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkgauge.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    rolling_reduce,
)
from linkgauge.llm.words import Words

# Number of hashed shingle frequency counters. Bounds the size of the collect and broadcast.
NUM_COUNTERS = 2**18

# The low bits of a blocking key store its size band.
BAND_MASK = 63

# Extra set partitions make it rare for a small set to emit the key of an empty partition, which
# many other sets would share.
_EXTRA_PARTS = 16


def build_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes(width)
    for start, count in zip(
        words.offsets[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if count >= width:
            sorted_hashes = np.sort(hashes[start : start + count - width + 1])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        else:
            text_hash = rolling_reduce(
                words.word_hashes[start : start + count], count, mix
            )
            yield mix(text_hash, np.uint64(count))


def compute_blocking_keys(
    shingles: np.ndarray, common: np.ndarray, percent: int
) -> np.ndarray:
    """Hash enough partitions of a shingle set that every similar set shares at least one key.

    Size band b starts at 2^b. A set also emits keys for the higher bands that could contain a
    match, so a pair shares a key in the band of its larger set. Partitions are ranked by content
    alone, those with the most rare shingles first. This allows prefix filtering: if at most d
    partitions differ, the first matching one is among the first d + 1 on both sides.
    """

    def max_symmetric_difference(left_size: int, right_size: int) -> int:
        return (left_size + right_size) * (100 - percent) // (100 + percent)

    size = len(shingles)
    max_match_size = len(shingles) * 100 // percent
    hash_cumsum = lengths_to_offsets(shingles.view(np.int64))
    rare_cumsum = lengths_to_offsets(~common[shingles % NUM_COUNTERS])
    keys = [np.zeros(0, np.int64)]
    for band in range(max(size.bit_length() - 1, 0), max_match_size.bit_length()):
        band_max = 2 ** (band + 1) - 1
        n_parts = 3 * max_symmetric_difference(band_max, band_max) // 2 + _EXTRA_PARTS
        part_sizes = np.bincount(
            ((shingles >> 32) * n_parts >> 32).view(np.int64), minlength=n_parts
        )
        part_offsets = lengths_to_offsets(part_sizes)
        ranked_parts = np.lexsort((part_sizes, np.diff(rare_cumsum[part_offsets])))
        prefix_parts = ranked_parts[
            -1 - max_symmetric_difference(size, min(max_match_size, band_max)) :
        ]
        part_hashes = mix(
            np.diff(hash_cumsum[part_offsets])[prefix_parts].view(np.uint64),
            prefix_parts.view(np.uint64),
        )
        keys.append(part_hashes.view(np.int64) & ~BAND_MASK | band)
    return np.concatenate(keys)


def build_bitmap_signatures(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build one row of 64-bit words per set, sized at two bits per shingle of the largest set."""
    words_per_bitmap = int(sizes.max()) // 32 + 1
    bits = np.concatenate(shingle_sets) >> np.uint64(20)
    bitmaps = np.zeros(len(shingle_sets) * words_per_bitmap, np.uint64)
    word_indices = lengths_to_segment_ids(sizes) * words_per_bitmap + (
        bits // 64 % words_per_bitmap
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << bits % 64)
    return bitmaps.reshape(len(shingle_sets), words_per_bitmap)


class Tile:
    """Shingle sets for texts in one size band, with a similarity threshold of ``percent``."""

    def __init__(self, batches: Iterable[pa.Array], width: int, percent: int):
        self.sets = [
            shingles
            for texts in batches
            for shingles in build_shingle_sets(texts, width)
        ]
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.bitmaps = build_bitmap_signatures(self.sets, self.sizes)
        self.percent = percent

    def candidates(self, probe: int, indices: np.ndarray) -> np.ndarray:
        """Return the ``indices`` that pass the size and bitmap filters against ``probe``."""
        differing_bits = self.bitmaps[indices] ^ self.bitmaps[probe]
        min_difference = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)
        min_difference = np.maximum(
            min_difference, np.abs(self.sizes[indices] - self.sizes[probe])
        )
        total_sizes = self.sizes[indices] + self.sizes[probe]
        max_overlap = (total_sizes - min_difference) // 2
        return indices[100 * max_overlap >= self.percent * (total_sizes - max_overlap)]

    def link(self, left: int, right: int) -> float:
        """Return the exact Jaccard similarity of two sets, or 0 if it is below the threshold."""
        overlap = len(
            np.intersect1d(self.sets[left], self.sets[right], assume_unique=True)
        )
        union = self.sizes[left] + self.sizes[right] - overlap
        return (
            overlap / union
            if overlap and 100 * overlap >= self.percent * union
            else 0.0
        )
