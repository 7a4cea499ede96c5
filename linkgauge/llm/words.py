"""Vectorized word splitting and sliding windows (n-grams) over a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkgauge.llm.arrays import (
    find_first_occurrences,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_reduce,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


class Words:
    """The words of a batch of texts, flattened into one array. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.binary_length(parts.values).to_numpy() > 0
        self.values = parts.values.filter(non_empty)
        self.offsets = lengths_to_offsets(non_empty)[parts.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def word_hashes(self) -> np.ndarray:
        unique_words = self._coded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[self._coded.indices.to_numpy()]

    def hashes(self, width: int) -> np.ndarray:
        """Hash the ``width`` words starting at each index. Hashes are deterministic across tasks."""
        return rolling_reduce(self.word_hashes, width, mix)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each window that fits within one text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), lengths_to_segment_ids(
            window_counts
        )

    def first_equal_window(
        self, starts: np.ndarray, width: int, scopes: np.ndarray | None = None
    ) -> np.ndarray:
        """For each window, return the index of the first window with the same words and scope.

        Windows are sorted by hash and matches are verified word by word. On a hash collision,
        this falls back to sorting by the words themselves, so the result is exact.
        """
        scopes = np.zeros_like(starts) if scopes is None else scopes
        first_indices = find_first_occurrences(
            mix(scopes.astype(np.uint64), self.hashes(width)[starts])
        )
        dup_indices = np.flatnonzero(first_indices != np.arange(len(first_indices)))
        word_ids = self._coded.indices.to_numpy()
        dup_starts = starts[dup_indices]
        first_starts = starts[first_indices[dup_indices]]
        if np.array_equal(
            scopes[dup_indices], scopes[first_indices[dup_indices]]
        ) and all(
            np.array_equal(word_ids[dup_starts + i], word_ids[first_starts + i])
            for i in range(width)
        ):
            return first_indices
        window_keys = np.column_stack(
            [scopes, *(word_ids[starts + i] for i in range(width))]
        )
        return find_first_occurrences(
            np.unique(window_keys, axis=0, return_inverse=True)[1]
        )

    def join(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated strings of ``counts`` words each."""
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), self.values.take(indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))
