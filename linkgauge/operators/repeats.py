"""Separate rows with unique keys from possible duplicates, shuffling only the keys.

Duplicate keys are recorded in a Bloom filter: a table of 64-bit words, where each key sets a few
bits in a single word. The filter has no false negatives. Saturation only increases false
positives, in which a unique key is treated as a possible duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, when, zeroifnull

from linkgauge.functions.expressions import alias_columns, quoted
from linkgauge.sources.scratch import materialize

# The filter is sized at one bit per row, capped at 16 MB because it is broadcast.
MAX_FILTER_WORDS = 2**21


def _word_index_and_mask(key: str, num_words: int) -> tuple[Column, Column]:
    """Return the word index and bitmask for ``key`` in a filter of ``num_words`` words."""
    digest = f"xxhash64({quoted(key)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return expr(f"pmod({digest}, {num_words})"), expr(mask)


@dataclass(frozen=True)
class DuplicateKeyFilter:
    """A Bloom filter of a table's duplicate keys, with exact row and distinct key counts."""

    key: str
    row_count: int
    distinct_keys: int
    words: DataFrame
    size: int

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> DuplicateKeyFilter:
        """Build the filter from per-key row counts, treating null as a key value."""
        num_words = min(df.count() // 64 + 1, MAX_FILTER_WORDS)
        word_index, mask = _word_index_and_mask(key, num_words)
        # Unique keys get a null word index, so that each task pre-aggregates them into one row.
        key_counts = df.groupBy(key).agg(*alias_columns(_copies="count(*)"))
        by_word = key_counts.groupBy(
            *alias_columns(_word=when(col("_copies") > 1, word_index))
        )
        summary = materialize(
            by_word.agg(
                *alias_columns(
                    _bits=bit_or(mask), copies="sum(_copies)", keys="count(*)"
                )
            )
        )
        (totals,) = summary.selectExpr(
            "zeroifnull(sum(copies))", "zeroifnull(sum(keys))"
        ).collect()
        return cls(
            key,
            *totals,
            summary.where("_word IS NOT NULL").select("_word", "_bits"),
            num_words,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame the filter was built from into definitely unique rows and possible duplicates."""
        word_index, mask = _word_index_and_mask(self.key, self.size)
        joined = df.join(broadcast(self.words), word_index == col("_word"), "left")
        maybe_duplicate = zeroifnull("_bits").bitwiseAND(mask) == mask
        return (
            joined.where(~maybe_duplicate).drop("_word", "_bits"),
            joined.where(maybe_duplicate).drop("_word", "_bits"),
        )
