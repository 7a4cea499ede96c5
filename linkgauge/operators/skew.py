"""Detect skewed groups that are too large for a single task.

Spark pre-aggregates sums and splits skewed joins automatically, but a window partition or an
exact quantile always runs in one task. Such operators take a ``Groups`` and process the
oversized groups separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linkgauge.operators.relational import join_null_safe
from linkgauge.sources.scratch import cached, materialize

# Session config key for the row count above which a group is oversized. It never affects results.
MAX_GROUP_ROWS = "spark.linkgauge.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Keep chunks well under the limit, because several may hash to the same partition.
_CHUNKS_PER_LIMIT = 4

_KEY_BUCKETS = 4096


def _max_group_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def may_be_oversized(df: DataFrame, key: str) -> Column:
    """Return a predicate that matches every oversized group of ``key``, with few false positives.

    Suitable for high-cardinality keys, because rows are counted per hash bucket rather than per key.
    """
    bucket = pmod(xxhash64(key), lit(_KEY_BUCKETS))
    hot_buckets = df.groupBy(bucket).count().where(col("count") > _max_group_rows(df))
    bucket_ids = [bucket_id for bucket_id, _ in hot_buckets.collect()]
    return bucket.isin(bucket_ids) if bucket_ids else lit(False)


@dataclass(frozen=True)
class Groups:
    """Grouping keys, a materialized table of the oversized groups, and the number of chunks they need.

    ``stored`` indicates that the rows to be split are read directly from a materialized table.
    """

    keys: tuple[str, ...]
    oversized: DataFrame | None = None
    pieces: int = 0
    stored: bool = False

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Groups:
        """Count the rows of each group in one pre-aggregated pass over the key columns.

        The counts only affect load balancing, so ``df`` may be any cheap proxy with the same
        keys, such as the raw polls in place of the intervals derived from them.
        """
        return cls.of_counts(df.groupBy(*keys).count(), keys)

    @classmethod
    def of_stored(cls, df: DataFrame, keys: Sequence[str]) -> Groups:
        """Run ``measure`` on a materialized table, which ``split`` can scan twice instead of copying."""
        return replace(cls.measure(df, keys), stored=True)

    @classmethod
    def of_counts(
        cls, counts: DataFrame, keys: Sequence[str], stored: bool = False
    ) -> Groups:
        """Create ``Groups`` from a precomputed ``count`` per group."""
        limit = _max_group_rows(counts)
        with cached(counts.where(col("count") > limit)) as oversized:
            ((oversized_row_count,),) = oversized.agg(F.sum("count")).collect()
            if not oversized_row_count:
                return cls(tuple(keys), stored=stored)
            num_chunks = math.ceil(oversized_row_count / limit * _CHUNKS_PER_LIMIT)
            return cls(
                tuple(keys), materialize(oversized.select(*keys)), num_chunks, stored
            )

    def union(self, other: Groups) -> Groups:
        """Return the groups for the union of two tables with the same keys."""
        if self.oversized is None or other.oversized is None:
            return replace(other if self.oversized is None else self, stored=False)
        oversized = materialize(self.oversized.union(other.oversized).distinct())
        return Groups(self.keys, oversized, self.pieces + other.pieces)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into rows of regular groups and rows of oversized groups (``None`` if there are none)."""
        if self.oversized is None:
            return df, None
        oversized_keys = self.oversized.withColumn("_oversized", lit(True))
        flagged = join_null_safe(df, oversized_keys, self.keys, "left")
        if not self.stored:
            flagged = materialize(flagged)
        return (
            flagged.where("_oversized IS NULL").drop("_oversized"),
            flagged.where("_oversized").drop("_oversized"),
        )
