"""Exact, skew-safe window functions over ordered series of any length.

Regular series use plain Spark windows, which share one shuffle and one sort. Oversized
series are range-partitioned into consecutive chunks. A window then runs within each chunk,
and state carried over from other chunks comes from a summary with one row per series and
chunk. That summary is materialized, so Spark knows its size and broadcasts it only if it is small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from linkgauge.functions.counters import narrowed, to_wide_decimal
from linkgauge.functions.expressions import Expr, as_column, derive, alias_columns
from linkgauge.operators.relational import join_null_safe
from linkgauge.operators.skew import Groups
from linkgauge.sources.scratch import materialize

_CHUNK = "_piece"
_TIEBREAKER = "_tie"
_CARRY = "_carry"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that ignores nulls and whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = as_column


def _add_null_safe(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def total(value: Expr) -> MergeableAggregate:
    """Return a sum aggregate for small integers, such as counts, treating nulls as zero."""
    return MergeableAggregate(zeroifnull(as_column(value)), F.sum, _add_null_safe)


def octet_total(octets: Expr) -> MergeableAggregate:
    """Return an overflow-safe ``total``, which is null on rows where the sum exceeds 64 bits."""
    return replace(total(to_wide_decimal(octets)), finish=narrowed)


def greatest(value: Expr) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.max, F.greatest)


def least(value: Expr) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.min, F.least)


@dataclass(frozen=True)
class Series:
    """Rows grouped by key and ordered within each group, ascending with nulls first.

    ``whole`` holds the rows of regular series and ``pieces`` the chunked rows of oversized ones.
    ``places`` maps each oversized series to the chunks it spans.
    """

    whole: DataFrame
    groups: Groups
    order: tuple[str, ...]
    pieces: DataFrame | None = None
    places: DataFrame | None = None
    backwards: bool = False

    @classmethod
    def of(cls, df: DataFrame, groups: Groups, order_by: Sequence[str]) -> Series:
        """Create a series from ``df``. The order of rows that tie on ``order_by`` is unspecified."""
        if groups.oversized is None:
            return cls(df, groups, tuple(order_by))
        # The tiebreaker lets rows with equal sort keys be split across chunks. It and the chunk id
        # are materialized, or derived from materialized files, so they are stable across task retries.
        regular, oversized = groups.split(
            df.withColumn(_TIEBREAKER, monotonically_increasing_id())
        )
        partitioned = oversized.repartitionByRange(
            groups.pieces, *groups.keys, *order_by, _TIEBREAKER
        )
        chunks = materialize(partitioned.withColumn(_CHUNK, spark_partition_id()))
        chunk_index = chunks.select(*groups.keys, _CHUNK).distinct()
        return cls(
            regular.drop(_TIEBREAKER),
            replace(groups, stored=False),
            tuple(order_by),
            chunks,
            chunk_index,
        )

    @property
    def rows(self) -> DataFrame:
        if self.pieces is None:
            return self.whole
        return self.whole.unionByName(self.pieces.drop(_CHUNK, _TIEBREAKER))

    def derive(self, **expressions: Expr) -> Series:
        """Add columns computed row by row."""
        return self._each(lambda df: derive(df, **expressions))

    def where(self, condition: Expr) -> Series:
        return self._each(lambda df: df.where(condition))

    def store(self, *columns: str) -> Series:
        """Materialize the keys, the sort columns and ``columns`` for reuse by multiple consumers."""
        retained_cols = {*self.groups.keys, *self.order, *columns, _CHUNK, _TIEBREAKER}
        return self._each(
            lambda df: materialize(df.drop(*set(df.columns) - retained_cols))
        )

    def reversed(self) -> Series:
        """Return the series with its sort order reversed."""
        return replace(self, backwards=not self.backwards)

    def join(self, other: DataFrame, how: str = "inner") -> Series:
        """Inner or left join on the series keys; null keys never match.

        Rows matching an oversized series are replicated to each of its chunks, so that the
        join does not shuffle the series back into a single partition.
        """
        keys = list(self.groups.keys)
        regular = self.whole.join(other, keys, how)
        if self.pieces is None:
            return replace(self, whole=regular)
        replicated = other.join(materialize(self.places), keys)
        return replace(
            self,
            whole=regular,
            pieces=self.pieces.join(replicated, [*keys, _CHUNK], how),
        )

    def previous(self, **source_cols: str) -> Series:
        """Add the previous row's value (lag) of each source column."""
        window = self._window(self.groups.keys, self.order)
        regular = derive(
            self.whole,
            **{name: lag(col).over(window) for name, col in source_cols.items()},
        )
        if self.pieces is None:
            return replace(self, whole=regular)
        values = struct(*alias_columns(**source_cols))
        last_by = min_by if self.backwards else max_by
        with_carry = self._with_carry(
            summary=last_by(values, struct(*self.order, _TIEBREAKER)),
            carry=lag(_CARRY).over(self._across_pieces()),
        )
        prev_values = coalesce(lag(values).over(self._within_piece()), _CARRY)
        chunks = with_carry.withColumn(_CARRY, prev_values).select(
            *self.pieces.columns, f"{_CARRY}.*"
        )
        return replace(self, whole=regular, pieces=chunks)

    def running(self, **aggs: MergeableAggregate) -> Series:
        """Add running aggregates up to and including the current row."""
        return self._fold(aggs, Window.currentRow)

    def preceding(self, **aggs: MergeableAggregate) -> Series:
        """Add running aggregates that exclude the current row."""
        return self._fold(aggs, -1)

    def overall(self, **aggs: MergeableAggregate) -> Series:
        """Add aggregates over each row's entire series."""
        return self._fold(aggs, Window.unboundedFollowing)

    def _fold(self, aggs: dict[str, MergeableAggregate], frame_end: int) -> Series:
        final_exprs = {name: agg.finish(F.col(name)) for name, agg in aggs.items()}
        return self._accumulate(aggs, frame_end).derive(**final_exprs)

    def _accumulate(
        self, aggs: dict[str, MergeableAggregate], frame_end: int
    ) -> Series:
        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg.aggregate(agg.value).over(frame) for name, agg in aggs.items()
            }

        regular = derive(
            self.whole, **aggregate_over(self._window(self.groups.keys, self.order))
        )
        if self.pieces is None:
            return replace(self, whole=regular)

        covers_series = frame_end == Window.unboundedFollowing
        carry_window = self._across_pieces().rowsBetween(
            Window.unboundedPreceding, frame_end if covers_series else -1
        )
        carry = {name: F.col(_CARRY)[name] for name in aggs}
        partial_aggs = {name: agg.aggregate(agg.value) for name, agg in aggs.items()}
        merged_aggs = {
            name: agg.aggregate(carry[name]).over(carry_window)
            for name, agg in aggs.items()
        }
        with_carry = self._with_carry(
            struct(*alias_columns(**partial_aggs)),
            struct(*alias_columns(**merged_aggs)),
        )
        if covers_series:
            results = carry
        else:
            local_aggs = aggregate_over(self._within_piece())
            results = {
                name: agg.merge(carry[name], local_aggs[name])
                for name, agg in aggs.items()
            }
        return replace(
            self, whole=regular, pieces=derive(with_carry, **results).drop(_CARRY)
        )

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        """Aggregate ``summary`` per chunk, compute ``carry`` from it, and join that back to the rows."""
        chunk_keys = [*self.groups.keys, _CHUNK]
        carry_df = (
            self.pieces.groupBy(*chunk_keys)
            .agg(summary.alias(_CARRY))
            .withColumn(_CARRY, carry)
        )
        return join_null_safe(self.pieces, materialize(carry_df), chunk_keys, "inner")

    def _window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *(map(desc, order_by) if self.backwards else order_by)
        )

    def _within_piece(self) -> WindowSpec:
        return self._window([*self.groups.keys, _CHUNK], [*self.order, _TIEBREAKER])

    def _across_pieces(self) -> WindowSpec:
        return self._window(self.groups.keys, [_CHUNK])

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        chunks = None if self.pieces is None else transform(self.pieces)
        return replace(self, whole=transform(self.whole), pieces=chunks)


def aggregate_as_of(
    points: DataFrame,
    events: DataFrame,
    groups: Groups,
    time_col: str,
    **aggs: MergeableAggregate,
) -> Series:
    """For each point, aggregate the events with the same key at or before its ``time_col``.

    Both tables must have the key columns and ``time_col``; ``groups`` describes ``points``. They
    are unioned into one timeline, so the cost is linear however many events a key has.
    """
    timeline = derive(events, _is_point="false").unionByName(
        derive(points, _is_point="true"), allowMissingColumns=True
    )
    groups = groups.union(Groups.measure(events, groups.keys))
    return (
        Series.of(timeline, groups, [time_col, "_is_point"])
        .running(**aggs)
        .where("_is_point")
    )
