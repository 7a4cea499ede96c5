"""Exact quantiles per group.

Spark's exact percentile buffers a group's values in memory, so it is only used for groups
within the size limit. Oversized groups are ranked in chunks instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr

from linkgauge.functions.expressions import alias_columns
from linkgauge.operators.relational import join_null_safe
from linkgauge.operators.series import Series, total
from linkgauge.operators.skew import Groups
from linkgauge.sources.scratch import materialize


@dataclass(frozen=True)
class Quantile:
    """A quantile defined as the mean of the values at two 1-based ranks among a group's ``n`` non-null values."""

    value: str
    lower_rank: str
    upper_rank: str
    in_memory: str


def median(value: str) -> Quantile:
    return Quantile(value, "(n + 1) div 2", "n div 2 + 1", f"percentile({value}, 0.5)")


def nearest_rank(value: str, percent: int) -> Quantile:
    """Define a nearest-rank percentile: the smallest value with ``percent`` percent of values at or below it."""
    rank = f"({percent} * n + 99) div 100"
    in_memory_expr = f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY {value})"
    return Quantile(value, rank, rank, in_memory_expr)


def _quantile_by_rank(
    df: DataFrame, keys: Sequence[str], name: str, quantile: Quantile
) -> DataFrame:
    values = df.select(*keys, *alias_columns(value=quantile.value)).where(
        "value IS NOT NULL"
    )
    histogram = materialize(
        values.groupBy(*keys, "value").agg(*alias_columns(copies="count(*)"))
    )
    ranked = (
        Series.of(histogram, Groups.of_stored(histogram, keys), ["value"])
        .overall(n=total("copies"))
        .running(last_rank=total("copies"))
    )
    lower, upper = (
        expr(f"double(min(value) FILTER (WHERE last_rank >= {rank}))")
        for rank in (quantile.lower_rank, quantile.upper_rank)
    )
    return ranked.rows.groupBy(*keys).agg(((lower + upper) / 2).alias(name))


def aggregate_quantiles(
    df: DataFrame,
    groups: Groups,
    keys: Sequence[str],
    other_aggs: Sequence[Column],
    **quantiles: Quantile,
) -> DataFrame:
    """Compute ``other_aggs``, then quantiles, grouped by ``keys``, which must include ``groups.keys``."""
    regular, oversized = groups.split(df)
    in_memory_aggs = alias_columns(
        **{name: quantile.in_memory for name, quantile in quantiles.items()}
    )
    regular_result = regular.groupBy(*keys).agg(*other_aggs, *in_memory_aggs)
    if oversized is None:
        return regular_result
    oversized_result = oversized.groupBy(*keys).agg(*other_aggs)
    for name, quantile in quantiles.items():
        oversized_result = join_null_safe(
            oversized_result,
            _quantile_by_rank(oversized, keys, name, quantile),
            keys,
            "left",
        )
    return regular_result.unionByName(oversized_result)


def with_quantiles(
    df: DataFrame, groups: Groups, keys: Sequence[str], **quantiles: Quantile
) -> DataFrame:
    """Add quantile columns computed over each row's ``keys`` group; each may reference earlier ones."""
    regular, oversized = groups.split(df)
    window = Window.partitionBy(*keys)
    for name, quantile in quantiles.items():
        regular = regular.withColumn(name, expr(quantile.in_memory).over(window))
        if oversized is not None:
            quantile_df = _quantile_by_rank(oversized, keys, name, quantile)
            oversized = materialize(
                join_null_safe(oversized, materialize(quantile_df), keys, "left")
            )
    return regular if oversized is None else regular.unionByName(oversized)
