"""Compute each interface's baseline inbound rate by iterative sigma clipping.

Outlier bounds use exact integer arithmetic, so rounding cannot change which values are clipped.
Normal-sized series are batched and run all their iterations within a task. Oversized series
take one distributed pass per iteration.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkgauge.functions.clock import POLL_INTERVAL_S
from linkgauge.functions.counters import mbps
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.operators.relational import join_null_safe, union_all
from linkgauge.operators.series import Series
from linkgauge.schemas import DOUBLE, INTERFACE_KEYS, LONG, STRING, build_schema
from linkgauge.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEY_SCHEMA = build_schema(**dict.fromkeys(INTERFACE_KEYS, STRING))
_RESULT_SCHEMA = build_schema(
    _KEY_SCHEMA, samples=LONG, kept=LONG, rounds=LONG, mean=DOUBLE, deviation=DOUBLE
)
_ROUND_SCHEMA = build_schema(
    _RESULT_SCHEMA, least=LONG, greatest=LONG, low=LONG, high=LONG
)

_LIMB_BITS = 16


class Moments(NamedTuple):
    """Per-series count, sum and sum of squares, as arbitrary-precision integers."""

    size: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    def within(
        self, deviations: int, min_values: np.ndarray, max_values: np.ndarray
    ) -> list[np.ndarray]:
        """Narrow each integer range to within ``deviations`` standard deviations of the mean."""
        scaled_margin = np.frompyfunc(math.isqrt, 1, 1)(deviations**2 * self._scatter())
        low = np.maximum(-((scaled_margin - self.total) // self.size), min_values)
        high = np.minimum((self.total + scaled_margin) // self.size, max_values)
        return [low.astype(np.int64), high.astype(np.int64)]

    def mean_and_deviation(self) -> list[np.ndarray]:
        stddev = np.sqrt(self._scatter().astype(float)) / self.size.astype(float)
        return [(self.total / self.size).astype(float), stddev]

    def _scatter(self) -> np.ndarray:
        return self.size * self.squares - self.total**2


class _PrefixSums:
    """Prefix sums over 16-bit limbs, used to compute exact moments for any slice of an array."""

    def __init__(self, values: np.ndarray):
        limbs = {
            shift: values >> shift & 2**_LIMB_BITS - 1
            for shift in range(0, 48, _LIMB_BITS)
        }
        limbs[48] = values >> 48
        used_limbs = [
            (shift, limb) for shift, limb in limbs.items() if not shift or limb.any()
        ]
        self.totals = [(2**shift, self._running(limb)) for shift, limb in used_limbs]
        self.squares = [
            (
                2 ** (left_shift + right_shift + (left_shift != right_shift)),
                self._running(left * right),
            )
            for (left_shift, left), (
                right_shift,
                right,
            ) in combinations_with_replacement(used_limbs, 2)
        ]

    @staticmethod
    def _running(values: np.ndarray) -> np.ndarray:
        return np.cumulative_sum(values, include_initial=True)

    def moments(self, starts: np.ndarray, stops: np.ndarray) -> Moments:
        total, sum_squares = (
            sum(
                weight * (sums[stops] - sums[starts]).astype(object)
                for weight, sums in parts
            )
            for parts in (self.totals, self.squares)
        )
        return Moments((stops - starts).astype(object), total, sum_squares)


def _clip_series(
    batches: Iterable[pa.RecordBatch], deviations: int
) -> Iterator[pa.RecordBatch]:
    """Sigma-clip series in batches. Each series is sorted, so its inliers form a contiguous slice."""
    for batch in batches:
        values = batch["deltas"].flatten().to_numpy()
        lengths = batch["deltas"].value_lengths().to_numpy().astype(np.int64)
        prefix_sums = _PrefixSums(values)
        stops = np.cumsum(lengths)
        starts = stops - lengths
        rounds = np.zeros_like(lengths)
        active = np.arange(len(lengths))
        while len(active):
            active_starts = starts[active]
            active_stops = stops[active]
            moments = prefix_sums.moments(active_starts, active_stops)
            low, high = moments.within(
                deviations, values[active_starts], values[active_stops - 1]
            )
            starts[active] = _bisect_segments(
                np.less, values, low, active_starts, active_stops
            )
            stops[active] = _bisect_segments(
                np.less_equal, values, high, active_starts, active_stops
            )
            active = active[
                stops[active] - starts[active] < active_stops - active_starts
            ]
            rounds[active] += 1
        inlier_moments = prefix_sums.moments(starts, stops)
        stats = [lengths, stops - starts, rounds, *inlier_moments.mean_and_deviation()]
        yield pa.record_batch(
            [*batch.select(INTERFACE_KEYS).columns, *stats], names=_RESULT_SCHEMA.names
        )


def _bisect_segments(
    compare: np.ufunc,
    values: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Binary-search all sorted segments at once for the first index where ``compare`` is false."""
    while (active := starts < stops).any():
        midpoints = (starts + stops) // 2
        search_right = active & compare(values.take(midpoints, mode="clip"), bounds)
        starts = np.where(search_right, midpoints + 1, starts)
        stops = np.where(search_right, stops, midpoints)
    return starts


def _aggregate_moments(deltas: DataFrame, rounds: int) -> DataFrame:
    """Aggregate moments per series. Squares are summed from 32-bit halves to avoid decimal overflow."""
    halves = derive(
        deltas,
        upper="cast(shiftright(delta, 32) AS decimal(18))",
        lower="cast(delta & 4294967295 AS decimal(18))",
    )
    return halves.groupBy(*INTERFACE_KEYS).agg(
        *alias_columns(
            samples="ifnull(max(samples), count(*))",
            kept="count(*)",
            rounds=f"{rounds}L",
            total="sum(cast(delta AS decimal(28)))",
            upper_squares="sum(upper * upper)",
            products="sum(upper * lower)",
            lower_squares="sum(lower * lower)",
            least="min(delta)",
            greatest="max(delta)",
        )
    )


def _compute_next_bounds(
    batches: Iterable[pa.RecordBatch], deviations: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, total, upper_squares, products, lower_squares, min_values, max_values = (
            np.array([*map(int, column.to_pylist())], object)
            for column in batch.drop_columns(
                [*INTERFACE_KEYS, "samples", "rounds"]
            ).columns
        )
        moments = Moments(
            size, total, (upper_squares << 64) + (products << 33) + lower_squares
        )
        columns = [
            *batch.select([*INTERFACE_KEYS, "samples", "kept", "rounds"]).columns,
            *moments.mean_and_deviation(),
            *batch.select(["least", "greatest"]).columns,
            *moments.within(deviations, min_values, max_values),
        ]
        yield pa.record_batch(columns, names=_ROUND_SCHEMA.names)


def _clip_iteratively(deltas: DataFrame, deviations: int) -> DataFrame:
    """Sigma-clip until convergence. Each pass materializes per-series bounds for the next to join."""
    converged = []
    remaining = derive(deltas, samples="bigint(NULL)")
    compute_bounds = partial(_compute_next_bounds, deviations=deviations)
    for rounds in count():
        bounds = materialize(
            _aggregate_moments(remaining, rounds).mapInArrow(
                compute_bounds, _ROUND_SCHEMA
            )
        )
        converged.append(
            bounds.where("low = least AND high = greatest").select(
                *_RESULT_SCHEMA.names
            )
        )
        unconverged = bounds.where("low > least OR high < greatest")
        if unconverged.isEmpty():
            return union_all(converged)
        with_bounds = join_null_safe(deltas, unconverged, INTERFACE_KEYS, "inner")
        remaining = with_bounds.where("delta BETWEEN low AND high")


def compute_clipped_baseline(
    intervals: Series, deviations: int = 3, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Return the mean and standard deviation of inbound rates after sigma clipping at ``deviations``."""
    valid_intervals = intervals.rows.where("in_octets_delta IS NOT NULL")
    normal_sized, oversized = intervals.groups.split(
        valid_intervals.selectExpr(*INTERFACE_KEYS, "in_octets_delta AS delta")
    )
    series = normal_sized.groupBy(*INTERFACE_KEYS).agg(
        *alias_columns(deltas="sort_array(collect_list(delta))")
    )
    result = series.mapInArrow(
        partial(_clip_series, deviations=deviations), _RESULT_SCHEMA
    )
    if oversized is not None:
        result = result.unionByName(_clip_iteratively(oversized, deviations))
    return result.select(
        *INTERFACE_KEYS,
        "samples",
        "kept",
        *alias_columns(
            rounds="int(rounds)",
            mean_mbps=mbps("mean", interval_s),
            stddev_mbps=mbps("deviation", interval_s),
        ),
    )
