"""Estimate undetected counter wraps between consecutive polls.

A delta is only known modulo the counter's range. The estimated wrap count is the one that brings
it closest to the expected traffic, so most of the work is in estimating that expected rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, rint, zeroifnull

from linkgauge.functions.clock import DAY_S, POLL_INTERVAL_S, slot_of_day
from linkgauge.functions.counters import COUNTER32_MODULUS, OCTETS_PER_MEGABIT, mbps
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.operators.series import Series, greatest
from linkgauge.operators.totals import with_non_null_neighbours
from linkgauge.schemas import INTERFACE_KEYS
from linkgauge.sources.scratch import materialize

# Time-of-day bucket width for seasonality, short enough that traffic changes little per bucket.
_STEP_S = 900

# An interval is regular if its duration is within this relative tolerance of the polling interval.
_JITTER = 0.05

_INTERVAL_COLUMNS = ("poll_id", *INTERFACE_KEYS, "bucket_start", "elapsed_s")
_DELTA_COLUMNS = ("in_octets_delta", "out_octets_delta")


def _estimate_daily_seasonality(
    intervals: DataFrame, modulus: int, interval_s: int
) -> DataFrame:
    """Estimate baseline octets per second by interface and time-of-day ``step`` from wrapped deltas.

    Each delta is treated as a phase angle, with one cycle per wrap. Unwrapping the circular mean
    across the day gives the seasonality up to an integer number of wraps. That offset comes from
    intervals too short to hide a wrap, or else is the smallest that keeps traffic non-negative.
    """
    deltas_by_direction = intervals.unpivot(
        [*INTERFACE_KEYS, "step", "line_rate", "elapsed_s", "is_certain"],
        _DELTA_COLUMNS,
        "side",
        "octets",
    )
    is_regular = f"abs(elapsed_s / {interval_s} - 1) <= {_JITTER}"
    angle = f"if({is_regular}, 2 * pi() * octets / {modulus}, NULL)"
    step_stats = (
        deltas_by_direction.where("octets > 0")
        .groupBy(*INTERFACE_KEYS, "side", "step")
        .agg(
            *alias_columns(
                phase=f"atan2(avg(sin({angle})), avg(cos({angle}))) / 2 / pi()",
                seen=f"avg(if(is_certain, octets / elapsed_s, NULL)) * {interval_s} / {modulus}",
                capacity=f"max(line_rate) * {interval_s} / {modulus}",
            )
        )
        .where("phase IS NOT NULL")
    )
    direction_window = Window.partitionBy(*INTERFACE_KEYS, "side")
    step_window = direction_window.orderBy("step")
    with_phase_jumps = derive(
        step_stats, passes=rint(lag("phase").over(step_window) - col("phase"))
    )
    cumulative_wraps = F.sum(zeroifnull("passes")).over(step_window)
    unwrapped = derive(with_phase_jumps, turns=col("phase") + cumulative_wraps)
    offset_exprs = {
        "by_short_intervals": "median(seen - turns)",
        "fewest": "max(ceil(-turns))",
        "most": "min(rint(capacity - turns))",
    }
    with_offsets = derive(
        unwrapped,
        **{
            name: F.expr(expr).over(direction_window)
            for name, expr in offset_exprs.items()
        },
    )
    wrap_offset = (
        "greatest(fewest, least(coalesce(rint(by_short_intervals), fewest), most))"
    )
    baseline_rate = f"(turns + {wrap_offset}) * {modulus} / {interval_s}"
    return with_offsets.groupBy(*INTERFACE_KEYS, "step").agg(
        *alias_columns(
            in_usual=f"max({baseline_rate}) FILTER (WHERE side = 'in_octets_delta')",
            out_usual=f"max({baseline_rate}) FILTER (WHERE side = 'out_octets_delta')",
        )
    )


def _estimate_extra_wraps(direction: str, modulus: int) -> Column:
    """Estimate the wrap count that brings a delta closest to expected traffic, capped by link capacity."""
    prev_rate = f"before.value.{direction}"
    next_rate = f"after.value.{direction}"
    delta = f"{direction}_octets_delta"
    expected_rate = f"coalesce({direction}_usual, ({prev_rate} + {next_rate}) / 2, {prev_rate}, {next_rate}, 0)"
    best_fit_wraps = f"rint(({expected_rate} * elapsed_s - {delta}) / {modulus})"
    max_wraps = f"floor((line_rate * elapsed_s - {delta}) / {modulus})"
    return F.expr(f"""CASE
            WHEN {delta} IS NULL THEN NULL
            WHEN {delta} = 0 OR basis = 'none' THEN 0
            ELSE bigint(greatest(least({best_fit_wraps}, {max_wraps}), 0))
        END""")


def recover_wraps(
    intervals: Series,
    dimension: DataFrame,
    modulus: int = COUNTER32_MODULUS,
    interval_s: int = POLL_INTERVAL_S,
    max_elapsed_s: int = DAY_S,
) -> DataFrame:
    """Estimate the actual octets for intervals long enough to hide a counter wrap at line rate.

    ``basis`` records the source of the expected rate:

    * ``rhythm``: the link's daily seasonality, used when even a regular interval can hide a wrap;
    * ``neighbours``: the nearest preceding and following intervals too short to hide one;
    * ``none``: no rate is available, or the interval exceeds ``max_elapsed_s`` and is likely a
      clock jump. The delta is left unchanged.

    Estimates are biased low once traffic deviates from the baseline by half a wrap, which happens
    at about three wraps per interval. Reboots, interfaces with no rated speed and those with wider
    counters are excluded.
    """
    line_rates = (
        dimension.where("rated_mbps > 0")
        .groupBy(*INTERFACE_KEYS)
        .agg(
            *alias_columns(line_rate=f"double(max(rated_mbps)) * {OCTETS_PER_MEGABIT}")
        )
    )
    # Require two consecutive large readings to detect a wider counter; a single one may be corrupt.
    confirmed_reading = "if(prev_in < in_octets, prev_in, NULL)"
    eligible = (
        intervals.overall(highest=greatest(confirmed_reading))
        .where(
            f"(highest >= {modulus}) IS NOT TRUE AND in_octets_delta BETWEEN 0 AND {modulus - 1}"
            " AND elapsed_s > 0 AND (sys_uptime_s < elapsed_s) IS NOT TRUE"
        )
        .join(line_rates)
        .derive(
            is_certain=f"line_rate * elapsed_s < {modulus}",
            is_fast=f"line_rate * {interval_s} >= {modulus}",
            step=slot_of_day("bucket_start + (poll_ts - bucket_start) / 2", _STEP_S),
        )
    )
    rates = "named_struct('in', in_octets_delta / elapsed_s, 'out', out_octets_delta / elapsed_s)"
    with_neighbours = with_non_null_neighbours(
        eligible, f"if(is_certain, {rates}, NULL)"
    ).rows
    feature_cols = ("step", "line_rate", "is_certain", "is_fast", "before", "after")
    candidates = materialize(
        with_neighbours.where("is_fast OR NOT is_certain")[
            [*_INTERVAL_COLUMNS, *_DELTA_COLUMNS, *feature_cols]
        ]
    )

    seasonality = _estimate_daily_seasonality(
        candidates.where("is_fast"), modulus, interval_s
    )
    ambiguous = derive(
        candidates.where("NOT is_certain").join(
            seasonality, [*INTERFACE_KEYS, "step"], "left"
        ),
        basis=f"""CASE
            WHEN elapsed_s > {max_elapsed_s} THEN 'none'
            WHEN coalesce(in_usual, out_usual) IS NOT NULL THEN 'rhythm'
            WHEN coalesce(before, after) IS NOT NULL THEN 'neighbours'
            ELSE 'none'
        END""",
    )
    extra_wraps = {
        f"{direction}_extra_wraps": _estimate_extra_wraps(direction, modulus)
        for direction in ("in", "out")
    }
    in_octets = f"try_add(in_octets_delta, try_multiply(in_extra_wraps, {modulus}))"
    out_octets = f"try_add(out_octets_delta, try_multiply(out_extra_wraps, {modulus}))"
    return derive(ambiguous, **extra_wraps).select(
        *_INTERVAL_COLUMNS,
        *_DELTA_COLUMNS,
        *extra_wraps,
        *alias_columns(
            in_octets_estimate=in_octets,
            out_octets_estimate=out_octets,
            in_mbps_estimate=mbps(in_octets, "elapsed_s"),
            out_mbps_estimate=mbps(out_octets, "elapsed_s"),
        ),
        "basis",
    )
