"""Arithmetic for octet counters that wrap around."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, try_divide, when

from linkgauge.functions.clock import POLL_INTERVAL_S
from linkgauge.functions.expressions import Expr, as_column

COUNTER32_MODULUS = 2**32
CONGESTED_PCT = 80
OCTETS_PER_MEGABIT = 125_000


def unwrap_delta(delta: Expr, modulus: int = COUNTER32_MODULUS) -> Column:
    """Correct a counter delta for wraparound, treating a negative value as a single wrap."""
    delta = as_column(delta)
    return delta + when(delta < 0, modulus).otherwise(0)


def correct_counter_delta(
    delta: Expr, rebooted: Expr, modulus: int = COUNTER32_MODULUS
) -> Column:
    """Return the wrap-corrected octet delta between two readings, or null after a reboot."""
    return when(~as_column(rebooted).eqNullSafe(True), unwrap_delta(delta, modulus))


def counter_reading(total: Expr, modulus: int = COUNTER32_MODULUS) -> Column:
    """Return the value of a wrapping counter after ``total`` octets."""
    return pmod(as_column(total), lit(modulus))


def completed_wraps(total: Expr, modulus: int = COUNTER32_MODULUS) -> Column:
    """Return the number of counter wraps after ``total`` octets."""
    wrapped_octets = as_column(total) - counter_reading(total, modulus)
    return call_function("div", wrapped_octets, lit(modulus))


def to_wide_decimal(octets: Expr) -> Column:
    """Cast octets to ``decimal(38)`` so they can be summed without overflow.

    A corrupt reading produces a huge delta followed by its negation. Depending on row order,
    a 64-bit partial sum could overflow even when the final total is small.
    """
    return as_column(octets).cast("decimal(38)")


def narrowed(octets: Expr) -> Column:
    """Cast a sum of ``to_wide_decimal`` values to ``bigint``, returning null on overflow."""
    return as_column(octets).try_cast("bigint")


def sum_as_decimal(octets: Expr) -> Column:
    """Sum octets exactly, keeping the result as a decimal for further aggregation."""
    return F.sum(to_wide_decimal(octets))


def sum_octets(octets: Expr) -> Column:
    """Return the exact sum as a ``bigint``, or null on empty input or overflow."""
    return narrowed(sum_as_decimal(octets))


def mbps(octets: Expr, seconds: int | Expr = POLL_INTERVAL_S) -> Column:
    """Return the rate in megabits per second, or null if the duration is zero."""
    duration = lit(seconds) if isinstance(seconds, int) else as_column(seconds)
    return try_divide(as_column(octets).cast("double") * 8, duration) / 1e6


def utilisation(rate_mbps: Expr, rated_speed: Expr = "rated_mbps") -> Column:
    """Return the rate as a percentage of the rated speed, or null if that speed is zero."""
    return try_divide(as_column(rate_mbps), as_column(rated_speed)) * 100
