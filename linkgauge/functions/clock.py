"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_timestamp`` depend on the session time zone and give wrong results
around daylight saving transitions. This module uses interval arithmetic, which is unaffected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

from linkgauge.functions.expressions import Expr, as_column

POLL_INTERVAL_S = 300
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_SECOND = 1_000_000

# A midnight before any real timestamp, so offsets are positive and truncation rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MAX_TIMESTAMP = "TIMESTAMP_NTZ '99999-01-01 00:00:00'"

# Earlier timestamps come from devices whose clocks had not been set.
MIN_VALID_TIMESTAMP = datetime(2000, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. Plain ``lit`` would use the Python process's time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_valid_timestamp(
    timestamp: Expr, min_timestamp: datetime = MIN_VALID_TIMESTAMP
) -> Column:
    """Check that a timestamp is non-null and at least ``min_timestamp``, to catch unset clocks."""
    return (as_column(timestamp) >= time_literal(min_timestamp)).eqNullSafe(True)


def _exact_seconds(start: Expr, end: Expr) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def seconds_between(start: Expr, end: Expr) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return _exact_seconds(start, end).cast("double")


def epoch_micros(timestamp: Expr) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (_exact_seconds(_EPOCH, timestamp) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Expr) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * as_column(micros)


def slot_number(timestamp: Expr, slot_s: int = POLL_INTERVAL_S) -> Column:
    """Return the index of the midnight-aligned slot for ``timestamp``; it does not reset daily."""
    seconds = (as_column(timestamp) - expr(_ORIGIN)).cast("bigint")
    return call_function("div", seconds, lit(slot_s))


def from_slot_number(
    number: Expr, slot_s: int = POLL_INTERVAL_S, origin: Expr = _ORIGIN
) -> Column:
    """Return the start of slot ``number``, counted from ``origin``. Inverse of ``slot_number``."""
    return as_column(origin) + expr(f"INTERVAL {slot_s} SECONDS") * as_column(number)


def slot_start(timestamp: Expr, slot_s: int = POLL_INTERVAL_S) -> Column:
    """Truncate ``timestamp`` to the start of its slot."""
    return from_slot_number(slot_number(timestamp, slot_s), slot_s)


def slot_of_day(timestamp: Expr, slot_s: int = POLL_INTERVAL_S) -> Column:
    """Return the zero-based slot index of ``timestamp`` within its day."""
    return (slot_number(timestamp, slot_s) % (DAY_S // slot_s)).cast("int")


def intervals_to_minutes(
    interval_count: Expr, interval_s: int = POLL_INTERVAL_S
) -> Column:
    """Convert a count of polling intervals to whole minutes."""
    return call_function("div", as_column(interval_count) * interval_s, lit(60))
