"""Running totals over corrected intervals, and counters reconstructed from those totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkgauge.functions.counters import (
    COUNTER32_MODULUS,
    completed_wraps,
    counter_reading,
)
from linkgauge.functions.expressions import Expr, as_column, alias_columns
from linkgauge.operators.series import Series, greatest, least, octet_total, total
from linkgauge.schemas import INTERFACE_KEYS


def _accumulate(intervals: Series, condition: Expr = "false") -> Series:
    """Add running octet totals and a running count of the rows that match ``condition``."""
    return intervals.derive(is_mark=as_column(condition).eqNullSafe(True)).running(
        in_total=octet_total("in_octets_delta"),
        out_total=octet_total("out_octets_delta"),
        marks=total("int(is_mark)"),
    )


def running_totals(intervals: Series) -> DataFrame:
    """Return cumulative octet totals that never wrap or reset. Null deltas count as zero."""
    totals = _accumulate(intervals)
    return totals.rows.select(
        "poll_id", *INTERFACE_KEYS, "poll_ts", "in_total", "out_total"
    )


def totals_at_anchor(intervals: Series, anchor: Expr = "reboot_flag") -> DataFrame:
    """Annotate each interval with the totals at the first row in its series matching ``anchor``."""
    totals = _accumulate(intervals, anchor).overall(
        anchor=least("if(is_mark, struct(marks, poll_ts, in_total, out_total), NULL)")
    )
    return totals.rows.select(
        "poll_id",
        *INTERFACE_KEYS,
        "in_total",
        *alias_columns(
            anchor_ts="anchor.poll_ts",
            anchor_in_total="anchor.in_total",
            anchor_out_total="anchor.out_total",
            from_anchor="marks > 0",
        ),
    )


def totals_since_reboot(intervals: Series) -> DataFrame:
    """Return running totals that reset to 0 at every reboot."""
    totals = _accumulate(intervals, "reboot_flag").running(
        base=greatest("if(is_mark, struct(marks, in_total, out_total), NULL)")
    )
    return totals.rows.select(
        "poll_id",
        *INTERFACE_KEYS,
        "poll_ts",
        *alias_columns(
            reboots_so_far="marks",
            in_since_reboot="try_subtract(in_total, zeroifnull(base.in_total))",
            out_since_reboot="try_subtract(out_total, zeroifnull(base.out_total))",
        ),
    )


def wrapping_counters(totals: DataFrame, modulus: int = COUNTER32_MODULUS) -> DataFrame:
    """Split ``running_totals`` into the reading of a wrapping counter and its wrap count."""
    return totals.select(
        "poll_id",
        *INTERFACE_KEYS,
        "poll_ts",
        *alias_columns(
            in_counter=counter_reading("in_total", modulus),
            in_wraps=completed_wraps("in_total", modulus),
            out_counter=counter_reading("out_total", modulus),
            out_wraps=completed_wraps("out_total", modulus),
        ),
    )


def with_non_null_neighbours(series: Series, value: Expr) -> Series:
    """Add ``position`` and the nearest rows with a non-null value, as ``before`` and ``after``.

    Both are structs of ``position`` and ``value``. For a non-null row, both refer to that row.
    """
    non_null = expr("if(value IS NOT NULL, struct(position, value), NULL)")
    indexed = series.derive(value=value).running(position=total("1"))
    return (
        indexed.running(before=greatest(non_null))
        .reversed()
        .running(after=least(non_null))
        .reversed()
    )


def interpolate_missing_rates(intervals: Series) -> DataFrame:
    """Linearly interpolate null inbound rates by row position between non-null neighbours."""
    weight = "(position - before.position) / (after.position - before.position)"
    return with_non_null_neighbours(intervals, "in_mbps").rows.select(
        "poll_id",
        *INTERFACE_KEYS,
        "bucket_start",
        *alias_columns(
            in_mbps=f"coalesce(value, before.value + (after.value - before.value) * {weight})",
            estimated="value IS NULL AND before IS NOT NULL AND after IS NOT NULL",
        ),
    )
