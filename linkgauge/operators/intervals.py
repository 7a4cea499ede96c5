"""Gold layer: derive per-interval traffic from consecutive counter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkgauge.functions.clock import POLL_INTERVAL_S, seconds_between
from linkgauge.functions.counters import (
    COUNTER32_MODULUS,
    correct_counter_delta,
    mbps,
    utilisation,
)
from linkgauge.operators.series import Series
from linkgauge.operators.skew import Groups
from linkgauge.schemas import GOLD, INTERFACE_KEYS

POLL_ORDER = ("poll_ts", "poll_id")


def add_counter_deltas(polls: Series) -> Series:
    """Add the counter and uptime deltas between each poll and the previous one.

    A delta is null for the first poll, when either reading is null, and on overflow.
    """
    return polls.previous(
        bucket_start="poll_ts",
        prev_in="in_octets",
        prev_out="out_octets",
        prev_uptime="sys_uptime_s",
    ).derive(
        elapsed_s=seconds_between("bucket_start", "poll_ts"),
        raw_in="try_subtract(in_octets, prev_in)",
        raw_out="try_subtract(out_octets, prev_out)",
        up_d="try_subtract(sys_uptime_s, prev_uptime)",
    )


def classify(
    paired: Series, modulus: int = COUNTER32_MODULUS, interval_s: int = POLL_INTERVAL_S
) -> Series:
    """Flag counter wraps and reboots, and convert raw deltas to octets and rates.

    A decrease in uptime indicates a reboot, so traffic is unknown. Any other counter decrease is
    treated as one wrap. If uptime is missing the flags are unknown, but the wrap is still corrected.
    Rates use the nominal ``interval_s``, regardless of the actual elapsed time.
    """
    return paired.derive(
        reboot_flag="up_d < 0",
        wrap_flag="raw_in < 0 AND up_d >= 0",
        out_wrap_flag="raw_out < 0 AND up_d >= 0",
        in_octets_delta=correct_counter_delta("raw_in", "up_d < 0", modulus),
        out_octets_delta=correct_counter_delta("raw_out", "up_d < 0", modulus),
    ).derive(
        in_mbps=mbps("in_octets_delta", interval_s),
        out_mbps=mbps("out_octets_delta", interval_s),
    )


def build_poll_series(silver: DataFrame, interface_groups: Groups) -> Series:
    """Build an ordered series of polls per interface, excluding those with a null timestamp."""
    return Series.of(silver.where("poll_ts IS NOT NULL"), interface_groups, POLL_ORDER)


def build_intervals_from_differences(
    paired: Series, modulus: int = COUNTER32_MODULUS, interval_s: int = POLL_INTERVAL_S
) -> Series:
    """Build intervals like ``build_intervals``, from the output of ``add_counter_deltas``."""
    return classify(paired.where("bucket_start IS NOT NULL"), modulus, interval_s)


def build_intervals(
    silver: DataFrame,
    interface_groups: Groups | None = None,
    modulus: int = COUNTER32_MODULUS,
    interval_s: int = POLL_INTERVAL_S,
) -> Series:
    """Build one row per pair of consecutive timestamped polls of an interface.

    Each row keeps the columns of the later poll; ``bucket_start`` is the earlier poll's timestamp.
    Pass ``interface_groups`` to reuse group sizes from a table cheaper to scan than ``silver``.
    """
    interface_groups = interface_groups or Groups.measure(silver, INTERFACE_KEYS)
    return build_intervals_from_differences(
        add_counter_deltas(build_poll_series(silver, interface_groups)),
        modulus,
        interval_s,
    )


def build_gold(
    intervals: Series, dimension: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich intervals with site, role and inbound utilisation, keeping unmatched interfaces.

    Utilisation is measured against the inventory's rated speed, because a port that is down
    reports a speed of 0.
    """
    enriched = intervals.join(dimension, "left").derive(util_pct=utilisation("in_mbps"))
    return enriched.rows.select(*GOLD.names, *extra_columns)
