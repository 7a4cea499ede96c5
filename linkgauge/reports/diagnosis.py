"""Diagnose anomalous readings and recover their data where possible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from linkgauge.functions.clock import (
    MIN_VALID_TIMESTAMP,
    HOUR_S,
    is_valid_timestamp,
    seconds_between,
    slot_start,
)
from linkgauge.functions.counters import COUNTER32_MODULUS, mbps, unwrap_delta
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.operators.intervals import POLL_ORDER, build_gold, add_counter_deltas
from linkgauge.operators.series import Series, aggregate_as_of, greatest, total
from linkgauge.operators.skew import Groups
from linkgauge.schemas import INTERFACE_KEYS, RATED_INTERFACE_KEYS
from linkgauge.sources.scratch import materialize

# SNMP uptime is a 32-bit count of hundredths of a second, so it rolls over after 497 days.
UPTIME_PERIOD_S = COUNTER32_MODULUS // 100


def overload_causes(intervals: Series, dimension: DataFrame) -> DataFrame:
    """Return the intervals above 100% of their rated speed, with the first matching cause.

    * ``restart``: the counter decreased, and the uptime is shorter than the interval;
    * ``missed_polls``: the rate over the actual elapsed time is within the rated speed;
    * ``rating_too_low``: that rate is within the speed reported by the port;
    * ``unconfirmed_restart``: the counter decreased, but there is no uptime to confirm why;
    * ``bad_reading``: none of the above, so one of the two readings is likely corrupt.
    """
    diagnostic_cols = (
        "poll_id",
        "elapsed_s",
        "raw_in",
        "sys_uptime_s",
        "if_speed_mbps",
    )
    overloads = derive(
        build_gold(intervals, dimension, *diagnostic_cols).where("util_pct > 100"),
        real_mbps=mbps("in_octets_delta", "elapsed_s"),
    )
    cause = """CASE
        WHEN raw_in < 0 AND sys_uptime_s < elapsed_s THEN 'restart'
        WHEN real_mbps <= rated_mbps THEN 'missed_polls'
        WHEN real_mbps <= if_speed_mbps THEN 'rating_too_low'
        WHEN raw_in < 0 AND sys_uptime_s IS NULL THEN 'unconfirmed_restart'
        ELSE 'bad_reading'
    END"""
    return overloads.select(
        "poll_id",
        *RATED_INTERFACE_KEYS,
        "bucket_start",
        "elapsed_s",
        "util_pct",
        *alias_columns(cause=cause),
    )


def uptime_rollovers(
    intervals: DataFrame, tolerance_s: int = 60, modulus: int = COUNTER32_MODULUS
) -> DataFrame:
    """Return uptime rollovers misclassified as reboots, with their recovered traffic.

    In a rollover, the uptime delta is one full ``UPTIME_PERIOD_S`` less than the elapsed time.
    """
    is_rollover = f"abs(elapsed_s - up_d - {UPTIME_PERIOD_S}) <= {tolerance_s}"
    return intervals.where(f"reboot_flag AND {is_rollover}").select(
        "poll_id",
        *INTERFACE_KEYS,
        "bucket_start",
        "poll_ts",
        *alias_columns(
            in_octets_recovered=unwrap_delta("raw_in", modulus),
            out_octets_recovered=unwrap_delta("raw_out", modulus),
        ),
    )


def stuck_counters(
    silver: DataFrame, interfaces: Groups, min_duration_s: int = HOUR_S
) -> DataFrame:
    """Find periods in which a port stayed up with unchanged counters, e.g. from a hung agent."""
    polls = Series.of(silver.where("poll_ts IS NOT NULL"), interfaces, POLL_ORDER)
    is_stuck = (
        "status_before = 'up' AND admin_status = 'up' AND raw_in = 0 AND raw_out = 0"
    )
    stuck_intervals = (
        add_counter_deltas(polls.previous(status_before="admin_status"))
        .derive(is_stuck=f"({is_stuck}) IS TRUE")
        .running(run=total("int(NOT is_stuck)"))
        .where("is_stuck")
    )
    period_aggs = alias_columns(
        stuck_from="min(bucket_start)", stuck_until="max(poll_ts)", intervals="count(*)"
    )
    stuck_periods = (
        stuck_intervals.rows.groupBy(*INTERFACE_KEYS, "run")
        .agg(*period_aggs)
        .drop("run")
    )
    return stuck_periods.where(
        seconds_between("stuck_from", "stuck_until") >= min_duration_s
    )


def repair_poll_times(
    deduped_polls: DataFrame, min_valid_ts: datetime = MIN_VALID_TIMESTAMP
) -> DataFrame:
    """Use uptime to infer unparseable or unset timestamps in ``deduplicate_bronze`` output.

    Boot times are derived from polls with valid timestamps. Each remaining poll is matched to
    its device's latest boot for which boot time plus uptime is no later than ``received_at``.
    If there is no such boot, ``repaired_ts`` is null.
    """
    uptime = expr("INTERVAL 1 SECOND * sys_uptime_s")
    has_invalid_ts = ~is_valid_timestamp("poll_ts", min_valid_ts)
    ts_upper_bound = when(has_invalid_ts, col("received_at")).otherwise(col("poll_ts"))
    invalid_poll = when(
        has_invalid_ts, struct("poll_id", *INTERFACE_KEYS, "poll_ts", "sys_uptime_s")
    )
    # Deduplicate valid polls to one row per device and boot time before materializing.
    boot_estimates = materialize(
        deduped_polls.where(
            f"device_id IS NOT NULL AND sys_uptime_s BETWEEN 0 AND {COUNTER32_MODULUS}"
        )
        .select(
            "device_id",
            *alias_columns(
                at=slot_start(ts_upper_bound - uptime, 1), poll=invalid_poll
            ),
        )
        .distinct()
    )
    invalid_polls = boot_estimates.where("poll IS NOT NULL")
    boots = boot_estimates.where("poll IS NULL")
    devices = Groups.measure(invalid_polls, ["device_id"])
    with_boot_time = aggregate_as_of(
        invalid_polls,
        boots,
        devices,
        "at",
        booted_at=greatest("if(poll IS NULL, at, NULL)"),
    )
    repaired_cols = alias_columns(repaired_ts=col("booted_at") + uptime)
    return with_boot_time.rows.select("poll.*", "booted_at", *repaired_cols)
