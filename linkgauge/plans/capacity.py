"""Traffic, congestion and availability queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.functions.counters import utilisation
from linkgauge.marts import open_marts
from linkgauge.operators.edits import get_valid_edits
from linkgauge.operators.intervals import (
    add_counter_deltas,
    build_intervals_from_differences,
    build_poll_series,
)
from linkgauge.operators.slots import poll_gaps
from linkgauge.reports import congestion, incidents, outages, traffic, wraps


def throughput_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rates and utilisation per interface and interval, rounded and sorted."""
    marts = open_marts(spark, data_dir)
    return traffic.throughput_listing(marts.gold, marts.is_stored)


def minutes_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the interfaces that run above 80% of their rated speed, and for how long."""
    marts = open_marts(spark, data_dir)
    return congestion.minutes_above(marts.gold, interval_s=marts.interval_s)


def minutes_above_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minutes above 80% utilisation per interface and day."""
    marts = open_marts(spark, data_dir)
    return congestion.minutes_above_daily(marts.gold, interval_s=marts.interval_s)


def minutes_above_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes above 80% utilisation, using the rated speed as of each interval."""
    marts = open_marts(spark, data_dir)
    edits = get_valid_edits(marts.input("if_master_changes"))
    return congestion.minutes_above_as_of(
        marts.intervals, marts.dimension, edits, interval_s=marts.interval_s
    )


def minutes_above_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes above 80% utilisation inbound, outbound and in either direction."""
    marts = open_marts(spark, data_dir)
    return congestion.minutes_above_by_direction(
        marts.gold, interval_s=marts.interval_s
    )


def upgrade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links whose 95th-percentile utilisation exceeds 80%, with their required speed."""
    marts = open_marts(spark, data_dir)
    return congestion.upgrade_plan(marts.intervals, marts.dimension)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contiguous period above 80% of the rated speed."""
    marts = open_marts(spark, data_dir)
    return congestion.congestion_episodes(marts.gold, slot_s=marts.interval_s)


def approx_util_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate utilisation percentiles per role, by day and overall."""
    return congestion.approx_util_percentiles(open_marts(spark, data_dir).gold)


def utilisation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each interface's utilisation and estimate the days to reach 80%."""
    return congestion.utilisation_trend(open_marts(spark, data_dir).gold)


def percentile_95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact monthly 95th-percentile rates used for link billing."""
    return traffic.percentile_95(open_marts(spark, data_dir).intervals)


def slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each interface's traffic in the busy period with the rest of the day."""
    marts = open_marts(spark, data_dir)
    return traffic.slot_profile(marts.intervals.rows, interval_s=marts.interval_s)


def busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest one-hour sliding window per interface and day."""
    return traffic.busy_hour(open_marts(spark, data_dir).intervals)


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each interface's mean daily rate with the previous day's."""
    marts = open_marts(spark, data_dir)
    return traffic.day_over_day_change(
        marts.intervals.rows, interval_s=marts.interval_s
    )


def device_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum port throughput per device and slot, and identify the busiest port."""
    marts = open_marts(spark, data_dir)
    return traffic.device_throughput(marts.intervals.rows, slot_s=marts.interval_s)


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five interfaces by traffic volume per site and day."""
    return traffic.top_talkers(open_marts(spark, data_dir).gold)


def site_role_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily traffic and congestion by role, site and network."""
    marts = open_marts(spark, data_dir)
    return traffic.site_role_rollup(marts.gold, interval_s=marts.interval_s)


def down_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period in which a port was down, with its recovery time."""
    marts = open_marts(spark, data_dir)
    return outages.down_episodes(marts.silver, marts.interfaces)


def device_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's outages, reboots, polling gaps and congestion into incidents."""
    marts = open_marts(spark, data_dir)
    # Sort the polls once and reuse the result for all four alarm types.
    polls = build_poll_series(marts.silver, marts.interfaces).previous(
        prev_status="admin_status"
    )
    stored_cols = (
        "bucket_start",
        "raw_in",
        "raw_out",
        "up_d",
        "admin_status",
        "prev_status",
    )
    deltas = add_counter_deltas(polls).store(*stored_cols)
    outage_polls = deltas.rows.where("'down' IN (admin_status, prev_status)")
    intervals = build_intervals_from_differences(
        deltas, marts.modulus, marts.interval_s
    )
    with_utilisation = intervals.join(marts.dimension).derive(
        util_pct=utilisation("in_mbps")
    )
    slot_s = marts.interval_s
    alarms = incidents.build_alarms(
        outages.down_episodes(outage_polls, marts.interfaces),
        wraps.device_reboots(intervals.rows.where("reboot_flag"), slot_s),
        poll_gaps(intervals.rows, slot_s),
        congestion.congestion_episodes(with_utilisation.rows, slot_s=slot_s),
        slot_s,
    )
    return incidents.device_incidents(alarms)


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily availability per interface, counting planned downtime separately."""
    marts = open_marts(spark, data_dir)
    return outages.availability(marts.silver, marts.input("outage_windows"))


def outage_masked_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily traffic per interface outside planned outages."""
    marts = open_marts(spark, data_dir)
    outage_windows = marts.input("outage_windows")
    return outages.outage_masked_volume(
        marts.intervals, outage_windows, marts.polled_keys
    )


def outage_window_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a port went down during each planned outage window."""
    marts = open_marts(spark, data_dir)
    return outages.window_usage(marts.silver, marts.input("outage_windows"))
