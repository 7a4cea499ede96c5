"""Counter series queries: deltas, wraps, reboots, running totals and time slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.marts import open_marts
from linkgauge.models.recovery import recover_wraps
from linkgauge.operators import slots, totals
from linkgauge.operators.cleaning import deduplicate_bronze
from linkgauge.reports import diagnosis, traffic, wraps
from linkgauge.schemas import INTERFACE_KEYS


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncorrected deltas between consecutive polls."""
    return open_marts(spark, data_dir).intervals.rows.selectExpr(
        "poll_id",
        *INTERFACE_KEYS,
        "bucket_start AS prev_ts",
        "poll_ts",
        "raw_in",
        "raw_out",
        "up_d",
    )


def counter_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected inbound and outbound deltas, with wrap and reboot flags."""
    return open_marts(spark, data_dir).intervals.rows.select(
        "poll_id",
        *INTERFACE_KEYS,
        "bucket_start",
        "poll_ts",
        "in_octets_delta",
        "out_octets_delta",
        "reboot_flag",
        "wrap_flag",
        "out_wrap_flag",
    )


def elapsed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates from the actual elapsed time between polls."""
    return traffic.elapsed_rates(open_marts(spark, data_dir).intervals.rows)


def wraps_by_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound wraps per interface, sorted by descending count."""
    return wraps.wraps_by_interface(open_marts(spark, data_dir).gold)


def wraps_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound wraps per role, with the range of per-interface counts."""
    return wraps.wraps_by_role(open_marts(spark, data_dir).gold)


def interface_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wraps, reboots and peak utilisation per interface, directly from silver."""
    marts = open_marts(spark, data_dir)
    return wraps.interface_peaks(
        marts.silver, marts.dimension, marts.interfaces, marts.modulus, marts.interval_s
    )


def multi_wrap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the interfaces that are polled too infrequently for a 32-bit counter."""
    marts = open_marts(spark, data_dir)
    return wraps.multi_wrap_risk(
        marts.silver, marts.dimension, marts.interfaces, marts.modulus
    )


def multi_wrap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the actual traffic of intervals that may contain undetected wraps."""
    marts = open_marts(spark, data_dir)
    return recover_wraps(
        marts.intervals, marts.dimension, marts.modulus, marts.interval_s
    )


def hidden_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the restarts where uptime did not decrease between polls."""
    return wraps.hidden_restarts(open_marts(spark, data_dir).intervals.rows)


def overload_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a likely cause to each interval that appears to exceed its link's capacity."""
    marts = open_marts(spark, data_dir)
    return diagnosis.overload_causes(marts.intervals, marts.dimension)


def uptime_rollovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover traffic for intervals where an uptime rollover was misclassified as a reboot."""
    marts = open_marts(spark, data_dir)
    return diagnosis.uptime_rollovers(marts.intervals.rows, modulus=marts.modulus)


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods of an hour or more in which a port was up but its counters did not change."""
    marts = open_marts(spark, data_dir)
    return diagnosis.stuck_counters(marts.silver, marts.interfaces)


def poll_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer unparseable or unset poll timestamps from device uptime."""
    return diagnosis.repair_poll_times(
        deduplicate_bronze(open_marts(spark, data_dir).bronze)
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much simpler rules for negative deltas would undercount or overcount traffic."""
    marts = open_marts(spark, data_dir)
    return wraps.correction_impact(marts.intervals.rows, modulus=marts.modulus)


def device_reboots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group per-interface reboot flags into device-level reboot events."""
    marts = open_marts(spark, data_dir)
    return wraps.device_reboots(marts.intervals.rows, slot_s=marts.interval_s)


def reboot_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate inbound rates that are null because of reboots or unparseable counters."""
    return totals.interpolate_missing_rates(open_marts(spark, data_dir).intervals)


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct cumulative octet counters that never wrap."""
    return totals.running_totals(open_marts(spark, data_dir).intervals)


def anchor_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each interval with the running totals at its interface's first reboot."""
    return totals.totals_at_anchor(open_marts(spark, data_dir).intervals)


def rebase_after_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interface's cumulative traffic since its device last rebooted."""
    return totals.totals_since_reboot(open_marts(spark, data_dir).intervals)


def wrap_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct 32-bit counters that wrap but never reset."""
    return totals.wrapping_counters(running_total(spark, data_dir))


def grid_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls in every 5-minute slot of every inventory interface."""
    marts = open_marts(spark, data_dir)
    return slots.poll_grid(marts.silver, marts.dimension, slot_s=marts.interval_s)


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive slots in which an interface was not polled."""
    marts = open_marts(spark, data_dir)
    return slots.poll_gaps(marts.intervals.rows, slot_s=marts.interval_s)


def slot_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregularly polled traffic to aligned 5-minute slots."""
    marts = open_marts(spark, data_dir)
    return slots.resample(marts.intervals.rows, slot_s=marts.interval_s)
