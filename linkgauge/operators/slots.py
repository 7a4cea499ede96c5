"""Align irregularly timed polls to a regular grid of time slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from linkgauge.functions import clock
from linkgauge.functions.clock import DAY_S, HOUR_S, MICROS_PER_SECOND, POLL_INTERVAL_S
from linkgauge.functions.counters import mbps
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.operators.relational import repartition_across_cores
from linkgauge.schemas import INTERFACE_KEYS
from linkgauge.sources.scratch import materialize


def poll_grid(
    silver: DataFrame, dimension: DataFrame, slot_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Count polls per inventory interface and slot, including empty slots, for each polled day.

    The counts are joined per interface and day, as a map with at most one entry per slot.
    Slots are exploded last, so the full grid is never shuffled.
    """
    slot_cols = alias_columns(
        day="date(poll_ts)", slot=clock.slot_of_day("poll_ts", slot_s)
    )
    slot_counts = (
        silver.where("poll_ts IS NOT NULL").groupBy(*INTERFACE_KEYS, *slot_cols).count()
    )
    daily_slot_counts = materialize(
        slot_counts.groupBy(*INTERFACE_KEYS, "day").agg(
            *alias_columns(
                polls_by_slot="map_from_entries(collect_list(struct(slot, count)))"
            )
        )
    )
    days = daily_slot_counts.agg(collect_set("day")).scalar()
    interfaces = dimension.select(*INTERFACE_KEYS).dropna().distinct()
    interface_days = interfaces.withColumn("days", days).selectExpr(
        *INTERFACE_KEYS, "explode(days) AS day"
    )
    return (
        repartition_across_cores(interface_days, *INTERFACE_KEYS, "day")
        .join(daily_slot_counts, [*INTERFACE_KEYS, "day"], "left")
        .withColumn("slot", expr(f"explode(sequence(0, {DAY_S // slot_s - 1}))"))
        .select(
            *INTERFACE_KEYS,
            *alias_columns(
                slot_start=clock.from_slot_number(
                    "slot", slot_s, "cast(day AS timestamp_ntz)"
                ),
                slot="slot",
                polls="zeroifnull(polls_by_slot[slot])",
            ),
        )
    )


def poll_gaps(intervals: DataFrame, slot_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Return the ranges of empty slots between consecutive polls."""
    gap_bounds = derive(
        intervals,
        first_empty=clock.slot_number("bucket_start", slot_s) + 1,
        next_polled=clock.slot_number("poll_ts", slot_s),
    )
    return gap_bounds.where("first_empty < next_polled").select(
        *INTERFACE_KEYS,
        *alias_columns(
            gap_start=clock.from_slot_number("first_empty", slot_s),
            gap_end=clock.from_slot_number("next_polled", slot_s),
            missed_slots="next_polled - first_empty",
        ),
    )


def resample(
    intervals: DataFrame, slot_s: int = POLL_INTERVAL_S, max_interval_s: int = HOUR_S
) -> DataFrame:
    """Prorate each interval's inbound octets across slots by overlap duration.

    Intervals longer than ``max_interval_s`` are excluded as too coarse for per-slot estimates.
    """
    slot_micros = slot_s * MICROS_PER_SECOND
    interval_bounds = derive(
        intervals.where(
            "in_octets_delta IS NOT NULL AND poll_ts > bucket_start"
            f" AND poll_ts <= bucket_start + INTERVAL {max_interval_s} SECONDS"
        ),
        begins=clock.epoch_micros("bucket_start"),
        ends=clock.epoch_micros("poll_ts"),
    )
    first_slot = f"begins - pmod(begins, {slot_micros})"
    slots = derive(
        interval_bounds,
        slot=f"explode(sequence({first_slot}, ends - 1, {slot_micros}))",
    )
    overlaps = derive(
        slots, overlap=f"least(ends, slot + {slot_micros}) - greatest(begins, slot)"
    )
    totals = overlaps.groupBy(*INTERFACE_KEYS, "slot").agg(
        *alias_columns(
            covered_s=f"sum(overlap) / {MICROS_PER_SECOND}",
            in_octets="sum(in_octets_delta * (overlap / (ends - begins)))",
        )
    )
    return totals.select(
        *INTERFACE_KEYS,
        clock.from_epoch_micros("slot").alias("slot_start"),
        "covered_s",
        "in_octets",
        mbps("in_octets", "covered_s").alias("in_mbps"),
    )
