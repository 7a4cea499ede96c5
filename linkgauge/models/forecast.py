"""Forecast hourly inbound rates from each interface's daily seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag, median, percentile, when

from linkgauge.functions.clock import (
    HOUR_S,
    slot_number,
    from_slot_number,
    time_literal,
)
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.schemas import INTERFACE_KEYS

# Fallback seasonal weight for when no hour of the day has been observed twice.
_DEFAULT_WEIGHT = 0.5


def forecast_throughput(intervals: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and forecast hourly rates from ``cutoff`` onwards, training on earlier hours.

    The forecast starts from the interface's level, the trimean of its training rates. It is
    adjusted towards the median for that hour of the day according to the seasonal strength:
    fully if the daily pattern repeats exactly, and not at all if days differ as much as
    unrelated hours do. Window partitions hold one row per calendar hour.
    """
    hourly = derive(
        intervals.where("in_mbps IS NOT NULL")
        .groupBy(*INTERFACE_KEYS, slot_number("bucket_start", HOUR_S).alias("hour"))
        .agg(*alias_columns(actual_mbps="avg(in_mbps)")),
        hour_start=from_slot_number("hour", HOUR_S),
        hour_of_day="hour % 24",
    )
    is_training = col("hour_start") < time_literal(cutoff)
    by_interface = Window.partitionBy(*INTERFACE_KEYS)
    by_hour_of_day = Window.partitionBy(*INTERFACE_KEYS, "hour_of_day")
    with_stats = derive(
        derive(hourly, seen=when(is_training, col("actual_mbps"))),
        usual=median("seen").over(by_hour_of_day),
        days=count("seen").over(by_hour_of_day),
        seen_before=lag("seen").over(by_hour_of_day.orderBy("hour")),
        quartiles=percentile("seen", [0.25, 0.5, 0.75]).over(by_interface),
    )
    with_level = derive(
        with_stats, level="(quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4"
    )
    with_deviations = derive(
        with_level,
        from_day_before=expr("avg(abs(seen - seen_before))").over(by_interface),
        from_level=expr("avg(abs(seen - level))").over(by_interface),
    )
    # Fraction of variance due to seasonality. The difference of independent rates has twice their variance.
    seasonal_strength = "1 - pow(try_divide(from_day_before, from_level), 2) / 2"
    with_weight = derive(
        with_deviations,
        trust=f"greatest(coalesce({seasonal_strength}, {_DEFAULT_WEIGHT}), 0)",
    )
    seasonal_offset = (
        "try_divide(days * trust, 1 + (days - 1) * trust) * (usual - level)"
    )
    return with_weight.where("seen IS NULL AND level IS NOT NULL").select(
        *INTERFACE_KEYS,
        "hour_start",
        "actual_mbps",
        *alias_columns(
            forecast_mbps=f"greatest(level + zeroifnull({seasonal_offset}), 0)"
        ),
    )
