"""Detect point anomalies and level shifts relative to an interface's daily seasonality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    zeroifnull,
)

from linkgauge.functions.clock import (
    HOUR_S,
    POLL_INTERVAL_S,
    slot_number,
    from_slot_number,
)
from linkgauge.functions.counters import mbps
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.operators.quantiles import median, with_quantiles
from linkgauge.operators.series import Series
from linkgauge.schemas import INTERFACE_KEYS

# Added to rates before taking logarithms, to avoid log(0) on an idle link.
_IDLE_MBPS = 0.01


def traffic_anomalies(
    intervals: Series, mad_threshold: float = 5, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Return intervals that are far from their interface's median for that hour of the day.

    Distance is measured in median absolute deviations (MAD), which are robust to spikes.
    """
    valid_intervals = intervals.rows.where("in_octets_delta IS NOT NULL").select(
        "poll_id",
        *INTERFACE_KEYS,
        "bucket_start",
        *alias_columns(hour="hour(bucket_start)", delta="in_octets_delta"),
    )
    with_stats = with_quantiles(
        valid_intervals,
        intervals.groups,
        [*INTERFACE_KEYS, "hour"],
        usual=median("delta"),
        spread=median("abs(delta - usual)"),
    )
    return with_stats.where(
        f"spread > 0 AND abs(delta - usual) > {mad_threshold} * spread"
    ).select(
        "poll_id",
        *INTERFACE_KEYS,
        "bucket_start",
        *alias_columns(
            in_mbps=mbps("delta", interval_s),
            usual_mbps=mbps("usual", interval_s),
            score="(delta - usual) / spread",
        ),
    )


def _compute_hourly_levels(intervals: DataFrame) -> DataFrame:
    """Compute ``mean_mbps`` and the seasonally adjusted log rate ``level`` per interface and hour.

    Daily seasonality is estimated from the median first difference for each hour of the day.
    A level shift affects only one difference, so it does not leak into the seasonal component.
    """
    valid_intervals = intervals.where(
        f"in_octets_delta >= 0 AND elapsed_s BETWEEN 1 AND {HOUR_S}"
        " AND admin_status IS DISTINCT FROM 'down'"
    )
    hourly = (
        derive(valid_intervals, rate=mbps("in_octets_delta", "elapsed_s"))
        .groupBy(*INTERFACE_KEYS, slot_number("bucket_start", HOUR_S).alias("hour"))
        .agg(
            *alias_columns(
                mean_mbps="avg(rate)", log_rate=f"avg(ln(rate + {_IDLE_MBPS}))"
            )
        )
    )
    by_interface = Window.partitionBy(*INTERFACE_KEYS)
    by_hour_of_day = Window.partitionBy(*INTERFACE_KEYS, "hour_of_day")
    previous_hour = by_interface.orderBy("hour").rangeBetween(-1, -1)
    changes = derive(
        hourly,
        hour_of_day="hour % 24",
        change=col("log_rate") - F.max("log_rate").over(previous_hour),
    )
    # Weight rows by 1/n so that sums count the median change for each hour of the day once.
    row_weight = 1 / count("*").over(by_hour_of_day)
    seasonal_changes = derive(
        changes, usual=zeroifnull(F.median("change").over(by_hour_of_day)) * row_weight
    )
    # Seasonal changes should sum to zero over a day, so remove any residual drift as noise.
    drift = F.sum("usual").over(by_interface) * (col("hour_of_day") + 1) / 24
    seasonality = F.sum("usual").over(by_interface.orderBy("hour_of_day")) - drift
    return derive(seasonal_changes, level=col("log_rate") - seasonality)


def _compute_window_stats(window: WindowSpec) -> Column:
    return struct(
        *alias_columns(
            hours=count("*").over(window),
            mean=avg("level").over(window),
            levels=sort_array(collect_list("level").over(window)),
            mbps=avg("mean_mbps").over(window),
        )
    )


def detect_level_shifts(
    intervals: DataFrame,
    min_factor: float = 1.5,
    window_hours: int = 12,
    min_score: float = 3,
) -> DataFrame:
    """Return the hours at which a sustained level shift in inbound traffic began.

    Each hour boundary is tested using the ``window_hours`` on either side, of which at least
    half must have data. After seasonal adjustment, the two medians must differ by
    ``min_factor``, and by ``min_score`` times the larger of the two interquartile ranges.
    This excludes bursts and noisy links, which have a wide range. Among neighbouring
    candidates, the one with the largest difference in mean level is reported.
    """
    by_hour = Window.partitionBy(*INTERFACE_KEYS).orderBy("hour")
    window_stats = derive(
        _compute_hourly_levels(intervals),
        before=_compute_window_stats(by_hour.rangeBetween(-window_hours, -1)),
        after=_compute_window_stats(by_hour.rangeBetween(0, window_hours - 1)),
    ).where(f"2 * least(before.hours, after.hours) >= {window_hours}")

    def median_sql(side: str) -> str:
        return f"{side}.levels[int({side}.hours div 2)]"

    def iqr_sql(side: str) -> str:
        q1_index = f"int(({side}.hours - 1) div 4)"
        return f"{side}.levels[int({side}.hours) - 1 - {q1_index}] - {side}.levels[{q1_index}]"

    median_diff = f"({median_sql('after')} - {median_sql('before')})"
    candidates = derive(
        window_stats,
        step=median_diff,
        score=f"abs({median_diff}) / greatest({iqr_sql('before')}, {iqr_sql('after')}, 0.01)",
        contrast="struct(abs(after.mean - before.mean), hour)",
    ).where(f"abs(step) >= {math.log(min_factor)} AND score >= {min_score}")
    max_contrast = F.max("contrast").over(
        by_hour.rangeBetween(1 - window_hours, window_hours - 1)
    )
    return (
        derive(candidates, best_nearby=max_contrast)
        .where("contrast = best_nearby")
        .select(
            *INTERFACE_KEYS,
            *alias_columns(
                shift_at=from_slot_number("hour", HOUR_S),
                direction="if(step > 0, 'up', 'down')",
                factor="exp(step)",
                before_mbps="before.mbps",
                after_mbps="after.mbps",
                score="score",
            ),
        )
    )
