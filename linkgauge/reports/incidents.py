"""Merge the alarms of each device into incidents, so that one fault is reported once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linkgauge.functions.clock import POLL_INTERVAL_S, is_valid_timestamp
from linkgauge.functions.expressions import alias_columns
from linkgauge.operators.relational import union_all
from linkgauge.operators.series import Series, greatest, total
from linkgauge.operators.skew import Groups
from linkgauge.sources.scratch import materialize

ALARM_KINDS = ("down", "reboot", "gap", "congestion")


def build_alarms(
    outages: DataFrame,
    reboots: DataFrame,
    gaps: DataFrame,
    congestion: DataFrame,
    slot_s: int = POLL_INTERVAL_S,
) -> DataFrame:
    """Union the four reports into alarms, each with a ``kind`` and a time range."""

    def to_alarms(df: DataFrame, kind: str, starts_at: str, ends_at: str) -> DataFrame:
        alarm_columns = alias_columns(
            kind=lit(kind), starts_at=starts_at, ends_at=ends_at
        )
        return df.select("device_id", "interface_id", *alarm_columns)

    resets = reboots.where("interfaces_reset > 0").withColumn("interface_id", lit(None))
    return union_all(
        [
            to_alarms(
                outages, "down", "down_from", "ifnull(recovered_at, last_down_ts)"
            ),
            to_alarms(
                resets,
                "reboot",
                "slot_start",
                f"slot_start + INTERVAL {slot_s} SECONDS",
            ),
            to_alarms(gaps, "gap", "gap_start", "gap_end"),
            to_alarms(congestion, "congestion", "episode_start", "episode_end"),
        ]
    )


def device_incidents(alarms: DataFrame) -> DataFrame:
    """Merge each device's overlapping or adjacent alarms from ``build_alarms`` into incidents.

    In start time order, an alarm opens a new incident if all earlier alarms ended before it, which
    avoids a self-join. Alarms with no device, or with a timestamp from an unset clock, are dropped.
    """
    valid_alarms = materialize(
        alarms.where(col("device_id").isNotNull() & is_valid_timestamp("starts_at"))
    )
    sessionized = (
        Series.of(
            valid_alarms, Groups.of_stored(valid_alarms, ["device_id"]), ["starts_at"]
        )
        .preceding(reached=greatest("ends_at"))
        .running(incident=total("int((starts_at <= reached) IS NOT TRUE)"))
    )
    aggregations = alias_columns(
        incident_start="min(starts_at)",
        incident_end="max(ends_at)",
        **{f"{kind}_alarms": f"count_if(kind = '{kind}')" for kind in ALARM_KINDS},
        interfaces="count(DISTINCT interface_id)",
    )
    return (
        sessionized.rows.groupBy("device_id", "incident")
        .agg(*aggregations)
        .drop("incident")
    )
