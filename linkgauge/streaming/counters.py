"""Streaming computation of counter intervals and congestion alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from linkgauge.functions.clock import POLL_INTERVAL_S
from linkgauge.functions.counters import CONGESTED_PCT, COUNTER32_MODULUS, utilisation
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.jobs.parallel import run_concurrently
from linkgauge.operators.cleaning import cast_columns, ratings
from linkgauge.operators.intervals import classify, add_counter_deltas
from linkgauge.operators.landing import blank_to_null, to_bronze_polls
from linkgauge.operators.relational import first_per_key
from linkgauge.operators.series import Series, greatest
from linkgauge.operators.skew import Groups
from linkgauge.schemas import (
    GOLD,
    INTERFACE_KEYS,
    POLL,
    RATED_INTERFACE_KEYS,
    STRING,
    select_fields,
    build_schema,
)
from linkgauge.streaming.live import LiveTable

_COUNTERS = ("in_octets", "out_octets", "sys_uptime_s")
_TRAFFIC = ("in_octets_delta", "out_octets_delta", "in_mbps", "out_mbps")

READING = select_fields(POLL, *INTERFACE_KEYS, "poll_ts", *_COUNTERS)
INTERVAL = build_schema(
    select_fields(GOLD, *INTERFACE_KEYS, "bucket_start"),
    select_fields(POLL, "poll_ts"),
    select_fields(GOLD, *_TRAFFIC, "wrap_flag", "reboot_flag"),
)
ACCEPTED_POLL = build_schema(INTERVAL, select_fields(POLL, *_COUNTERS))
ALERT = build_schema(
    select_fields(GOLD, *RATED_INTERFACE_KEYS, "bucket_start"),
    build_schema(event=STRING),
    select_fields(GOLD, "util_pct"),
)


class LiveIntervals(LiveTable):
    """Emits an interval for each poll newer than all previously received for its interface.

    Duplicate and late polls are dropped, so written rows never change. Files must be processed
    in arrival order. The only state is the last accepted reading per interface.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        modulus: int = COUNTER32_MODULUS,
        interval_s: int = POLL_INTERVAL_S,
    ):
        super().__init__(spark, output_dir)
        self.classify = partial(classify, modulus=modulus, interval_s=interval_s)

    def read(self) -> DataFrame:
        accepted_df = self.tables.log("accepted_polls", ACCEPTED_POLL)
        return accepted_df.where("bucket_start IS NOT NULL").select(*INTERVAL.names)

    def compact(self) -> None:
        self.tables.compact("accepted_polls", ACCEPTED_POLL)

    def _apply(self, batch_df: DataFrame) -> None:
        last_readings_df = self.tables.snapshot("last_readings", READING)
        incoming_df = cast_columns(to_bronze_polls(batch_df), POLL).selectExpr(
            *READING.names, "received_at", "unhex(_row_hash) AS digest"
        )
        # Stored readings have a null received_at, so they sort before the incoming rows.
        arrival_series = Series.of(
            incoming_df.unionByName(last_readings_df, allowMissingColumns=True),
            Groups.measure(blank_to_null(batch_df, INTERFACE_KEYS), INTERFACE_KEYS),
            ["received_at", "poll_ts", "digest"],
        )
        in_order_series = arrival_series.preceding(newest=greatest("poll_ts")).where(
            "coalesce(poll_ts > newest, poll_ts IS NOT NULL)"
        )
        interval_series = self.classify(add_counter_deltas(in_order_series)).where(
            "received_at IS NOT NULL"
        )
        accepted_df = self.tables.append(
            "accepted_polls", interval_series.rows.select(*ACCEPTED_POLL.names)
        )
        readings_df = accepted_df.select(*READING.names).unionByName(last_readings_df)
        latest_df = first_per_key(readings_df, INTERFACE_KEYS, [desc("poll_ts")])
        run_concurrently(
            self.spark,
            lambda: self.tables.replace("last_readings", latest_df),
            lambda: self._propagate(accepted_df),
        )

    def _propagate(self, accepted_df: DataFrame) -> None:
        """Hook for updating downstream tables in the same commit as the batch's intervals."""


class CongestionAlerts(LiveIntervals):
    """Emits an event when utilisation crosses the threshold, per interface and rated speed."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        dimension_df: DataFrame,
        threshold_pct: float = CONGESTED_PCT,
        modulus: int = COUNTER32_MODULUS,
        interval_s: int = POLL_INTERVAL_S,
    ):
        super().__init__(spark, output_dir, modulus, interval_s)
        self.watches = ratings(dimension_df).where("rated_mbps > 0")
        self.threshold_pct = threshold_pct

    def read(self) -> DataFrame:
        return self.tables.log("alerts", ALERT).drop("batch")

    def compact(self) -> None:
        super().compact()
        self.tables.compact("alerts", ALERT)

    def open_alerts(self) -> DataFrame:
        return self.tables.snapshot("open_alerts", ALERT)

    def _propagate(self, accepted_df: DataFrame) -> None:
        open_alerts_df = self.open_alerts()
        open_flags_df = open_alerts_df.selectExpr(
            *RATED_INTERFACE_KEYS, "true AS was_open"
        )
        rates_df = accepted_df.where("in_mbps IS NOT NULL").select(
            *INTERFACE_KEYS, "bucket_start", "in_mbps"
        )
        rate_series = (
            Series.of(
                rates_df, Groups.of_stored(rates_df, INTERFACE_KEYS), ["bucket_start"]
            )
            .previous(mbps_before="in_mbps")
            .join(self.watches.join(open_flags_df, list(RATED_INTERFACE_KEYS), "left"))
        )
        transitions_df = derive(
            rate_series.rows,
            is_high=utilisation("in_mbps") > self.threshold_pct,
            was_high=utilisation("mbps_before") > self.threshold_pct,
        ).where("is_high <> coalesce(was_high, was_open, false)")
        event_cols = alias_columns(
            event="if(is_high, 'raised', 'cleared')", util_pct=utilisation("in_mbps")
        )
        events_df = self.tables.append(
            "alerts",
            transitions_df.select(*RATED_INTERFACE_KEYS, "bucket_start", *event_cols),
        )
        history_df = events_df.unionByName(open_alerts_df)
        latest_df = first_per_key(
            history_df, RATED_INTERFACE_KEYS, [desc("bucket_start")]
        )
        self.tables.replace("open_alerts", latest_df.where("event = 'raised'"))
