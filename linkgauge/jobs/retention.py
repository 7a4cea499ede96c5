"""Roll up older gold intervals into hourly, then daily tiers, preserving exact totals and peaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from linkgauge.functions.clock import (
    DAY_S,
    HOUR_S,
    POLL_INTERVAL_S,
    intervals_to_minutes,
    slot_start,
)
from linkgauge.functions.counters import CONGESTED_PCT, narrowed, to_wide_decimal
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.jobs.checks import run_check, collect_metrics, enforce_checks
from linkgauge.schemas import (
    DOUBLE,
    GOLD,
    INTERFACE_KEYS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    WIDE_DECIMAL,
    select_fields,
    build_schema,
)
from linkgauge.sources.tables import (
    BatchTables,
    DayPartitionedTable,
    collect_distinct_days,
)

_LINK_SCHEMA = select_fields(GOLD, *INTERFACE_KEYS, "site", "role", "rated_mbps")
_KEY_SCHEMA = build_schema(
    build_schema(tier=STRING), _LINK_SCHEMA, period_start=TIMESTAMP_NTZ
)
_TOTALS_SCHEMA = build_schema(
    intervals=LONG,
    samples=LONG,
    in_octets=WIDE_DECIMAL,
    out_octets=WIDE_DECIMAL,
    wraps=LONG,
    reboots=LONG,
    congested=LONG,
)


class TieredGoldHistory:
    """Traffic history with each day in one retention tier: ``interval``, ``hour`` or ``day``.

    A rollup reads and rewrites only the day partitions that change tier.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, interval_s: int = POLL_INTERVAL_S
    ):
        self.tables = BatchTables(spark, table_dir)
        self.days = DayPartitionedTable(
            self.tables,
            "history",
            build_schema(_KEY_SCHEMA, _TOTALS_SCHEMA, peak_util_pct=DOUBLE),
        )
        self.interval_s = interval_s

    def read(self) -> DataFrame:
        return self.days.read().select(
            *_KEY_SCHEMA.names,
            "intervals",
            "samples",
            *alias_columns(
                in_octets=narrowed("in_octets"), out_octets=narrowed("out_octets")
            ),
            "peak_util_pct",
            "wraps",
            "reboots",
            intervals_to_minutes("congested", self.interval_s).alias(
                f"minutes_above_{CONGESTED_PCT}"
            ),
        )

    def admit(self, gold: DataFrame) -> None:
        """Load complete days of ``gold`` into the ``interval`` tier, overwriting their partitions.

        The initial load reads ``gold`` once. Later loads read it twice, so materialize it first.
        """
        interval_rows = derive(
            gold,
            tier="'interval'",
            period_start="bucket_start",
            day="date(bucket_start)",
            intervals="1L",
            samples="bigint(in_octets_delta IS NOT NULL)",
            in_octets=to_wide_decimal("in_octets_delta"),
            out_octets=to_wide_decimal("out_octets_delta"),
            wraps="bigint(wrap_flag IS TRUE)",
            reboots="bigint(reboot_flag IS TRUE)",
            congested=f"bigint((util_pct > {CONGESTED_PCT}) IS TRUE)",
            peak_util_pct="util_pct",
        ).select(*self.days.schema.names)
        if self.tables.committed:
            _, state = self.days.replace(
                collect_distinct_days(interval_rows), interval_rows
            )
        else:
            state = self.days.fill(interval_rows)
        self.tables.commit(**state)

    def age(self, intervals_from: date, hours_from: date) -> None:
        """Roll up data before ``intervals_from`` by hour, and before ``hours_from`` by day."""
        if hours_from > intervals_from:
            raise ValueError("hourly history cannot begin after the intervals")
        roll_up_daily = col("day") < hours_from
        roll_up_hourly = (col("day") < intervals_from) & (col("tier") == "interval")
        days = collect_distinct_days(
            self.days.read().where(
                roll_up_hourly | roll_up_daily & (col("tier") != "day")
            )
        )
        if not days:
            return
        source_rows = self.days.read(days)
        target_tier_rows = derive(
            source_rows,
            tier=when(roll_up_daily, "day").otherwise("hour"),
            period_start=when(
                roll_up_daily, slot_start("period_start", DAY_S)
            ).otherwise(slot_start("period_start", HOUR_S)),
        )
        sums = [F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names]
        peak = F.max("peak_util_pct").alias("peak_util_pct")
        rollup = target_tier_rows.groupBy(*_KEY_SCHEMA.names, "day").agg(*sums, peak)
        written_rollup, state = self.days.replace(days, rollup)
        before = collect_metrics(source_rows.agg(*sums))
        after = collect_metrics(written_rollup.agg(*sums))
        enforce_checks(
            *(
                run_check(f"aged {name}", after[name] or 0, "=", before[name] or 0)
                for name in before
            )
        )
        self.tables.commit(**state)
        # Write again to overwrite the finer-grained rows left in these days' inactive directories.
        self.days.replace(days, written_rollup)
