"""Tables maintained incrementally from a poll stream.

These tables accept arbitrarily late data, so they use no watermark. The cost of a micro-batch
depends on its input and on the size of the network. Each batch adds files that readers must
open until the table is compacted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct, unhex, when

from linkgauge.functions.clock import HOUR_S, epoch_micros, slot_start
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.functions.parsing import parse_time
from linkgauge.operators.cleaning import DEDUP_KEY, cast_columns
from linkgauge.operators.landing import to_bronze_polls
from linkgauge.operators.relational import first_per_key
from linkgauge.schemas import (
    INTERFACE_KEYS,
    LONG,
    POLL,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from linkgauge.sources.inputs import get_shuffle_partitions
from linkgauge.sources.tables import BatchTables, BucketedKeyTable
from linkgauge.streaming.runner import Progress, run_stream


class LiveTable(ABC):
    """Applies each micro-batch exactly once, even if Spark replays it after a restart."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self.tables = BatchTables(spark, output_dir)

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> Progress:
        writer = self._prepare(stream_df).writeStream.outputMode("update")
        return run_stream(
            writer.foreachBatch(self.apply_batch),
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame) -> dict | None:
        """Write one micro-batch's changes and return any state to commit with them."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations before ``foreachBatch``, where they can use the state store."""
        return stream_df

    def compact(self) -> None:
        """Compact the files of committed batches to keep reads efficient."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit the next batch. Replaying the last committed batch is idempotent."""
        next_batch_id = self.tables.committed
        if batch_id == next_batch_id:
            state = self._apply(batch_df) or {}
            self.tables.commit(**state)
        elif batch_id == next_batch_id - 1:
            # Already committed, but the state store is updated only if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"the checkpoint and the tables in {self.folder} do not match"
            )


class LiveSilver(LiveTable):
    """Deduplicates polls, keeping the first occurrence. Files must be processed in arrival order.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of an ID to one
    task, and Spark's default state store would hold every ID on the executor heap. Instead, IDs
    are stored in a separate hash-bucketed table and committed atomically with their polls.
    """

    def read(self) -> DataFrame:
        return self.tables.log("silver_poll", POLL).drop("batch")

    def compact(self) -> None:
        self.tables.compact("silver_poll", POLL)

    def _apply(self, batch_df: DataFrame) -> dict:
        state = self.tables.state
        if self.tables.committed and "buckets" not in state:
            raise RuntimeError(
                f"{self.folder} has no stored poll ids; stream into a new folder"
            )
        key_table = BucketedKeyTable(
            self.tables,
            "poll_ids",
            state.get("buckets", get_shuffle_partitions(self.spark)),
        )
        keyed_df = derive(cast_columns(to_bronze_polls(batch_df), POLL), key=DEDUP_KEY)
        deduped_df = first_per_key(
            keyed_df, ["key"], ["received_at", unhex("_row_hash")]
        )
        with key_table.lacking(deduped_df) as unseen_df:
            polls_df = derive(unseen_df, poll_id="nullif(key, '')").select(*POLL.names)
            appended_df = self.tables.append("silver_poll", polls_df)
        key_table.append(derive(appended_df, key=DEDUP_KEY))
        return {"buckets": key_table.buckets}


class DeviceHealth(LiveTable):
    """Hourly counts per device. Each batch appends partial aggregates that are merged on read."""

    COUNTS = build_schema(
        device_id=STRING,
        hour_start=TIMESTAMP_NTZ,
        polls=LONG,
        down_polls=LONG,
        unreadable_polls=LONG,
        min_uptime_s=LONG,
    )

    def read(self) -> DataFrame:
        return self._summed(self.tables.log("device_health", self.COUNTS))

    def compact(self) -> None:
        self.tables.compact("device_health", self.COUNTS, self._summed)

    def _apply(self, batch_df: DataFrame) -> None:
        polls_df = derive(
            cast_columns(to_bronze_polls(batch_df), POLL),
            hour_start=slot_start("poll_ts", HOUR_S),
            polls="int(poll_ts IS NOT NULL)",
            down_polls="int(admin_status <=> 'down')",
            unreadable_polls="int(in_octets IS NULL OR out_octets IS NULL)",
            min_uptime_s="sys_uptime_s",
        )
        self.tables.append("device_health", self._summed(polls_df).where("polls > 0"))

    @staticmethod
    def _summed(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("device_id", "hour_start").agg(
            *alias_columns(
                polls="sum(polls)",
                down_polls="sum(down_polls)",
                unreadable_polls="sum(unreadable_polls)",
                min_uptime_s="min(min_uptime_s)",
            )
        )


class LatestReadings(LiveTable):
    """The latest poll for each interface. The state store holds one row per interface."""

    def read(self, stale_after_min: int = 15) -> DataFrame:
        """Return the readings, flagging as ``silent`` those stale relative to the max ``poll_ts``."""
        readings_df = self.tables.snapshot("latest_readings", POLL)
        max_poll_ts = readings_df.agg(F.max("poll_ts")).scalar()
        cutoff_ts = max_poll_ts - expr(f"INTERVAL {stale_after_min} MINUTES")
        return derive(readings_df, silent=col("poll_ts") < cutoff_ts)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_first = struct(-epoch_micros("taken_at"), "received_at", "_row_hash")
        sort_key = when(col("taken_at").isNotNull(), latest_first)
        latest_df = (
            derive(to_bronze_polls(stream_df), taken_at=parse_time("poll_ts"))
            .groupBy(*INTERFACE_KEYS)
            .agg(min_by(struct(*POLL.names), sort_key).alias("reading"))
            .where("reading IS NOT NULL")
        )
        return cast_columns(latest_df.select("reading.*"), POLL)

    def _apply(self, batch_df: DataFrame) -> None:
        existing_df = derive(
            self.tables.snapshot("latest_readings", POLL), is_old="true"
        )
        combined_df = derive(batch_df, is_old="false").unionByName(existing_df)
        upserted_df = first_per_key(combined_df, INTERFACE_KEYS, ["is_old"]).drop(
            "is_old"
        )
        self.tables.replace("latest_readings", upserted_df)
