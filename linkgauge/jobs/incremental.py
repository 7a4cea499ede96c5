"""Incrementally update the silver, gold and dimension tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, expr, inline, struct

from linkgauge.functions.clock import POLL_INTERVAL_S
from linkgauge.functions.counters import COUNTER32_MODULUS
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.jobs.parallel import run_concurrently
from linkgauge.operators.cleaning import DEDUP_KEY, deduplicate_polls
from linkgauge.operators.edits import EDIT_SCHEMA, merge_edits, get_valid_edits
from linkgauge.operators.intervals import (
    POLL_ORDER,
    build_gold,
    classify,
    add_counter_deltas,
)
from linkgauge.operators.landing import to_bronze_polls
from linkgauge.operators.relational import join_null_safe, coalesce_to_cores, union_all
from linkgauge.operators.series import Series
from linkgauge.operators.skew import Groups
from linkgauge.schemas import (
    DATE,
    DIMENSION,
    GOLD,
    INTERFACE_KEYS,
    LONG,
    POLL,
    STRING,
    build_schema,
)
from linkgauge.sources.inputs import get_shuffle_partitions, create_small_dataframe
from linkgauge.sources.scratch import materialize
from linkgauge.sources.tables import (
    BatchTables,
    DayPartitionedTable,
    BucketedKeyTable,
    collect_distinct_days,
)

DATED_POLL_SCHEMA = build_schema(POLL, day=DATE)
MERGE_STATS_SCHEMA = build_schema(
    batch_date=DATE, rows_read=LONG, inserted=LONG, ignored=LONG, silver_rows=LONG
)

_INTERFACE_DAY = (*INTERFACE_KEYS, "day")


class IncrementalSilver:
    """A persisted silver table updated by merging daily batches of polls.

    Poll ids are also stored in a hash-bucketed table, so a merge shuffles only the incoming polls.
    The first merge fixes the number of ``buckets``, which defaults to the shuffle partition count.
    """

    def __init__(self, spark: SparkSession, table_dir: str, buckets: int | None = None):
        self.spark = spark
        self.tables = BatchTables(spark, table_dir)
        buckets = buckets or get_shuffle_partitions(spark)
        self.ids = BucketedKeyTable(
            self.tables, "poll_ids", self.tables.state.get("buckets", buckets)
        )

    def silver(self) -> DataFrame:
        return self.tables.log("silver_poll", DATED_POLL_SCHEMA).select(*POLL.names)

    def merges(self) -> DataFrame:
        """Return one row of merge statistics per batch date, even if it was merged repeatedly."""
        rows, silver_rows = [], 0
        for day, stats in sorted(self.tables.state.get("merges", {}).items()):
            rows_read = stats["rows_read"]
            inserted_count = stats["inserted"]
            silver_rows += inserted_count
            rows.append(
                (
                    date.fromisoformat(day),
                    rows_read,
                    inserted_count,
                    rows_read - inserted_count,
                    silver_rows,
                )
            )
        return create_small_dataframe(self.spark, rows, MERGE_STATS_SCHEMA)

    def catch_up(self, received_polls: DataFrame) -> None:
        """Merge each daily batch that is new or has changed since its last merge, oldest first.

        ``received_polls`` must contain all rows received so far for each day it covers.
        Older days may be omitted.
        """
        merges = self.tables.state.get("merges", {})
        batch_date = col("batch_date")
        dated_polls = derive(
            received_polls, batch_date="CAST(date(received_at) AS STRING)"
        )
        digest_expr = (
            "concat(count(*), ':', sum(CAST(xxhash64(poll_id) AS DECIMAL(20))))"
        )
        daily_stats = dated_polls.groupBy(batch_date).agg(
            *alias_columns(rows_read="count(*)", digest=digest_expr)
        )
        pending_batches = {
            day: {"rows_read": rows_read, "digest": digest}
            for day, rows_read, digest in sorted(daily_stats.collect())
            if merges.get(day, {}).get("digest") != digest
        }
        if not pending_batches:
            return
        backlog = materialize(
            dated_polls.where(batch_date.isin(*pending_batches)),
            partition_by=["batch_date"],
        )
        for day, stats in pending_batches.items():
            bronze_polls = derive(
                to_bronze_polls(backlog.where(batch_date == day)), key=DEDUP_KEY
            )
            inserted_count, state = self._write_new(
                deduplicate_polls(bronze_polls, "key")
            )
            merges[day] = stats | {
                "inserted": inserted_count + merges.get(day, {}).get("inserted", 0)
            }
            self.tables.commit(merges=merges, **state)

    def insert(self, polls: DataFrame) -> int:
        """Merge typed polls, which must be unique by id, and return the number inserted."""
        inserted_count, state = self._write_new(derive(polls, key=DEDUP_KEY))
        if inserted_count:
            self.tables.commit(**state)
        return inserted_count

    @contextmanager
    def lacking(self, polls: DataFrame) -> Iterator[DataFrame]:
        """Yield rows whose ``poll_id`` is not yet stored. Use only inside the ``with`` block."""
        with self.ids.lacking(derive(polls, key=DEDUP_KEY)) as new_polls:
            yield new_polls.drop("key")

    def compact(self) -> None:
        """Compact the small files that late-arriving polls create in silver's day partitions."""
        self.tables.compact("silver_poll", DATED_POLL_SCHEMA, partition_by=["day"])

    def _write_new(self, polls: DataFrame) -> tuple[int, dict]:
        """Write new polls to the uncommitted batch. Return their count and the state to commit.

        Polls already deduplicated on ``key`` join to the stored ids without another shuffle.
        """
        with self.ids.lacking(polls) as unmatched_polls:
            dated_polls = derive(
                unmatched_polls.select(*POLL.names), day="date(poll_ts)"
            )
            new_polls = self.tables.append("silver_poll", dated_polls, ["day"])
        inserted_count, _, state = run_concurrently(
            self.spark,
            new_polls.count,
            partial(self.ids.append, derive(new_polls, key=DEDUP_KEY)),
            partial(self._propagate, new_polls),
        )
        return inserted_count, state | {"buckets": self.ids.buckets}

    def _propagate(self, new_polls: DataFrame) -> dict:
        """Hook to write downstream tables that commit with ``new_polls`` and return their state."""
        return {}


class IncrementalGold(IncrementalSilver):
    """An incremental silver table with a gold table kept in sync.

    Each interval is keyed by its end poll and partitioned by that poll's day. A new poll adds
    one interval, and a late-arriving poll also updates the next one. Only those intervals are
    computed and only their partitions are rewritten, so reading gold is a plain scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        dimension: DataFrame,
        modulus: int = COUNTER32_MODULUS,
        interval_s: int = POLL_INTERVAL_S,
        buckets: int | None = None,
    ):
        super().__init__(spark, table_dir, buckets)
        self.dimension = dimension
        self.classify = partial(classify, modulus=modulus, interval_s=interval_s)
        self.intervals = DayPartitionedTable(
            self.tables, "gold_iface_interval", build_schema(GOLD, poll_id=STRING)
        )

    def gold(self) -> DataFrame:
        return self.intervals.read().select(*GOLD.names)

    def compact(self) -> None:
        super().compact()
        self.tables.compact("day_edges", DATED_POLL_SCHEMA, _get_daily_boundary_polls)

    def _propagate(self, new_polls: DataFrame) -> dict:
        timestamped_polls = new_polls.where("day IS NOT NULL")
        time_ranges = self.tables.replace(
            "new_spans", _get_daily_time_ranges(timestamped_polls)
        )
        boundary_polls = _join_time_ranges(timestamped_polls, time_ranges).where(
            "poll_ts IN (first_ts, last_ts)"
        )
        state, _ = run_concurrently(
            self.spark,
            lambda: self._write_intervals(timestamped_polls, time_ranges),
            lambda: self.tables.append(
                "day_edges", _get_daily_boundary_polls(boundary_polls)
            ),
        )
        return state

    def _write_intervals(self, new_polls: DataFrame, time_ranges: DataFrame) -> dict:
        polls = derive(new_polls, is_new="true")
        if not self.tables.committed:
            # The initial load has no existing intervals to update, so skip materialization.
            return self.intervals.fill(self._gold_rows(_get_changed_pairs(polls)))
        existing_polls = derive(
            materialize(self._neighbours(time_ranges)), is_new="false"
        )
        pairs = _get_changed_pairs(union_all([polls, existing_polls]))
        changed_pairs = pairs.store(
            "bucket_start", "raw_in", "raw_out", "up_d", "day", "is_new"
        )
        days = collect_distinct_days(changed_pairs.rows)
        # Materialize the ids so Spark knows this side is small and joins without shuffling gold.
        updated_ids = materialize(
            changed_pairs.rows.where("NOT is_new").select("poll_id")
        )
        unchanged_intervals = join_null_safe(
            self.intervals.read(days), updated_ids, ["poll_id"], "anti"
        )
        _, state = self.intervals.replace(
            days, unchanged_intervals.unionByName(self._gold_rows(changed_pairs))
        )
        return state

    def _gold_rows(self, pairs: Series) -> DataFrame:
        return build_gold(self.classify(pairs), self.dimension, "poll_id", "day")

    def _neighbours(self, time_ranges: DataFrame) -> DataFrame:
        """Return the distinct existing polls that may directly precede or follow a new poll.

        A candidate is within the time range of its day's new polls, is the nearest poll outside
        that range, or is the first or last poll of its day. Only silver partitions that received
        new polls are therefore scanned, regardless of how old the adjacent poll is.
        """
        is_affected_day = (
            col("day").cast("string").isin(collect_distinct_days(time_ranges))
        )
        same_day_polls = self.tables.log("silver_poll", DATED_POLL_SCHEMA).where(
            is_affected_day
        )
        expanded_ranges = materialize(_expand_time_ranges(time_ranges, same_day_polls))
        is_in_range = expr("(poll_ts BETWEEN first_ts AND last_ts) IS TRUE")
        in_range_polls = _join_time_ranges(same_day_polls, expanded_ranges).where(
            is_in_range
        )
        boundary_polls = self.tables.log("day_edges", DATED_POLL_SCHEMA)
        out_of_range_polls = join_null_safe(
            boundary_polls, expanded_ranges, _INTERFACE_DAY, "left"
        ).where(~is_in_range)
        return union_all(
            polls.select(*DATED_POLL_SCHEMA.names)
            for polls in (in_range_polls, out_of_range_polls)
        )


def _get_changed_pairs(polls: DataFrame) -> Series:
    """Return pairs of consecutive ``polls`` where at least one has ``is_new`` set."""
    interfaces = Groups.of_stored(coalesce_to_cores(polls), INTERFACE_KEYS)
    pairs = add_counter_deltas(
        Series.of(polls, interfaces, POLL_ORDER).previous(follows_new="is_new")
    )
    return pairs.where("bucket_start IS NOT NULL AND (is_new OR follows_new)")


def _get_daily_time_ranges(polls: DataFrame) -> DataFrame:
    """Return the min and max timestamp of the materialized ``polls`` per interface and day."""
    bounds = alias_columns(first_ts="min(poll_ts)", last_ts="max(poll_ts)")
    return coalesce_to_cores(polls).groupBy(*_INTERFACE_DAY).agg(*bounds)


def _join_time_ranges(polls: DataFrame, time_ranges: DataFrame) -> DataFrame:
    """Inner join ``polls`` to ``time_ranges`` on interface and day, using null-safe equality."""
    return join_null_safe(polls, time_ranges, _INTERFACE_DAY, "inner")


def _expand_time_ranges(time_ranges: DataFrame, polls: DataFrame) -> DataFrame:
    """Extend each time range to the nearest existing poll on either side.

    Ranges with no ``polls`` for their interface and day are dropped.
    """
    bounds = alias_columns(
        first_ts="ifnull(max(poll_ts) FILTER (WHERE poll_ts < first_ts), min(first_ts))",
        last_ts="ifnull(min(poll_ts) FILTER (WHERE poll_ts > last_ts), max(last_ts))",
    )
    return (
        _join_time_ranges(coalesce_to_cores(polls), time_ranges)
        .groupBy(*_INTERFACE_DAY)
        .agg(*bounds)
    )


def _get_daily_boundary_polls(polls: DataFrame) -> DataFrame:
    """Return the first and last poll per interface and day. Timestamps must be non-null."""
    value_cols = [
        name for name in POLL.names if name not in (*_INTERFACE_DAY, *POLL_ORDER)
    ]
    poll_struct = struct(*POLL_ORDER, *value_cols)
    boundaries = array_distinct(array(F.min(poll_struct), F.max(poll_struct))).alias(
        "edges"
    )
    daily_boundaries = polls.groupBy(*_INTERFACE_DAY).agg(boundaries)
    return daily_boundaries.select(*_INTERFACE_DAY, inline("edges"))


class IncrementalDimension:
    """A dimension table seeded from ``base`` that accepts out-of-order inventory changes."""

    def __init__(self, spark: SparkSession, table_dir: str, base: DataFrame):
        self.tables = BatchTables(spark, table_dir)
        self.base = base

    def read(self) -> DataFrame:
        active_records = self._current().where("is_delete IS NOT TRUE")
        return active_records.selectExpr(
            *DIMENSION.names, "change_id AS last_change_id"
        )

    def apply(self, changes: DataFrame) -> None:
        self.tables.replace(
            "dim_interface", merge_edits(self._current(), get_valid_edits(changes))
        )
        self.tables.commit()

    def _current(self) -> DataFrame:
        snapshot = self.tables.snapshot("dim_interface", EDIT_SCHEMA)
        if self.tables.committed:
            return snapshot
        return snapshot.unionByName(self.base, allowMissingColumns=True)
