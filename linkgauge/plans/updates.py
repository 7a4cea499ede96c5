"""Tables maintained incrementally by daily merges or streaming queries.

These streams read the poll table's files and stop once all available files are processed. The
files are unordered, so all pending files go into a single batch, which is sorted by arrival
time. ``linkgauge.streaming`` updates the same tables continuously from an inbox directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkgauge.jobs.backfill import parse_archived_polls, backfill
from linkgauge.jobs.checks import run_check, enforce_checks
from linkgauge.jobs.incremental import (
    IncrementalDimension,
    IncrementalGold,
    IncrementalSilver,
)
from linkgauge.jobs.retention import TieredGoldHistory
from linkgauge.jobs.uploads import UploadLoader
from linkgauge.marts import Marts, open_marts
from linkgauge.operators.edits import build_dimension_history, get_valid_edits
from linkgauge.sources.inputs import input_pattern, read_input
from linkgauge.sources.scratch import materialize, create_scratch_folder
from linkgauge.sources.tables import Tables
from linkgauge.streaming.counters import CongestionAlerts, LiveIntervals
from linkgauge.streaming.ingest import LiveBronze, hourly_arrivals
from linkgauge.streaming.live import DeviceHealth, LatestReadings, LiveSilver, LiveTable
from linkgauge.streaming.runner import read_poll_stream

# Default retention cutoffs: the earliest dates kept at interval and hourly grain, respectively.
INTERVALS_FROM = date(2026, 4, 1)
HOURS_FROM = date(2026, 3, 31)


def _gold_table(marts: Marts, output_dir: str) -> IncrementalGold:
    return IncrementalGold(
        marts.spark, output_dir, marts.dimension, marts.modulus, marts.interval_s
    )


def _read_poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_poll_stream(spark, input_pattern(data_dir, "if_polls"))


def _catch_up_and_read(table: LiveTable, data_dir: str) -> DataFrame:
    table.run(_read_poll_stream(table.spark, data_dir))
    return table.read()


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge each delivery day into a stored silver table, and return the counts per day."""
    table = IncrementalSilver(spark, work_dir or create_scratch_folder(spark, "silver"))
    table.catch_up(read_input(spark, data_dir, "if_polls"))
    return table.merges()


def gold_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update a stored gold table day by day, recomputing intervals split by late-arriving polls."""
    marts = open_marts(spark, data_dir)
    table = _gold_table(marts, work_dir or create_scratch_folder(spark, "gold"))
    table.catch_up(marts.input("if_polls"))
    return table.gold()


def archive_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill stored silver and gold from archived files and uploads, and return gold.

    ``work_dir`` may be shared with ``gold_incremental``. A new one is seeded with the live polls.
    """
    marts = open_marts(spark, data_dir)
    output_dir = work_dir or create_scratch_folder(spark, "backfill")
    table = _gold_table(marts, output_dir)
    if not table.tables.committed:
        table.insert(marts.silver)
    staged = marts.input("stage_files")
    loader = UploadLoader(spark, f"{output_dir}/uploads")
    loader.load(staged)
    loaded = staged.join(
        loader.ledger().where("status = 'loaded'"), "upload_id", "semi"
    )
    backfill(
        table,
        parse_archived_polls(marts.input("poll_lines"), loaded),
        Tables(spark, output_dir),
    )
    return table.gold()


def gold_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    intervals_from: date = INTERVALS_FROM,
    hours_from: date = HOURS_FROM,
) -> DataFrame:
    """Downsample older gold rows into hourly and then daily history, and return all tiers."""
    marts = open_marts(spark, data_dir)
    history = TieredGoldHistory(
        spark, work_dir or create_scratch_folder(spark, "history"), marts.interval_s
    )
    should_materialize = history.tables.committed and not marts.is_stored
    history.admit(materialize(marts.gold) if should_materialize else marts.gold)
    history.age(intervals_from, hours_from)
    return history.read()


def dim_interface_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the inventory edits to a stored dimension table."""
    marts = open_marts(spark, data_dir)
    table = IncrementalDimension(
        spark, work_dir or create_scratch_folder(spark, "dimension"), marts.dimension
    )
    table.apply(marts.input("if_master_changes"))
    return table.read()


def dim_interface_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each interface with its validity period (SCD Type 2)."""
    marts = open_marts(spark, data_dir)
    return build_dimension_history(
        marts.dimension, get_valid_edits(marts.input("if_master_changes"))
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each poll file once, and return ingestion counts per arrival hour."""
    table = LiveBronze(spark, work_dir or create_scratch_folder(spark, "live-bronze"))
    table.run(_read_poll_stream(spark, data_dir))
    enforce_checks(
        run_check(
            "rows landed again",
            table.run(_read_poll_stream(spark, data_dir)).rows,
            "=",
            0,
        ),
        strict=False,
    )
    return hourly_arrivals(table.read())


def stream_poll_dedupe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the poll stream into a live silver table."""
    output_dir = work_dir or create_scratch_folder(spark, "live-silver")
    return _catch_up_and_read(LiveSilver(spark, output_dir), data_dir)


def stream_counter_intervals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build an append-only table of corrected intervals from the poll stream."""
    output_dir = work_dir or create_scratch_folder(spark, "live-intervals")
    return _catch_up_and_read(LiveIntervals(spark, output_dir), data_dir)


def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raise an alert when an interface exceeds 80% utilisation, and clear it on recovery."""
    output_dir = work_dir or create_scratch_folder(spark, "live-alerts")
    dimension = open_marts(spark, data_dir).dimension
    return _catch_up_and_read(CongestionAlerts(spark, output_dir, dimension), data_dir)


def stream_device_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of polls, down ports and unparseable counters per device."""
    output_dir = work_dir or create_scratch_folder(spark, "live-health")
    return _catch_up_and_read(DeviceHealth(spark, output_dir), data_dir)


def stream_latest_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reading per interface, and flag interfaces that stopped reporting."""
    output_dir = work_dir or create_scratch_folder(spark, "live-readings")
    return _catch_up_and_read(LatestReadings(spark, output_dir), data_dir)
