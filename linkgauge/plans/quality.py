"""Data quality queries for the feed, the inventory and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkgauge.jobs.intake import quarantine_polls
from linkgauge.marts import open_marts
from linkgauge.operators.cleaning import deduplicate_bronze
from linkgauge.operators.relational import union_all
from linkgauge.operators.skew import Groups
from linkgauge.reports import control, feed, inventory, wraps
from linkgauge.schemas import INTERFACE_KEYS
from linkgauge.sources.inputs import read_input
from linkgauge.sources.scratch import create_scratch_folder
from linkgauge.sources.tables import Tables


def _union_table_reports(**reports: DataFrame) -> DataFrame:
    return union_all(
        report.select(lit(table).alias("table_name"), "*")
        for table, report in reports.items()
    )


def typed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every delivered poll to typed columns; unparseable values become null."""
    return open_marts(spark, data_dir).typed


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and unparseable values in each typed poll column."""
    return feed.parse_failures(open_marts(spark, data_dir).polls)


def poll_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the polls that cannot produce a valid interval, with a rejection reason."""
    tables = Tables(spark, work_dir or create_scratch_folder(spark, "quarantine"))
    return quarantine_polls(tables, read_input(spark, data_dir, "if_polls"))


def dedupe_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts: input minus exact and conflicting duplicates equals output."""
    return feed.dedupe_reconcile(open_marts(spark, data_dir).bronze)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polls whose duplicates have conflicting values."""
    return feed.duplicate_conflicts(open_marts(spark, data_dir).bronze)


def approx_distinct_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct polls and interfaces per delivery day, without building silver."""
    return feed.approx_distinct_polls(open_marts(spark, data_dir).polls)


def late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival latency and count out-of-order polls per device."""
    marts = open_marts(spark, data_dir)
    devices = Groups.measure(marts.polls, ["device_id"])
    return feed.late_polls(deduplicate_bronze(marts.bronze), marts.interfaces, devices)


def whitespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw join keys whose leading or trailing spaces would prevent a match."""
    return _union_table_reports(
        if_master=feed.whitespace_audit(read_input(spark, data_dir, "if_master")),
        if_polls=feed.whitespace_audit(read_input(spark, data_dir, "if_polls")),
    )


def unmatched_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the interfaces that appear only in the polls or only in the inventory."""
    marts = open_marts(spark, data_dir)
    return inventory.unmatched_interfaces(marts.silver, marts.dimension)


def speed_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ports whose reported speed differs from their rated speed."""
    marts = open_marts(spark, data_dir)
    return inventory.speed_mismatch(marts.silver, marts.dimension)


def port_plan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inventory row with the standard speed and role of its port."""
    return inventory.check_port_plan(open_marts(spark, data_dir).dimension)


def format_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inventory interface an alias for reports that must not show real names."""
    return inventory.interface_aliases(open_marts(spark, data_dir).dimension)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the gold, silver and dimension tables side by side."""
    marts = open_marts(spark, data_dir, store_silver=True)
    return control.row_counts(g=marts.gold, s=marts.silver, d=marts.dimension)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each mart for duplicates on its expected unique key."""
    marts = open_marts(spark, data_dir, store_silver=True)
    return _union_table_reports(
        dim_interface=control.key_uniqueness(marts.dimension, INTERFACE_KEYS),
        silver_poll=control.key_uniqueness(marts.silver, [*INTERFACE_KEYS, "poll_ts"]),
        gold_iface_interval=control.key_uniqueness(
            marts.gold, [*INTERFACE_KEYS, "bucket_start"]
        ),
    )


def gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold into a single row of control totals."""
    marts = open_marts(spark, data_dir)
    return control.gold_totals(marts.gold, marts.interval_s)


def delta_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative counter deltas in silver, split into wraps and reboots."""
    marts = open_marts(spark, data_dir)
    return control.delta_evidence(marts.silver, marts.interfaces)


def gold_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold's wrap and reboot counts with the peak report computed from silver."""
    marts = open_marts(spark, data_dir, store_silver=True)
    peaks = wraps.interface_peaks(marts.silver, marts.dimension, marts.interfaces)
    return control.cross_check(marts.gold, peaks)
