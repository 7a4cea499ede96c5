"""Data quality reports for the poll feed: malformed values, duplicates and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct, unhex
from pyspark.sql.types import StructType

from linkgauge.functions.clock import seconds_between
from linkgauge.functions.expressions import alias_columns
from linkgauge.functions.parsing import parse
from linkgauge.functions.text import is_padded
from linkgauge.operators.cleaning import cast_columns, get_non_string_fields
from linkgauge.operators.landing import blank_to_null
from linkgauge.operators.quantiles import aggregate_quantiles, median
from linkgauge.operators.relational import first_per_key, join_null_safe
from linkgauge.operators.series import Series, greatest
from linkgauge.operators.skew import Groups
from linkgauge.schemas import INTERFACE_KEYS, POLL
from linkgauge.sources.scratch import materialize

# 2^15 HyperLogLog registers give the distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def parse_failures(text: DataFrame, schema: StructType = POLL) -> DataFrame:
    """Count the missing and unparseable values of each non-string column in a single scan."""
    column_profiles = [
        struct(
            *alias_columns(
                column_name=lit(field.name),
                row_count="count(*)",
                present=count(field.name),
                parsed=count(parse(field.name, field.dataType)),
            )
        )
        for field in get_non_string_fields(schema)
    ]
    return (
        text.agg(array(*column_profiles).alias("profiles"))
        .select(inline("profiles"))
        .select(
            "column_name",
            "row_count",
            *alias_columns(
                missing="row_count - present",
                unparseable="present - parsed",
                nulls_after="row_count - parsed",
            ),
        )
    )


def add_quarantine_reason(raw_polls: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each row fails, or null if valid."""
    normalized_df = blank_to_null(
        raw_polls.withColumn("given", struct(*raw_polls.columns)), POLL.names
    )
    reason_expr = """CASE
        WHEN poll_id IS NULL OR device_id IS NULL OR interface_id IS NULL THEN 'missing_key'
        WHEN poll_ts IS NULL THEN 'bad_time'
        WHEN (in_octets >= 0 AND out_octets >= 0) IS NOT TRUE THEN 'bad_counter'
        WHEN (sys_uptime_s >= 0) IS NOT TRUE THEN 'bad_uptime'
    END"""
    return cast_columns(normalized_df, POLL).select(
        "given.*", *alias_columns(reason=reason_expr)
    )


def whitespace_audit(df: DataFrame, names: Sequence[str] = INTERFACE_KEYS) -> DataFrame:
    """Report the distinct values with leading or trailing spaces in the named columns."""
    unpivoted_df = df.where(is_padded(*names)).unpivot(
        [], list(names), "column_name", "raw_value"
    )
    return (
        unpivoted_df.where(is_padded("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            *alias_columns(
                raw_length="length(raw_value)",
                trimmed_length="length(trim(raw_value))",
                row_count="count(*)",
            )
        )
    )


def dedupe_reconcile(polls: DataFrame) -> DataFrame:
    """Reconcile row counts across silver deduplication, by exact and conflicting duplicates."""
    version_counts = polls.groupBy(*POLL.names).agg(*alias_columns(copies="count(*)"))
    poll_counts = version_counts.groupBy("poll_id").agg(
        *alias_columns(copies="sum(copies)", versions="count(*)")
    )
    return poll_counts.agg(
        *alias_columns(
            rows_in="zeroifnull(sum(copies))",
            duplicates="zeroifnull(sum(copies - 1))",
            exact_copies="zeroifnull(sum(copies - versions))",
            differing_copies="zeroifnull(sum(versions - 1))",
            rows_out="count(*)",
        )
    )


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Report polls with conflicting duplicates, including the hash of the row kept in silver."""
    versions = bronze.groupBy("poll_id", unhex("_row_hash").alias("digest")).agg(
        *alias_columns(
            copies="count(*)",
            first_seen="min(received_at)",
            last_seen="max(received_at)",
        )
    )
    return (
        versions.groupBy("poll_id")
        .agg(
            *alias_columns(
                copies="sum(copies)",
                versions="count(*)",
                first_received_at="min(first_seen)",
                last_received_at="max(last_seen)",
                kept_hash="lower(hex(min(struct(first_seen, digest)).digest))",
            )
        )
        .where("versions > 1")
    )


def file_provenance(bronze: DataFrame) -> DataFrame:
    """Summarize the rows in each source file and count how many reached silver.

    The feed is hashed and parsed once. Each aggregation then shuffles only the columns it needs.
    """
    parsed_df = materialize(
        cast_columns(bronze, POLL).selectExpr(
            "source_file",
            "poll_id",
            "received_at",
            "poll_ts",
            "unhex(_row_hash) AS digest",
        )
    )
    base_stats = parsed_df.groupBy("source_file").agg(
        *alias_columns(
            first_received_at="min(received_at)",
            row_count="count(*)",
            min_poll_ts="min(poll_ts)",
            max_poll_ts="max(poll_ts)",
        )
    )
    distinct_counts = parsed_df.groupBy("source_file").agg(
        *alias_columns(distinct_rows="count(DISTINCT digest)")
    )
    file_stats = join_null_safe(base_stats, distinct_counts, ["source_file"], "inner")
    deduplicated_df = first_per_key(
        parsed_df, ["poll_id"], ["received_at", "digest", "source_file"]
    )
    retained_counts = deduplicated_df.groupBy("source_file").agg(
        *alias_columns(kept="count(*)")
    )
    return file_stats.join(retained_counts, "source_file", "left").selectExpr(
        "source_file",
        "first_received_at",
        "row_count",
        "distinct_rows",
        "zeroifnull(kept) AS rows_kept",
        "min_poll_ts",
        "max_poll_ts",
    )


def late_polls(
    deduplicated_df: DataFrame, interfaces: Groups, devices: Groups
) -> DataFrame:
    """Report arrival delays and out-of-order polls per device in ``deduplicate_bronze`` output."""
    timestamped_df = deduplicated_df.where("poll_ts IS NOT NULL").select(
        *INTERFACE_KEYS, "received_at", "poll_ts"
    )
    arrivals = Series.of(timestamped_df, interfaces, ["received_at", "poll_ts"])
    delays = arrivals.running(newest=greatest("poll_ts")).rows.select(
        "device_id",
        *alias_columns(
            overtaken="newest > poll_ts",
            delay_s=seconds_between("poll_ts", "received_at"),
        ),
    )
    aggregations = alias_columns(
        polls="count(*)", out_of_order="count_if(overtaken)", max_delay_s="max(delay_s)"
    )
    return aggregate_quantiles(
        delays, devices, ["device_id"], aggregations, median_delay_s=median("delay_s")
    ).select("device_id", "polls", "out_of_order", "median_delay_s", "max_delay_s")


def approx_distinct_polls(polls: DataFrame) -> DataFrame:
    """Estimate distinct polls and interfaces per delivery day; a null day is the grand total.

    The grand total merges the daily sketches instead of rescanning the polls.
    """
    interface_hash = (
        "nvl2(device_id || interface_id, xxhash64(device_id, interface_id), NULL)"
    )
    daily_sketches = polls.groupBy(*alias_columns(day="date(received_at)")).agg(
        *alias_columns(
            day_rows="count(*)",
            poll_sketch=f"hll_sketch_agg(poll_id, {_SKETCH_BITS})",
            interface_sketch=f"hll_sketch_agg({interface_hash}, {_SKETCH_BITS})",
        )
    )
    return daily_sketches.rollup("day").agg(
        *alias_columns(
            row_count="sum(day_rows)",
            polls="hll_sketch_estimate(hll_union_agg(poll_sketch))",
            interfaces="hll_sketch_estimate(hll_union_agg(interface_sketch))",
        )
    )
