"""Backfill the silver and gold tables with archived polls, without modifying existing polls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkgauge.jobs.checks import Metrics, run_check, enforce_checks
from linkgauge.jobs.incremental import IncrementalSilver
from linkgauge.jobs.uploads import parse_upload_records
from linkgauge.operators.cleaning import cast_columns
from linkgauge.operators.records import line_records
from linkgauge.operators.relational import first_per_key
from linkgauge.schemas import INTERFACE_KEYS, POLL
from linkgauge.sources.scratch import materialize
from linkgauge.sources.tables import Tables

# Archived lines have a null uploaded_at, so they sort before all uploads.
_DEDUP_ORDER = ("uploaded_at", "upload_id", "file_name", "record_no")
_HAS_REQUIRED_FIELDS = " AND ".join(
    f"{name} IS NOT NULL" for name in (*INTERFACE_KEYS, "poll_ts", "poll_id")
)


def parse_archived_polls(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Parse archived lines and valid uploads into typed polls with source metadata."""
    line_polls = cast_columns(line_records(lines, POLL, "line_no"), POLL)
    upload_metadata = uploads.select("upload_id", "file_name", "uploaded_at")
    upload_polls = (
        parse_upload_records(uploads, "polls")
        .drop("is_valid")
        .join(upload_metadata, "upload_id")
    )
    line_polls = line_polls.withColumnRenamed("line_no", "record_no")
    return line_polls.unionByName(upload_polls, allowMissingColumns=True)


def backfill(
    table: IncrementalSilver, archived_polls: DataFrame, quarantine: Tables
) -> Metrics:
    """Insert the first occurrence of each poll missing from ``table`` and reconcile row counts.

    Polls with a null key or timestamp go to ``archived_polls_set_aside`` in ``quarantine``.
    """
    archived_polls = materialize(archived_polls)
    valid_polls = archived_polls.where(_HAS_REQUIRED_FIELDS)
    invalid_polls = archived_polls.where(f"NOT ({_HAS_REQUIRED_FIELDS})")
    quarantined_polls = quarantine.replace("archived_polls_set_aside", invalid_polls)
    # Count independently of the insert so the reconciliation check can detect a mismatch.
    with table.lacking(valid_polls.groupBy("poll_id").count()) as new_ids:
        ignored_count = valid_polls.count() - new_ids.count()
    inserted_count = table.insert(first_per_key(valid_polls, ["poll_id"], _DEDUP_ORDER))
    metrics = {
        "inserted": inserted_count,
        "ignored": ignored_count,
        "set_aside": quarantined_polls.count(),
    }
    enforce_checks(
        run_check(
            "archived polls accounted for",
            sum(metrics.values()),
            "=",
            archived_polls.count(),
        )
    )
    return metrics
