"""Bronze layer: raw string records with ingestion metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkgauge.functions.expressions import derive, quoted
from linkgauge.functions.text import row_hash
from linkgauge.schemas import POLL


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert empty strings to null, which is the only change a CSV round trip makes."""
    return derive(df, **{name: f"nullif({quoted(name)}, '')" for name in columns})


def add_row_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("_row_hash", row_hash(columns))


def add_provenance(file_df: DataFrame) -> DataFrame:
    """Add each row's source file path and a single ingestion timestamp for the whole query."""
    return derive(
        file_df, _source_file="_metadata.file_path", _ingested_at="current_timestamp()"
    )


def to_bronze_polls(raw_polls: DataFrame) -> DataFrame:
    """Apply bronze null normalization and row hashing to polls supplied as a table."""
    return add_row_hash(blank_to_null(raw_polls, POLL.names), POLL.names)
