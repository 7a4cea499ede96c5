"""Helpers for creating and running file-based streaming queries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linkgauge.schemas import DELIVERED_POLL
from linkgauge.sources.inputs import ALL_FILES_OPTIONS, tune_partitioning

_PROGRESS_EVERY_S = 5


class Progress(NamedTuple):
    """The number of micro-batches and input rows processed by a run.

    Only files unseen by earlier runs trigger a batch, so zero batches means no new files.
    """

    batches: int
    rows: int


def read_poll_stream(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw polls from Parquet files in ``input_path`` (a directory or glob), oldest file first.

    If ``files_per_batch`` is not set, each micro-batch reads all available files.
    """
    tune_partitioning(spark, input_path)
    reader = spark.readStream.schema(DELIVERED_POLL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(**ALL_FILES_OPTIONS).parquet(input_path)


def append_to_table(stream_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Return a writer for Spark's Parquet file sink, which provides exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", output_dir)


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None = None
) -> Progress:
    """Process all available data and stop.

    If ``trigger_interval`` is set (e.g. '1 minute'), keep running until stopped instead.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    # Spark retains only recent progress updates, so collect them while the query runs.
    rows_by_batch, terminated = {}, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_EVERY_S)
            updates = (
                progress
                for progress in query.recentProgress
                if "addBatch" in progress.durationMs
            )
            rows_by_batch |= {
                progress.batchId: progress.numInputRows for progress in updates
            }
    finally:
        query.stop()
    return Progress(len(rows_by_batch), sum(rows_by_batch.values()))
