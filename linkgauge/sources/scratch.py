"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linkgauge.sources import filesystem

# Parquet v2 delta-encodes timestamps, counters and ids. Unlike Snappy, Zstandard also
# compresses non-repeating text, such as digits and hexadecimal hashes.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active ``released_shuffles`` blocks and the original config value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with encoding and compression tuned for poll data."""
    return rows.write.format("parquet").options(**_PARQUET_OPTIONS)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted when the Spark application exits."""
    return filesystem.create_temporary_folder(
        spark, _shared_root(spark), f"linkgauge-{label}"
    )


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), dense: bool = True
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    The result is written as Parquet so downstream reads get column pruning and accurate size
    statistics. If ``dense`` is false, the session's default compression applies.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    writer = table_writer(rows) if dense else rows.write
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as the action finishes.

    Otherwise they remain until the driver runs garbage collection, and a job with many stages
    needs disk space for all of them at once. Blocks may overlap across threads.
    """
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, without truncating the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
