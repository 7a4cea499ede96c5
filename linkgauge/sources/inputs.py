"""Read input tables, each stored as a ``NAME.parquet`` file or folder in one data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkgauge.schemas import INPUT_TABLES
from linkgauge.sources import filesystem

# By default a file stream silently skips files a week older than the newest it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

# A poll takes over ten times as much space in a sort as in Parquet, so Spark's default 128 MB
# partition would need gigabytes of memory. This size holds about a million polls.
TASK_BYTES = 16 * 2**20

# CSV is about seven times the Parquet size. Up to this size, uncompressed files are more convenient.
GZIP_THRESHOLD_BYTES = 2**20

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. Reading ``if_polls`` also applies ``tune_partitioning`` to the session."""
    path = f"{data_dir}/{table}.parquet"
    if table == "if_polls":
        tune_partitioning(spark, path)
    return spark.read.schema(INPUT_TABLES[table]).parquet(path)


def should_gzip(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether an input table is large enough that its CSV output should be compressed."""
    return (
        filesystem.total_size(spark, f"{data_dir}/{table}.parquet")
        > GZIP_THRESHOLD_BYTES
    )


def tune_partitioning(spark: SparkSession, polls: str) -> None:
    """Configure more partitions, not larger ones, for a large feed. ``polls`` is a path or glob.

    Spark sizes partitions at execution time using only session settings, so these changes are
    not reverted. Existing finer-grained settings are kept, and a small feed changes nothing.
    """
    input_bytes = filesystem.total_size(spark, polls)
    if input_bytes <= TASK_BYTES:
        return
    for conf_key in _PARTITION_SIZE_CONFS:
        if filesystem.parse_size(spark, spark.conf.get(conf_key)) > TASK_BYTES:
            spark.conf.set(conf_key, TASK_BYTES)
    # A post-shuffle task may hold several sorts in memory, so halve its partition size.
    num_partitions = 2 * input_bytes // TASK_BYTES
    if num_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, num_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or default_partitions)


def input_pattern(data_dir: str, table: str) -> str:
    """Return a glob for the table. File streams accept a glob or a folder, but not a single file."""
    return f"{data_dir}/{{{table}.parquet}}"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
