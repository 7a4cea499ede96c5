"""Read and write CSV folders with headers, using one dialect that round-trips text exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# RFC 4180 quoting, with no whitespace trimming on read or write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A file with a line break inside a quoted value is not splittable, so cap the file size on write.
RECORDS_PER_FILE = 1_000_000

# Short matches among the digits of counters cost more than they save. The FILTERED strategy skips
# them, and level 4 is the fastest compression level at which it applies.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "zlib.compress.strategy": "FILTERED",
}

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NULL_TOKEN = "NULL"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer configured with the shared dialect."""
    return df.write.format("csv").options(
        **_DIALECT, timestampNTZFormat=TIME_FORMAT, maxRecordsPerFile=RECORDS_PER_FILE
    )


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    partition_by: Sequence[str] = (),
    gzip: bool = False,
) -> None:
    """Overwrite the folder ``path`` with ``df``. This module's readers also accept gzip output."""
    writer = csv_writer(df).options(header=header, partitionOverwriteMode="static")
    if gzip:
        writer = writer.options(**_GZIP)
    writer.mode("overwrite").partitionBy(*partition_by).save(path)


def is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether each line is one complete record, so that files can be split across tasks.

    A whitespace-only line also prevents splitting, because the line-based reader would skip it.
    """
    line = col("value")
    is_incomplete = line.contains('"') & ~line.rlike(_RECORD_PATTERN)
    is_whitespace_only = (line < "!") & line.rlike(r"\A[\x00-\x20]+\z")
    return spark.read.text(path).where(is_incomplete | is_whitespace_only).count() == 0


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read all records, including ragged ones. Without a schema, the header defines string columns.

    The job fails if a file's header has different column names or a different column order.
    Set ``splittable`` for files that pass ``is_splittable``.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=not splittable, enforceSchema=False
    )
    return reader.csv(path, schema=schema)


def count_records(spark: SparkSession, path: str) -> int:
    """Count the CSV records at ``path``, excluding headers. A multiline record counts once."""
    reader = spark.read.options(**_DIALECT, multiLine=not is_splittable(spark, path))
    return reader.csv(path, schema="first_field string").count()


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_token: str = "",
    splittable: bool = False,
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position and failing on any malformed record.

    Empty fields and fields equal to ``null_token`` are null, quoted or not.
    """
    reader = spark.read.options(**_DIALECT, multiLine=not splittable, mode="FAILFAST")
    return reader.csv(path, schema=schema, nullValue=null_token, emptyValue=null_token)
