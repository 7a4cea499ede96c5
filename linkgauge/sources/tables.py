"""Parquet table storage, with full overwrites and incremental batch commits."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from linkgauge.functions.clock import POLL_INTERVAL_S
from linkgauge.functions.counters import COUNTER32_MODULUS
from linkgauge.schemas import DATE, LONG, MARTS, STRING, build_schema
from linkgauge.sources import filesystem
from linkgauge.sources.inputs import create_small_dataframe
from linkgauge.sources.scratch import table_writer


@dataclass(frozen=True)
class Tables:
    """Tables under one directory, registered in the catalog if ``database`` is set.

    Multiple runs can share the directory: ``run_name`` is appended to table names as a suffix.
    ``names`` overrides the physical name of individual tables. ``interval_s`` and ``modulus``
    are the polling interval and counter modulus, which every report on the tables requires.
    """

    spark: SparkSession
    folder: str
    database: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)
    run_name: str | None = None
    interval_s: int = POLL_INTERVAL_S
    modulus: int = COUNTER32_MODULUS

    @classmethod
    def open(
        cls, spark: SparkSession, base_dir: str, run_name: str | None = None
    ) -> Tables:
        """Open a run's tables using its saved table names and settings."""
        settings = filesystem.read_json(
            spark, cls(spark, base_dir, run_name=run_name)._settings_file
        )
        return cls(spark, base_dir, run_name=run_name, **settings)

    @property
    def settings(self) -> dict:
        return {
            "database": self.database,
            "names": dict(self.names),
            "interval_s": self.interval_s,
            "modulus": self.modulus,
        }

    def save_settings(self) -> None:
        filesystem.write_json(
            self.spark, self._settings_file, self.settings, replace=True
        )

    def working(self) -> Tables:
        """Return the staging area for this run's intermediate tables."""
        return Tables(self.spark, f"{self.folder}/working/{self.name('silver_poll')}")

    @property
    def _settings_file(self) -> str:
        return f"{self.path('settings')}.json"

    def name(self, table: str) -> str:
        return self.names.get(
            table, f"{table}_{self.run_name}" if self.run_name else table
        )

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.name(table)}"

    def read(self, table: str) -> DataFrame:
        reader = (
            self.spark.read.schema(MARTS[table]) if table in MARTS else self.spark.read
        )
        return reader.parquet(self.path(table))

    def create_views(self) -> None:
        """Register the three marts as temp views under their logical and physical names."""
        for table in MARTS:
            for name in {table, self.name(table)}:
                self.read(table).createOrReplaceTempView(f"`{name}`")

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        # The catalog would resolve a relative path against the database location.
        path = filesystem.qualify_path(self.spark, self.path(table))
        writer = table_writer(df).mode("overwrite").option("path", path)
        if self.database:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database]
            )
            writer.saveAsTable(f"{self.database}.{self.name(table)}")
        else:
            writer.save()
        return self.spark.read.schema(df.schema).parquet(path)


class BatchTables:
    """Tables committed atomically in sequentially numbered batches. Assumes a single writer.

    Each batch writes to its own directories and becomes visible only when ``commit`` writes its
    commit marker. An interrupted batch stays invisible and is overwritten on retry.

    A *log* is an append-only table. A *snapshot* is fully rewritten by every batch, rotating
    through a fixed set of directories to bound the number of retained versions. The *state* is
    a small JSON object stored in the commit marker.
    """

    SNAPSHOT_FOLDERS = 3

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @property
    def committed(self) -> int:
        """The number of committed batches, which is also the ID of the pending batch.

        Marker IDs are contiguous, so exponential search finds the last without a directory listing.
        """

        def is_uncommitted(batch_id: int) -> bool:
            return not filesystem.exists(self.spark, self._marker(batch_id))

        upper_bound = 1
        while not is_uncommitted(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_uncommitted
        )

    @property
    def state(self) -> dict:
        return filesystem.read_json(self.spark, self._marker(self.committed - 1))

    def commit(self, **state_updates) -> None:
        """Commit the pending batch and merge ``state_updates`` into the state."""
        filesystem.write_json(
            self.spark, self._marker(self.committed), self.state | state_updates
        )

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the pending batch's partition of a log table and read it back."""
        return self._write(f"{table}/batch={self.committed}", df, partition_by)

    def log(self, table: str, schema: StructType) -> DataFrame:
        """Read the committed rows of a log table, including the ``batch`` ID column."""
        return self._log_before(self.committed, table, build_schema(schema, batch=LONG))

    def compact(
        self,
        table: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Compact a log table into fewer files, optionally combining rows with ``merge_fn``.

        The compacted batches' directories are no longer read and can be deleted afterwards.
        """
        num_batches = self.committed
        compacted_tables = self._compacted(table)
        df = self._log_before(num_batches, table, build_schema(schema, batch=LONG))
        if merge_fn:
            df = merge_fn(df).withColumn("batch", lit(num_batches - 1).cast(LONG))
        compacted_tables.replace(
            table, df.hint("rebalance", *partition_by), partition_by
        )
        compacted_tables.commit(batches=num_batches)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the pending batch's version of a snapshot table and read it back."""
        return self._write(
            self._snapshot_folder(table, self.committed), df, partition_by
        )

    def snapshot(self, table: str, schema: StructType) -> DataFrame:
        """Read a snapshot table as of the last committed batch."""
        num_batches = self.committed
        if not num_batches:
            return create_small_dataframe(self.spark, [], schema)
        return self._read(self._snapshot_folder(table, num_batches - 1), schema)

    def _log_before(
        self, end_batch_id: int, table: str, schema: StructType
    ) -> DataFrame:
        compacted_tables = self._compacted(table)
        base_path = f"{self.folder}/{table}"
        paths = (
            f"{base_path}/batch={batch_id}"
            for batch_id in range(
                compacted_tables.state.get("batches", 0), end_batch_id
            )
        )
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        uncompacted_df = _read_partitions(self.spark, base_path, existing_paths, schema)
        return uncompacted_df.unionByName(compacted_tables.snapshot(table, schema))

    def _compacted(self, table: str) -> BatchTables:
        return BatchTables(self.spark, f"{self.folder}/compacted_{table}")

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/commits/{batch_id}"

    def _snapshot_folder(self, table: str, batch_id: int) -> str:
        return f"{table}/version-{batch_id % self.SNAPSHOT_FOLDERS}"

    def _read(self, relative_path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{relative_path}")

    def _write(
        self, relative_path: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        writer = (
            table_writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_by).parquet(f"{self.folder}/{relative_path}")
        return self._read(relative_path, df.schema)


class DayPartitionedTable:
    """A table in ``tables`` partitioned by ``day``. A batch overwrites only the days it changes.

    Each day is double-buffered across two ``side`` directories; the state tracks the active one.
    """

    def __init__(self, tables: BatchTables, name: str, schema: StructType):
        self.tables = tables
        self.name = name
        self.schema = build_schema(schema, day=DATE)
        self.folder = f"{tables.folder}/{name}"

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows for ``days``, or for all days by default."""
        sides = self._sides()
        return self._read(
            sides if days is None else {d: sides[d] for d in days if d in sides}
        )

    def replace(self, days: Sequence[str], df: DataFrame) -> tuple[DataFrame, dict]:
        """Stage new partitions for ``days``. Return the written rows and the state to commit."""
        active_sides = self._sides()
        staging_sides = {day: 1 - active_sides.get(day, 1) for day in days}
        is_side_one = (
            col("day").cast("string").isin([day for day in days if staging_sides[day]])
        )
        writer = table_writer(df.withColumn("side", is_side_one.cast("int"))).mode(
            "overwrite"
        )
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "side", "day"
        )
        writer.parquet(self.folder)
        return self._read(staging_sides), {self.name: active_sides | staging_sides}

    def fill(self, df: DataFrame) -> dict:
        """Load all days in ``df`` into an empty table and return the state to commit."""
        side_path = f"{self.folder}/side=0"
        writer = (
            table_writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy("day").parquet(side_path)
        stored_df = self.tables.spark.read.schema(self.schema).parquet(side_path)
        return {self.name: dict.fromkeys(collect_distinct_days(stored_df), 0)}

    def _sides(self) -> dict[str, int]:
        return self.tables.state.get(self.name, {})

    def _read(self, sides: Mapping[str, int]) -> DataFrame:
        paths = [f"{self.folder}/side={side}/day={day}" for day, side in sides.items()]
        return _read_partitions(self.tables.spark, self.folder, paths, self.schema)


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect distinct ``day`` values. The result is bounded by the date range, not row count."""
    return [day for (day,) in df.select(col("day").cast("string")).distinct().collect()]


class BucketedKeyTable:
    """A table in ``tables`` that stores a hash-bucketed string column, ``key``.

    Joining against it shuffles only the incoming rows, regardless of how many keys are stored.
    Spark reads bucket metadata only from the catalog, so the table is registered while in use.
    """

    def __init__(self, tables: BatchTables, name: str, buckets: int):
        self.tables = tables
        self.spark = tables.spark
        self.folder = filesystem.qualify_path(self.spark, f"{tables.folder}/{name}")
        self.buckets = buckets

    def append(self, df: DataFrame) -> None:
        """Write the pending batch's keys."""
        writer = table_writer(df.select("key").repartition(self.buckets, "key"))
        writer = writer.bucketBy(self.buckets, "key").sortBy("key").mode("overwrite")
        with self._catalog_name() as name:
            writer.saveAsTable(
                name, path=f"{self.folder}/batch={self.tables.committed}"
            )

    @contextmanager
    def lacking(self, df: DataFrame) -> Iterator[DataFrame]:
        """Anti-join ``df`` against the committed keys. Use the result inside the ``with`` block."""
        num_batches = self.tables.committed
        if not num_batches:
            yield df
            return
        with self._catalog_name() as name:
            location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"""CREATE TABLE {name} ({build_schema(key=STRING, batch=LONG).toDDL()}) USING parquet
                PARTITIONED BY (batch) CLUSTERED BY (key) INTO {self.buckets} BUCKETS
                LOCATION '{location}'"""
            )
            self.spark.catalog.recoverPartitions(name)
            committed_keys_df = self.spark.table(name).where(f"batch < {num_batches}")
            # Force a sort-merge join: sorted keys compress so well that Spark would broadcast millions.
            yield df.join(committed_keys_df.hint("merge"), "key", "anti")

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        name = f"linkgauge_keys_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _read_partitions(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*schema.names)
    )
