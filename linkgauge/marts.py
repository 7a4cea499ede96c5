"""Bronze, silver and gold layers, derived from input tables or read from stored tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkgauge.functions.clock import POLL_INTERVAL_S
from linkgauge.functions.counters import COUNTER32_MODULUS
from linkgauge.operators.cleaning import build_dimension, build_silver, cast_columns
from linkgauge.operators.intervals import build_gold, build_intervals
from linkgauge.operators.landing import blank_to_null, to_bronze_polls
from linkgauge.operators.relational import coalesce_to_cores
from linkgauge.operators.series import Series
from linkgauge.operators.skew import Groups
from linkgauge.schemas import INTERFACE_KEYS, POLL
from linkgauge.sources.inputs import tune_partitioning, read_input
from linkgauge.sources.scratch import materialize
from linkgauge.sources.tables import Tables

# Spark config keys for the daily run's table directory that reports read from,
# and for which run to read when several share that directory.
MART_DIR_CONF = "spark.linkgauge.martDir"
RUN_NAME_CONF = "spark.linkgauge.runName"


class Marts:
    """Marts that derive each layer from the previous one, so Spark optimises a report end to end.

    Set ``store_silver`` to materialize silver and avoid recomputing it when it is read repeatedly.
    """

    is_stored = False
    interval_s = POLL_INTERVAL_S
    modulus = COUNTER32_MODULUS

    def __init__(self, spark: SparkSession, data_dir: str, store_silver: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.store_silver = store_silver

    def input(self, table: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table)

    @cached_property
    def polls(self) -> DataFrame:
        """All raw polls as strings, with empty strings converted to null."""
        return blank_to_null(self.input("if_polls"), POLL.names)

    @cached_property
    def typed(self) -> DataFrame:
        """All raw polls cast to the poll schema, including duplicates."""
        return cast_columns(self.polls, POLL).select(*POLL.names)

    @cached_property
    def bronze(self) -> DataFrame:
        """``polls`` with their row hashes."""
        return to_bronze_polls(self.input("if_polls"))

    @cached_property
    def silver(self) -> DataFrame:
        silver = build_silver(self.bronze)
        return materialize(silver) if self.store_silver else silver

    @cached_property
    def dimension(self) -> DataFrame:
        return build_dimension(self.input("if_master"))

    @property
    def polled_keys(self) -> DataFrame:
        """The cheapest table to scan for the interface keys of every poll."""
        return self.polls

    @cached_property
    def interfaces(self) -> Groups:
        return Groups.measure(self.polls, INTERFACE_KEYS)

    @cached_property
    def intervals(self) -> Series:
        return build_intervals(
            self.silver, self.interfaces, self.modulus, self.interval_s
        )

    @cached_property
    def gold(self) -> DataFrame:
        return build_gold(self.intervals, self.dimension)


class StoredMarts(Marts):
    """Marts written by a daily run. A report scans only the columns and rows it needs."""

    is_stored = True

    def __init__(self, tables: Tables, data_dir: str):
        super().__init__(tables.spark, data_dir)
        self.tables = tables
        self.interval_s = tables.interval_s
        self.modulus = tables.modulus

    @cached_property
    def silver(self) -> DataFrame:
        return self._in_small_tasks("silver_poll")

    @cached_property
    def dimension(self) -> DataFrame:
        return self.tables.read("dim_interface")

    @cached_property
    def gold(self) -> DataFrame:
        return self._in_small_tasks("gold_iface_interval")

    @property
    def polled_keys(self) -> DataFrame:
        return self.silver

    @cached_property
    def interfaces(self) -> Groups:
        return Groups.of_stored(coalesce_to_cores(self.silver), INTERFACE_KEYS)

    def _in_small_tasks(self, table: str) -> DataFrame:
        tune_partitioning(self.spark, self.tables.path(table))
        return self.tables.read(table)


def open_marts(spark: SparkSession, data_dir: str, store_silver: bool = False) -> Marts:
    """Open the stored marts if ``MART_DIR_CONF`` is set; otherwise derive them from ``data_dir``."""
    mart_dir = spark.conf.get(MART_DIR_CONF, None)
    if mart_dir:
        return StoredMarts(
            Tables.open(spark, mart_dir, spark.conf.get(RUN_NAME_CONF, None)), data_dir
        )
    return Marts(spark, data_dir, store_silver)
