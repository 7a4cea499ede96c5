"""Streaming ingestion of poll files into a bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from linkgauge.functions.clock import HOUR_S, slot_start
from linkgauge.functions.expressions import alias_columns
from linkgauge.operators.landing import add_provenance, to_bronze_polls
from linkgauge.schemas import DELIVERED_POLL, STRING, build_schema
from linkgauge.streaming.runner import Progress, append_to_table, run_stream

BRONZE = build_schema(
    DELIVERED_POLL, _source_file=STRING, _ingested_at=TimestampType(), _row_hash=STRING
)


class LiveBronze:
    """A bronze table that ingests each file exactly once, even across restarts."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> Progress:
        writer = append_to_table(
            to_bronze_polls(add_provenance(stream_df)), f"{self.folder}/bronze_polls"
        )
        return run_stream(writer, f"{self.folder}/checkpoint", trigger_interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(BRONZE).parquet(f"{self.folder}/bronze_polls")


def hourly_arrivals(bronze_df: DataFrame) -> DataFrame:
    """Files, rows and distinct rows landed, by the hour in which they were received."""
    by_hour = bronze_df.groupBy(
        slot_start("received_at", HOUR_S).alias("received_hour")
    )
    # Two distinct counts in one aggregation would duplicate every row before the shuffle.
    file_counts_df = by_hour.agg(
        *alias_columns(files="count(DISTINCT source_file)", rows_landed="count(*)")
    )
    hash_counts_df = by_hour.agg(
        *alias_columns(distinct_hashes="count(DISTINCT unhex(_row_hash))")
    )
    return file_counts_df.join(hash_counts_df, "received_hour")
