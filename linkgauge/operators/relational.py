"""General-purpose relational operators shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    zeroifnull,
)

from linkgauge.functions.expressions import Expr, derive, quoted
from linkgauge.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a fan-out, since Spark sizes tasks by their input."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a materialized table to one partition per core, for counts or min/max over frequent keys.

    Partial aggregation emits one row per key per task. When keys are scattered across files,
    as interfaces are in silver, many small tasks would shuffle nearly every row.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def sort_summary(summary: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort the result of an aggregation without computing it twice.

    A global sort first samples its input by running the preceding stage. Ending that stage
    in a shuffle means only the aggregated rows are read again, not the source rows.
    """
    return summary.hint("rebalance").orderBy(*order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order_by``.

    Spark also applies the rank limit before the shuffle, so each map task emits at most
    ``limit`` rows per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(f"_rank <= {limit}").drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_keys[key])}" for key in keys
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(join_condition), how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def number_rows(df: DataFrame, block: Expr, output_col: str, start: int) -> DataFrame:
    """Assign consecutive row numbers in block order, without moving all rows to one partition.

    A block is a bounded sequence of rows that one task reads in order, such as a file. Each is
    numbered independently, then offset by the row count of the preceding blocks.
    """
    with_block = derive(df, _block=block)
    with_row_id = derive(with_block, _tick=monotonically_increasing_id())
    position = F.row_number().over(Window.partitionBy("_block").orderBy("_tick"))
    row_number = position + col("_shift") + (start - 1)
    return with_row_id.join(_block_offsets(with_block), "_block").select(
        row_number.alias(output_col), *df.columns
    )


def number_contiguous_rows(
    df: DataFrame, block: Expr, output_col: str, start: int
) -> DataFrame:
    """Number rows like ``number_rows`` without a shuffle; blocks must not be split or interleaved."""

    def add_block_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block, rows_seen = None, 0
        for batch in batches:
            runs = pc.run_end_encode(batch["_block"])
            run_start = 0
            positions = np.empty(len(batch), np.int64)
            for block_id, run_end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
            ):
                offset = rows_seen if block_id == current_block else 0
                current_block = block_id
                rows_seen = offset + run_end - run_start
                positions[run_start:run_end] = np.arange(offset, rows_seen)
                run_start = run_end
            yield batch.append_column("_position", pa.array(positions))

    with_block = derive(df, _block=block)
    with_position = with_block.mapInArrow(
        add_block_positions, derive(with_block, _position="0L").schema
    )
    row_number = col("_position") + col("_shift") + start
    return with_position.join(_block_offsets(with_block), "_block").select(
        row_number.alias(output_col), *df.columns
    )


def _block_offsets(df: DataFrame) -> DataFrame:
    """Return a materialized table of the number of rows preceding each block."""
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = zeroifnull(F.sum("count").over(preceding_blocks)).alias("_shift")
    return materialize(df.groupBy("_block").count().select("_block", offset))
