"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkgauge.llm.arrays import lengths_to_offsets, find_runs
from linkgauge.sources.scratch import materialize

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]

# Bytes of text a task processes at a time. Intermediate arrays use about 30x as much memory.
SLICE_BYTES = 2 * 2**20

# Maximum number of IDs to broadcast. Broadcasting avoids shuffling the document text.
MAX_BROADCAST_IDS = 5_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared scratch directory and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, dense=False)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def filter_by_ids(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against ``lookup_df`` on ``doc_id``."""
    ids = store(lookup_df.select("doc_id").distinct())
    return docs.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices that each contain about ``SLICE_BYTES`` of ``column`` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES), strict=True
        ):
            yield batch.slice(start, length)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    ddl: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows`` and return a DataFrame with the schema ``ddl``."""
    return _map_slices(rows, func, StructType.fromDDL(ddl), by)


def annotate(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    ddl: str,
    by: str = "text",
) -> DataFrame:
    """Add or replace the columns in ``ddl``. ``func`` must return one value per row for each."""
    added_schema = StructType.fromDDL(ddl)
    # Use temporary aliases, since Spark's Arrow functions misparse some names, e.g. with dots.
    aliases = (
        name if name.isidentifier() else f"column {i}"
        for i, name in enumerate(rows.columns)
    )
    aliased = rows.toDF(*aliases)
    schema = StructType([*aliased.drop(*added_schema.names).schema, *added_schema])

    def add_columns(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            **dict(zip(batch.column_names, batch.columns, strict=True)),
            **func(batch),
        }

    annotated = _map_slices(aliased, add_columns, schema, by)
    return annotated.toDF(*rows.drop(*added_schema.names).columns, *added_schema.names)


def _map_slices(
    rows: DataFrame, func: Callable, schema: StructType, by: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, by):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return rows.mapInArrow(process_partition, schema)
