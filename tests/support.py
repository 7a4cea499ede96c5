"""Helpers for comparing results and simulating job failures."""

from __future__ import annotations

import math
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from linkgauge.plans.statements import standalone_sql
from linkgauge.schemas import INPUT_TABLES
from linkgauge.sources.tables import BatchTables


def run_reference_sql(name: str, data_dir) -> pa.Table:
    """Run the reference SQL file ``name`` in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(standalone_sql(name)).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def nulls_last(values) -> list[tuple]:
    return [(value is None, value) for value in values]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    if actual.columns == expected.columns:
        return
    row_pairs = zip(to_tuples(actual), to_tuples(expected), strict=True)
    mismatches = [
        (got, want)
        for got, want in row_pairs
        if got != want and not all(map(_values_equal, got, want))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as\n{mismatches[0][0]}\n{mismatches[0][1]}"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def crash_before_commit(batch: int):
    """Inject and expect a crash after ``batch`` is written but before its commit marker is."""
    original_commit = BatchTables.commit

    def commit_or_crash(tables: BatchTables, **changes) -> None:
        if tables.committed == batch:
            raise SimulatedCrash("crashed before the commit")
        original_commit(tables, **changes)

    with mock.patch.object(BatchTables, "commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="crashed before the commit"
        ):
            yield
