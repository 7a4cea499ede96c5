"""Tests that skewed groups are split into small chunks without changing results."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, spark_partition_id

from linkgauge.operators.quantiles import aggregate_quantiles, median, nearest_rank
from linkgauge.operators.relational import number_rows
from linkgauge.operators.series import Series, greatest, least, total
from linkgauge.operators.skew import Groups
from linkgauge.schemas import LONG, STRING, build_schema
from linkgauge.sources.inputs import create_small_dataframe
from linkgauge.sources.scratch import materialize
from tests.support import to_tuples

GROUP_SIZES = {"hot": 3000, None: 1000, "cold": 50, "single": 1}


@pytest.fixture(scope="module")
def values() -> dict[str | None, list[int | None]]:
    rng = random.Random(1)
    return {
        key: [
            None if position % 7 == 3 else rng.randrange(-50, 500)
            for position in range(size)
        ]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(huge_spark, values):
    records = [
        (key, *entry) for key, series in values.items() for entry in enumerate(series)
    ]
    return create_small_dataframe(
        huge_spark, records, build_schema(key=STRING, place=LONG, value=LONG)
    )


def drop_nulls(series: list[int | None]) -> list[int]:
    return [value for value in series if value is not None]


def test_only_oversized_groups_are_flagged_as_skewed(rows):
    assert {row.key for row in Groups.measure(rows, ["key"]).oversized.collect()} == {
        "hot",
        None,
    }


@pytest.mark.parametrize(
    "order", ["place", "key"], ids=["distinct rows", "all rows tied"]
)
def test_no_chunk_exceeds_row_limit(rows, order):
    chunks_df = Series.of(rows, Groups.measure(rows, ["key"]), [order]).pieces
    chunk_sizes = [
        row["count"] for row in chunks_df.groupBy("key", "_piece").count().collect()
    ]
    assert sum(chunk_sizes) == 4000 and max(chunk_sizes) <= 400


def test_detects_hot_key_in_highly_compressible_data(spark):
    duplicates_df = materialize(spark.range(1_200_000).selectExpr("'hot' AS key"))
    groups = Groups.measure(duplicates_df, ["key"])
    assert to_tuples(groups.oversized) == [("hot",)] and groups.pieces > 1
    assert groups.oversized.inputFiles()


def test_windows_span_chunk_boundaries(rows, values):
    series = (
        Series.of(rows, Groups.measure(rows, ["key"]), ["place"])
        .previous(before="value")
        .running(so_far=total("value"))
        .preceding(record=greatest("value"))
        .overall(lowest=least("value"))
        .reversed()
        .previous(after="value")
    )
    actual = {
        (key, position): rest for key, position, _, *rest in to_tuples(series.rows)
    }
    expected = {}
    for key, group_values in values.items():
        padded = [None, *group_values, None]
        group_min = min(drop_nulls(group_values))
        for position, running_total in enumerate(
            accumulate(value or 0 for value in group_values)
        ):
            preceding_max = max(drop_nulls(group_values[:position]), default=None)
            expected[key, position] = [
                padded[position],
                running_total,
                preceding_max,
                group_min,
                padded[position + 2],
            ]
    assert actual == expected


def test_window_spans_chunks_emptied_by_filter(rows):
    endpoints = Series.of(rows, Groups.measure(rows, ["key"]), ["place"]).where(
        "place IN (0, 2999)"
    )
    lagged_df = endpoints.previous(before="place").rows.where("key = 'hot'")
    assert dict(to_tuples(lagged_df.select("place", "before"))) == {0: None, 2999: 0}


def test_quantiles_are_exact(rows, values):
    actual_df = aggregate_quantiles(
        rows,
        Groups.measure(rows, ["key"]),
        ["key"],
        [count("value").alias("known")],
        middle=median("value"),
        high=nearest_rank("value", 95),
    )
    expected = {}
    for key, group_values in values.items():
        sorted_values = sorted(drop_nulls(group_values))
        p95 = next(
            v
            for rank, v in enumerate(sorted_values, 1)
            if 100 * rank >= 95 * len(sorted_values)
        )
        expected[key] = [len(sorted_values), statistics.median(sorted_values), p95]
    assert {key: stats for key, *stats in to_tuples(actual_df)} == expected


def test_rows_are_numbered_across_partitions(spark):
    skewed_df = spark.range(1000, numPartitions=7).where(
        "id % 3 = 0 AND id NOT BETWEEN 100 AND 400"
    )
    numbered_rows = sorted(
        to_tuples(number_rows(skewed_df, spark_partition_id(), "number", start=1))
    )
    assert numbered_rows == list(enumerate((row.id for row in skewed_df.collect()), 1))
