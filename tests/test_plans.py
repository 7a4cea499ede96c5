"""Tests for the structure of physical plans, which determines the cost of large runs."""

from __future__ import annotations

import re

import pytest

from linkgauge import Marts
from linkgauge.jobs.incremental import IncrementalGold
from linkgauge.plans import catalog
from tests.support import nulls_last, to_tuples


@pytest.fixture
def plan_of(capsys, awkward_dir):
    def explain(session, name: str) -> str:
        catalog()[name](session, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def even_spark(spark):
    """Return a session with auto-broadcast disabled to simulate a large input without skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def list_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_polls", 0),
        ("counter_corrected", 2),
        ("running_total", 2),
        ("anchor_value", 2),
        ("reboot_gap_fill", 2),
        ("percentile_95", 2),
        ("busy_hour", 2),
        ("slot_resample", 2),
        ("traffic_anomalies", 2),
        ("level_shift_detection", 2),
        ("minutes_above_daily", 3),
        ("congestion_episodes", 3),
    ],
)
def test_polls_are_shuffled_once_by_id_and_once_by_interface(
    even_spark, plan_of, name, shuffles
):
    """Where a third shuffle is expected, it is on the dimension side of the join with the polls."""
    operators = list_plan_operators(plan_of(even_spark, name))
    assert operators.count("Exchange") == shuffles
    assert not [op for op in operators if re.search("Broadcast|Cartesian|Python", op)]


def test_partial_deduplication_runs_before_shuffle(spark, plan_of):
    operators = list_plan_operators(plan_of(spark, "counter_deltas"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("name", ["throughput_listing"])
def test_report_does_not_recompute_reused_rows(spark, plan_of, name):
    assert "if_polls" not in plan_of(spark, name)


def test_merge_and_read_do_not_shuffle_history(
    even_spark, awkward_dir, tmp_path, capsys
):
    marts = Marts(even_spark, awkward_dir)
    table = IncrementalGold(even_spark, str(tmp_path), marts.dimension, buckets=3)
    table.insert(marts.silver)
    with table.lacking(marts.typed) as new_polls_df:
        new_polls_df.explain("formatted")
    merge_plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in merge_plan
        and list_plan_operators(merge_plan).count("Exchange") == 1
    )
    table.gold().explain("formatted")
    assert set(list_plan_operators(capsys.readouterr().out)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("throughput_listing", ["device_id", "interface_id", "bucket_start"]),
        ("minutes_above", ["-minutes_above_80"]),
        ("wraps_by_interface", ["-wraps"]),
        ("interface_peak", ["-wraps", "-peak_pct"]),
    ],
)
def test_reports_have_expected_sort_order(spark, awkward_dir, name, order):
    sort_keys = to_tuples(catalog()[name](spark, awkward_dir).selectExpr(*order))
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, key=nulls_last)
