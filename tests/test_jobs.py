"""Tests for jobs that write data: outputs, failure handling, idempotency and recovery."""

from __future__ import annotations

import os
import uuid

import pytest

from linkgauge import Marts, cli
from linkgauge.jobs.checks import run_check
from linkgauge.jobs.incremental import IncrementalDimension
from linkgauge.plans import catalog
from linkgauge.sources.scratch import materialize
from tests.support import assert_same_table, crash_before_commit, run_reference_sql


@pytest.fixture
def marts(spark, awkward_dir) -> Marts:
    return Marts(spark, awkward_dir)


def test_checks_fail_on_null_metric():
    assert not run_check("unknown", None, "=", None).ok
    assert not run_check("unknown", None, "<=", 5).ok


def test_dimension_upsert_handles_out_of_order_and_duplicate_changes(
    spark, marts, awkward_dir, tmp_path
):
    changes_df = marts.input("if_master_changes")
    dimension = IncrementalDimension(spark, str(tmp_path), marts.dimension)
    dimension.apply(changes_df.where("change_id >= 30"))
    with crash_before_commit(batch=1):
        dimension.apply(changes_df.where("change_id < 10"))
    for predicate in (
        "change_id BETWEEN 10 AND 35",
        "change_id < 10",
        "change_id < 20",
    ):
        dimension.apply(changes_df.where(predicate))
    assert_same_table(
        dimension.read(), run_reference_sql("dim_interface_upsert", awkward_dir)
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        f"{checkpoint_dir}/" in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cli_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog().keys()


def test_cli_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    command = ["query", "port_plan_lookup", awkward_dir, "--output", f"{tmp_path}/out"]
    assert cli.main(command, spark) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command, spark)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_table(output_df, run_reference_sql("port_plan_lookup", awkward_dir))


@pytest.mark.parametrize(
    "command",
    [
        "stream alerts inbox work",
        "query minutes_above data --work-dir work",
        "--conf key list",
    ],
)
def test_cli_rejects_invalid_options(command):
    with pytest.raises(SystemExit):
        cli.main(command.split())
