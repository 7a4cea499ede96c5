"""Tests for job resource usage: shuffles, storage size and data volume per task."""

from __future__ import annotations

import gzip
from pathlib import Path
from unittest import mock

import pytest

from linkgauge import Marts
from linkgauge.plans import updates
from linkgauge.reports import feed
from linkgauge.sources import inputs
from linkgauge.sources.csv_files import write_csv
from linkgauge.sources.tables import BatchTables, Tables
from linkgauge.streaming.runner import read_poll_stream
from tests import samples
from tests.support import assert_same_table


def data_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


def test_stored_tables_are_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(50_000).selectExpr(
        "id * 300 AS uptime", "sha2(string(id), 256) AS hash"
    )
    df.write.parquet(f"{tmp_path}/plain")
    assert_same_table(Tables(spark, str(tmp_path)).replace("stored", df), df.toArrow())
    assert data_size_bytes(tmp_path / "stored") < 0.6 * data_size_bytes(
        tmp_path / "plain"
    )


SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize("stream", [False, True])
def test_large_input_is_split_into_small_partitions(
    spark, awkward_dir, monkeypatch, stream
):
    session = spark.newSession()
    path = f"{awkward_dir}/if_polls.parquet"
    monkeypatch.setattr(inputs, "TASK_BYTES", Path(path).stat().st_size // 20)
    if stream:
        read_poll_stream(session, inputs.input_pattern(awkward_dir, "if_polls"))
    else:
        inputs.read_input(session, awkward_dir, "if_polls")
    assert session.read.parquet(path).rdd.getNumPartitions() >= 20
    assert inputs.get_shuffle_partitions(session) == 40


def test_small_input_leaves_session_config_unchanged(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    inputs.read_input(session, awkward_dir, "if_polls")
    assert session.conf.getAll == original_conf


def test_streaming_deduplication_stores_ids_outside_state_store(
    spark, awkward_dir, tmp_path
):
    silver_df = updates.stream_poll_dedupe(spark, awkward_dir, str(tmp_path))
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert spark.read.parquet(f"{tmp_path}/poll_ids").count() == silver_df.count() > 0


def test_row_hashes_are_computed_after_shuffle(spark, awkward_dir, capsys):
    Marts(spark, awkward_dir).silver.explain("formatted")
    before_shuffle, after_shuffle = capsys.readouterr().out.split(") Exchange")
    assert "sha2" not in before_shuffle and "sha2" in after_shuffle


def test_incremental_merge_shuffles_polls_once(huge_spark, tmp_path, capsys):
    polls = samples.make_regular_polls(("A", "1"), [10] * 300)
    data_dir = samples.write_tables(tmp_path / "data", if_polls=polls)
    original_append = BatchTables.append
    shuffle_counts = []

    def count_shuffles_and_append(tables, table, df, *partitions):
        df.explain("formatted")
        shuffle_counts.append(capsys.readouterr().out.count(") Exchange"))
        return original_append(tables, table, df, *partitions)

    with mock.patch.object(BatchTables, "append", count_shuffles_and_append):
        updates.silver_incremental_merge(huge_spark, data_dir)
    assert shuffle_counts == [1, 1]


def test_provenance_materializes_hashes_without_shuffle(spark, awkward_dir, capsys):
    with mock.patch.object(
        feed, "materialize", wraps=feed.materialize
    ) as materialize_spy:
        feed.file_provenance(Marts(spark, awkward_dir).bronze)
    materialize_spy.call_args.args[0].explain()
    assert "Exchange" not in capsys.readouterr().out


def test_compressed_csv_is_smaller_than_gzip_level_1(spark, tmp_path):
    polls = samples.make_regular_polls(
        ("A", "1"), [slot**3 % 99_999_989 for slot in range(5000)]
    )
    data_dir = samples.write_tables(tmp_path / "data", if_polls=polls)
    write_csv(
        inputs.read_input(spark, data_dir, "if_polls"), f"{tmp_path}/raw", gzip=True
    )
    csv_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("raw/part-*")
    )
    assert csv_bytes.count(b"\n") == len(polls) + 1
    assert data_size_bytes(tmp_path / "raw") < 0.9 * len(gzip.compress(csv_bytes, 1))
