"""Tests that streaming tables give the same results regardless of batch boundaries and restarts."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkgauge import Marts, cli
from linkgauge.streaming.counters import CongestionAlerts
from linkgauge.streaming.ingest import LiveBronze, hourly_arrivals
from linkgauge.streaming.runner import read_poll_stream
from tests import samples
from tests.support import assert_same_table, to_tuples, run_reference_sql


class Inbox:
    """A streaming source directory that receives polls in arrival order, one Parquet file per day."""

    def __init__(self, folder: Path, polls: list[dict]):
        folder.mkdir()
        self.folder = folder
        self.waiting = defaultdict(list)
        for row in polls:
            self.waiting[row["received_at"].toordinal()].append(row)

    def deliver(self, max_files: int | None = None) -> None:
        for day in sorted(self.waiting)[:max_files]:
            path = self.folder / f"{day}.parquet"
            pq.write_table(samples.to_table("if_polls", self.waiting.pop(day)), path)
            os.utime(path, (day, day))

    def stream(self, spark):
        return read_poll_stream(spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path / "inbox", samples.make_dirty_tables()["if_polls"])


def test_each_file_is_ingested_exactly_once(spark, inbox, awkward_dir, tmp_path):
    command = ["stream", "bronze", str(inbox.folder), f"{tmp_path}/table"]
    for max_files in (2, None):
        inbox.deliver(max_files)
        assert cli.main([*command, "--files-per-batch", "1"], spark) == 0
    table = LiveBronze(spark, f"{tmp_path}/table")
    assert table.run(inbox.stream(spark)) == (0, 0)
    assert_same_table(
        hourly_arrivals(table.read()),
        run_reference_sql("stream_file_ingest", awkward_dir),
    )
    source_files = {
        Path(path).name for (path,) in to_tuples(table.read().select("_source_file"))
    }
    assert source_files == {file.name for file in inbox.folder.iterdir()}


def test_alert_stays_open_until_utilization_drops_to_threshold(spark, tmp_path):
    key, exactly_80_pct = ("A", "eth1/1"), 300_000_000
    polls = samples.make_regular_polls(
        key, [exactly_80_pct + 1] * 300 + [exactly_80_pct]
    )
    inbox = Inbox(tmp_path / "inbox", polls)
    data_dir = samples.write_tables(
        tmp_path / "data", if_master=[samples.make_inventory_row(key, "10")]
    )
    table = CongestionAlerts(
        spark, f"{tmp_path}/table", Marts(spark, data_dir).dimension
    )
    for expected_open_alerts in (1, 0):
        inbox.deliver(1)
        table.run(inbox.stream(spark))
        assert table.open_alerts().count() == expected_open_alerts
    assert sorted(to_tuples(table.read().select("bucket_start", "event"))) == [
        (samples.START, "raised"),
        (samples.START + 300 * samples.STEP, "cleared"),
    ]
