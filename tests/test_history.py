"""Tests that stored silver and gold tables stay correct through merges, backfills and retention."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from linkgauge import Marts
from linkgauge.jobs.retention import TieredGoldHistory
from linkgauge.plans import updates
from tests import samples
from tests.samples import START, STEP
from tests.support import assert_same_table, crash_before_commit

DAY = timedelta(days=1)


@pytest.fixture
def received_before(tmp_path):
    tables = samples.make_dirty_tables()

    def write_snapshot(cutoff: datetime) -> str:
        polls = [row for row in tables["if_polls"] if row["received_at"] < cutoff]
        return samples.write_tables(
            tmp_path / f"{cutoff:%j-%H}", **{**tables, "if_polls": polls}
        )

    return write_snapshot


def test_incremental_retention_matches_single_run(spark, tmp_path):
    polls = samples.make_regular_polls(("A", "1"), [310_000_000, 10] * 432)
    inventory = [samples.make_inventory_row(("A", "1"), "10")]
    data_dir = samples.write_tables(
        tmp_path / "data", if_polls=polls, if_master=inventory
    )
    day1, day2, day3 = (START.date() + days * DAY for days in range(3))
    history = TieredGoldHistory(spark, f"{tmp_path}/history")
    history.admit(Marts(spark, data_dir).gold)
    history.age(intervals_from=day2, hours_from=day1)
    with crash_before_commit(batch=2):
        history.age(day3, day2)
    assert history.read().count() == 24 + 2 * 288
    for _ in range(2):
        history.age(day3, day2)

    single_run_df = updates.gold_retention(spark, data_dir, None, day3, day2)
    assert_same_table(history.read(), single_run_df.toArrow())
    (daily_row,) = history.read().where("tier = 'day'").collect()
    assert (daily_row.intervals, daily_row.in_octets, daily_row.minutes_above_80) == (
        288,
        144 * 310_000_010,
        720,
    )
    stored_intervals_df = spark.read.parquet(history.days.folder).where(
        "tier = 'interval'"
    )
    assert (history.read().count(), stored_intervals_df.count()) == (1 + 24 + 288, 288)
    with pytest.raises(ValueError):
        history.age(day1, date.max)
