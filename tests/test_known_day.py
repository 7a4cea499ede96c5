"""End-to-end tests of the pipeline and its reports, from collector files to hand-calculated results."""

from __future__ import annotations

import csv

import pytest

from linkgauge import cli
from linkgauge.marts import MART_DIR_CONF
from linkgauge.plans import catalog
from linkgauge.reports.feed import whitespace_audit
from tests import known_day
from tests.known_day import interface_key

SETTINGS = """
strict = true
expectations = [
    { name = "wraps", stage = "gold", figure = "wraps", comparison = "=", expected = 992 },
]
"""

WRAPS_PER_PORT = {
    1: (11, 5, 29, 58),
    2: (11, 5, 29, 58),
    3: (10, 5, 28, 57),
    4: (11, 5, 29, 58),
    5: (11, 5, 29, 58),
    6: (11, 5, 28, 57),
    7: (5, 5, 28, 57),
    8: (5, 5, 27, 55),
    9: (5, 5, 28, 57),
    10: (5, 5, 29, 58),
}
WRAPS = {
    interface_key(device, port): count
    for device, counts in WRAPS_PER_PORT.items()
    for port, count in enumerate(counts, 1)
}


@pytest.fixture(scope="module")
def work_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("known-day")
    known_day.write_raw_folders(base_dir / "raw")
    (base_dir / "settings.toml").write_text(SETTINGS)
    command = [
        "daily",
        str(base_dir),
        "--run-id",
        "first",
        "--settings",
        f"{base_dir}/settings.toml",
    ]
    assert cli.main(command, spark) == 0
    return base_dir


@pytest.fixture(scope="module")
def report(spark, work_dir, empty_dir):
    """Return a query runner. The input tables are empty, so results must come from the stored marts."""
    session = spark.newSession()
    session.conf.set(MART_DIR_CONF, f"{work_dir}/tables")
    return lambda name: catalog()[name](session, empty_dir).collect()


def test_control_totals(report):
    assert report("row_counts") == [(11_480, 11_520, 40)]
    assert report("delta_evidence") == [(1008, 992, 479, 16)]
    assert report("gold_totals") == [(11_480, 992, 16, 16, 1_500_000_000, 0, 575, 2875)]


def test_congested_minutes_exclude_reboot_interval(report):
    minutes = [(row[:2], row.minutes_above_80) for row in report("minutes_above")]
    assert minutes == [(interface_key(n, 1), 480) for n in (1, 2, 4, 5, 6)] + [
        (interface_key(3, 1), 475)
    ]


def test_high_speed_ports_have_highest_wrap_counts(report):
    interface_rows = report("wraps_by_interface")
    assert {row[:2]: row.wraps for row in interface_rows} == WRAPS
    assert [row.wraps for row in interface_rows] == sorted(WRAPS.values(), reverse=True)
    assert sorted(report("wraps_by_role")) == [
        ("access", 20, 135, 5, 11),
        ("core", 10, 573, 55, 58),
        ("edge", 10, 284, 27, 29),
    ]


def test_peaks_from_silver_match_gold(report):
    peaks = {
        row[:2]: (row.wraps, row.reboots, row.peak_pct)
        for row in report("interface_peak")
    }
    assert peaks == {
        interface_key(device, port): (
            WRAPS[interface_key(device, port)],
            int(device in known_day.REBOOTS),
            90 if (device, port) in known_day.HEAVY_PORTS else 40,
        )
        for device in known_day.DEVICES
        for port in known_day.PORTS
    }
    assert {row.status for row in report("gold_cross_check")} == {"equal"}


def test_cli_sql_queries_stored_marts(spark, work_dir, tmp_path):
    statement = (
        "SELECT count(*) * 5 AS minutes FROM gold_iface_interval WHERE util_pct > 80"
    )
    output_args = ["--output", f"{tmp_path}/answer", "--format", "csv"]
    assert (
        cli.main(
            ["sql", f"{work_dir}/tables", statement, *output_args], spark.newSession()
        )
        == 0
    )
    (file,) = tmp_path.glob("answer/*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [["minutes"], ["2875"]]
