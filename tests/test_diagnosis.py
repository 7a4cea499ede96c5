"""Tests for diagnostic and recommendation reports, using synthetic positive and boundary cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from linkgauge.plans import catalog
from tests import samples
from tests.samples import (
    START,
    STEP,
    COUNTER_MODULUS,
    make_inventory_row,
    make_poll,
    make_regular_polls,
)
from tests.support import to_tuples

# Octets transferred per interval at 1 Mbps, and the uptime rollover period in seconds.
OCTETS_PER_SLOT_AT_1_MBPS = 37_500_000
UPTIME_PERIOD = COUNTER_MODULUS // 100


def slot_time(slot: float) -> datetime:
    return START + slot * STEP


def port_key(name: str) -> tuple[str, str]:
    return "A", name


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, columns: str, **tables: list[dict]) -> set[tuple]:
        result_df = catalog()[name](spark, samples.write_tables(tmp_path, **tables))
        rows = to_tuples(result_df.select(*columns.split()))
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_report


def test_overload_causes_are_classified_from_poll_data(report):
    # The slot, octets, uptime and reported speed of each port's second poll.
    cases = {
        "restart": (1, 5, 200, "100"),
        "missed_polls": (3, 10 + 27 * OCTETS_PER_SLOT_AT_1_MBPS, 5000, "10"),
        "rating_too_low": (1, 10 + 50 * OCTETS_PER_SLOT_AT_1_MBPS, 5000, "100"),
        "unconfirmed_restart": (1, 5, None, "100"),
        "bad_reading": (1, 10 + 50 * OCTETS_PER_SLOT_AT_1_MBPS, 5000, "10"),
        "wrap without uptime": (1, 5, None, "1000"),
        "exactly full": (1, 10 + 10 * OCTETS_PER_SLOT_AT_1_MBPS, 5000, "10"),
    }
    polls = [make_poll(port_key(name), START, 10, 0, 100) for name in cases] + [
        make_poll(
            port_key(name), slot_time(slot), octets, 0, uptime, if_speed_mbps=speed
        )
        for name, (slot, octets, uptime, speed) in cases.items()
    ]
    inventory = [make_inventory_row(port_key(name), "10") for name in cases]
    actual = report(
        "overload_causes", "interface_id cause", if_polls=polls, if_master=inventory
    )
    expected_causes = {(name, name) for name in list(cases)[:5]}
    assert actual == expected_causes | {("wrap without uptime", "rating_too_low")}


def test_distinguishes_uptime_rollover_from_reboot(report):
    uptimes = {
        "ran out": (UPTIME_PERIOD - 100, 200),
        "rebooted": (10**6, 200),
        "rebooted near the end": (UPTIME_PERIOD - 100, 139),
    }
    polls = [
        make_poll(port_key(name), slot_time(slot), octets, 9 * slot, uptime)
        for name, uptime_pair in uptimes.items()
        for slot, (octets, uptime) in enumerate(
            zip((COUNTER_MODULUS - 5, 7), uptime_pair, strict=True)
        )
    ]
    columns = "interface_id in_octets_recovered out_octets_recovered"
    assert report("uptime_rollovers", columns, if_polls=polls) == {("ran out", 12, 9)}


def test_stuck_counters_require_port_up_in_every_poll(report):
    polls = [
        *make_regular_polls(port_key("an hour"), [8] + [0] * 12 + [8]),
        *make_regular_polls(port_key("55 minutes"), [0] * 11),
        *(
            make_poll(port_key("still sending"), slot_time(slot), 5, slot)
            for slot in range(20)
        ),
        make_poll(port_key("was down"), START, 5, admin_status="down"),
        make_poll(port_key("was down"), slot_time(24), 5),
    ]
    actual = report(
        "stuck_counters", "interface_id stuck_from stuck_until", if_polls=polls
    )
    assert actual == {("an hour", slot_time(1), slot_time(13))}


def test_timestamp_repair_uses_correct_boot_time(report):
    polls = [
        make_poll(port_key("dated"), slot_time(0), 1, uptime=1000),
        make_poll(port_key("unreadable"), slot_time(2), 1, uptime=1600, poll_ts="N/A"),
        make_poll(port_key("dated"), slot_time(30), 1, uptime=600),
        make_poll(
            port_key("unset"),
            slot_time(29),
            1,
            uptime=300,
            poll_ts="1970-01-01 00:05:00",
        ),
        make_poll(("B", "never dated"), slot_time(2), 1, uptime=1600, poll_ts=None),
    ]
    actual = report("poll_time_repair", "interface_id repaired_ts", if_polls=polls)
    assert actual == {
        ("unreadable", slot_time(2)),
        ("unset", slot_time(29)),
        ("never dated", None),
    }


def test_congestion_is_counted_in_each_direction(report):
    polls = [
        *make_regular_polls(port_key("in"), [9 * OCTETS_PER_SLOT_AT_1_MBPS] * 2),
        *make_regular_polls(
            port_key("out"), [OCTETS_PER_SLOT_AT_1_MBPS] * 3, out_share=9
        ),
        *make_regular_polls(
            port_key("both"),
            [9 * OCTETS_PER_SLOT_AT_1_MBPS, 5 * OCTETS_PER_SLOT_AT_1_MBPS],
            out_share=2,
        ),
        *make_regular_polls(
            port_key("at the threshold"),
            [8 * OCTETS_PER_SLOT_AT_1_MBPS] * 2,
            out_share=1,
        ),
    ]
    inventory = [
        make_inventory_row(port_key(name), "10")
        for name in ("in", "out", "both", "at the threshold")
    ]
    columns = "interface_id inbound_minutes outbound_minutes either_minutes"
    actual = report(
        "minutes_above_by_direction", columns, if_polls=polls, if_master=inventory
    )
    assert actual == {("in", 10, 0, 10), ("out", 0, 15, 15), ("both", 5, 10, 10)}


def test_upgrade_plan_requires_enough_intervals_with_valid_timestamps(report):
    loads = {
        "busy": [17 * OCTETS_PER_SLOT_AT_1_MBPS] * 2 + [OCTETS_PER_SLOT_AT_1_MBPS] * 18,
        "one spike": [17 * OCTETS_PER_SLOT_AT_1_MBPS]
        + [OCTETS_PER_SLOT_AT_1_MBPS] * 19,
        "too few": [17 * OCTETS_PER_SLOT_AT_1_MBPS] * 19,
        "unset clock": [17 * OCTETS_PER_SLOT_AT_1_MBPS] * 30,
    }
    polls = [
        row
        for name, deltas in loads.items()
        for row in make_regular_polls(port_key(name), deltas)
    ]
    for row in polls[-31:]:
        row["poll_ts"] = row["poll_ts"].replace("2026", "1970")
    inventory = [make_inventory_row(port_key(name), "10") for name in loads]
    columns = "interface_id month samples p95_mbps needed_mbps"
    actual = report("upgrade_plan", columns, if_polls=polls, if_master=inventory)
    assert actual == {("busy", date(2026, 3, 1), 20, 17, 50)}


def test_outage_window_is_used_only_if_it_covers_a_down_poll(report):
    window_specs = [("1", 2, 3), (None, 0, None), ("1", 0, 2), ("2", 0, 9), ("1", 5, 1)]
    windows = [
        {"window_id": window_id, "device_id": "A", "interface_id": interface_id}
        | {
            "starts_at": slot_time(start_slot),
            "ends_at": end_slot and slot_time(end_slot),
        }
        for window_id, (interface_id, start_slot, end_slot) in enumerate(window_specs)
    ]
    polls = [
        make_poll(port_key("1"), slot_time(2), 1, admin_status="down"),
        make_poll(port_key("2"), slot_time(2), 1),
    ]
    tables = {"if_polls": polls, "outage_windows": windows}
    actual = report("outage_window_usage", "window_id status", **tables)
    assert actual == set(enumerate(["used", "used", "unused", "unused", "void"]))


def test_interface_version_is_valid_until_next_change(report):
    change_specs = [
        (5, "upsert", "20"),
        (5, "upsert", "50"),
        (9, "delete", None),
        (2, "upsert", "100"),
    ]
    changes = [
        {
            "change_id": n,
            "changed_at": slot_time(slot),
            "change_type": change_type,
            **make_inventory_row(port_key("1"), rated_mbps),
        }
        for n, (slot, change_type, rated_mbps) in enumerate(change_specs)
    ]
    tables = {
        "if_master": [make_inventory_row(port_key("1"), "10")],
        "if_master_changes": changes,
    }
    actual = report("dim_interface_history", "rated_mbps valid_from valid_to", **tables)
    assert actual == {
        (10, None, slot_time(2)),
        (100, slot_time(2), slot_time(5)),
        (50, slot_time(5), slot_time(9)),
    }


def test_adjacent_alarms_merge_into_one_incident(report):
    down_polls = make_regular_polls(port_key("down"), [1] * 12)
    for slot in (1, 2, 12):
        down_polls[slot]["admin_status"] = "down"
    gap_polls = make_regular_polls(port_key("gap"), [1] * 12)
    del gap_polls[3:5]
    congested_polls = make_regular_polls(
        port_key("busy"),
        [1] * 5 + [9 * OCTETS_PER_SLOT_AT_1_MBPS, 1, 9 * OCTETS_PER_SLOT_AT_1_MBPS],
    )
    tables = {
        "if_polls": down_polls + gap_polls + congested_polls,
        "if_master": [make_inventory_row(port_key("busy"), "10")],
    }
    columns = "incident_start incident_end down_alarms gap_alarms congestion_alarms interfaces"
    assert report("device_incidents", columns, **tables) == {
        (slot_time(1), slot_time(6), 1, 1, 1, 3),
        (slot_time(7), slot_time(8), 0, 0, 1, 1),
        (slot_time(12), slot_time(12), 1, 0, 0, 1),
    }
