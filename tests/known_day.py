"""One day of synthetic data for a small network, simple enough to compute results by hand."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from pathlib import Path

from linkgauge.schemas import DIMENSION, POLL
from tests.samples import START, STEP, COUNTER_MODULUS, make_inventory_row, make_poll

# Network topology and simulated events. Times are indices of 5-minute slots within the day.
DEVICES = range(1, 11)
PORTS = {1: (10, "access"), 2: (10, "access"), 3: (50, "edge"), 4: (100, "core")}
HEAVY_PORTS = {(device, 1) for device in range(1, 7)}
HEAVY_LOAD_PCT = {"quiet": 25, "busy": 90}
NORMAL_LOAD_PCT = {"quiet": 15, "busy": 40}
BUSY_SLOTS = range(121, 217)
OUTAGES = {8: range(96, 120)}
REBOOTS = {3: 150, 6: 60, 7: 200, 9: 250}
RESENT_SLOTS = range(50)
PADDED_DEVICE = 5

OCTETS_PER_SLOT_AT_1_MBPS = 37_500_000


def interface_key(device: int, port: int) -> tuple[str, str]:
    return f"RTR-{device:02}", f"ge-0/0/{port}"


def _generate_port_polls(device: int, port: int) -> Iterator[dict]:
    speed_mbps, _ = PORTS[port]
    load_pct = HEAVY_LOAD_PCT if (device, port) in HEAVY_PORTS else NORMAL_LOAD_PCT
    total_octets, uptime_s = 0, 100_000
    for slot in range(288):
        is_up = slot not in OUTAGES.get(device, ())
        capacity_octets = speed_mbps * OCTETS_PER_SLOT_AT_1_MBPS * is_up
        delta_octets = (
            capacity_octets * load_pct["busy" if slot in BUSY_SLOTS else "quiet"] // 100
        )
        if REBOOTS.get(device) == slot:
            total_octets, uptime_s = delta_octets // 10, 30
        else:
            total_octets = total_octets + delta_octets
            uptime_s = uptime_s + 300
        poll = make_poll(
            interface_key(device, port),
            START + slot * STEP,
            total_octets % COUNTER_MODULUS,
            total_octets // 2 % COUNTER_MODULUS,
            uptime_s,
            if_speed_mbps=str(speed_mbps * is_up),
            admin_status="up" if is_up else "down",
        )
        yield from [poll] * (1 + (slot in RESENT_SLOTS))


def _generate_inventory() -> Iterator[dict]:
    for device in DEVICES:
        for port, (speed_mbps, role) in PORTS.items():
            device_id, interface = interface_key(device, port)
            yield make_inventory_row(
                (device_id + " " * (device == PADDED_DEVICE), interface),
                str(speed_mbps),
                role,
            )


def _write(path: Path, columns: list[str], rows: Iterator[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def write_raw_folders(raw_dir: Path) -> None:
    """Write the dataset to ``raw_dir`` in collector layout: the inventory and one CSV per device."""
    _write(
        raw_dir / "if_master" / "inventory.csv",
        sorted(DIMENSION.names),
        _generate_inventory(),
    )
    for device in DEVICES:
        polls = (row for port in PORTS for row in _generate_port_polls(device, port))
        _write(raw_dir / "if_polls" / f"{device}.csv", POLL.names, polls)
