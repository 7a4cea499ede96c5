"""Small input tables for tests. All data is synthetic, including the malformed values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linkgauge.schemas import DIMENSION, INPUT_TABLES, POLL

COUNTER_MODULUS = 2**32
STEP = timedelta(minutes=5)

# Daylight saving time starts at 02:00 on the next day in the test session's time zone.
START = datetime(2026, 3, 7)

POLL_HEADER = ",".join(POLL.names)
MASTER_HEADER = ",".join(DIMENSION.names)

BAD_NUMBERS = [
    None,
    "",
    " ",
    "NULL",
    "12.0",
    "1E5",
    "1,024",
    "-1",
    "+007",
    "\t42\n",
    "４２",
]
BAD_NUMBERS += ["9" * 30]
BAD_TIMES = [
    None,
    "",
    "N/A",
    "2026-02-30 10:00:00",
    "2026-03-07T24:00:00",
    "07/03/2026 10:00",
]
OUTLIER_TIMES = [
    "1970-01-01T00:00:07Z",
    "1969-12-31 23:58:00.5",
    "2026-02-28T23:59:59.9999999",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "UP",
    'said "no", twice\\',
    "line\r\nbreak\n",
    "東 é ",
    "#x",
]


def to_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            to_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_poll(
    key: tuple, poll_time: datetime, in_octets, out_octets=0, uptime=None, **overrides
) -> dict:
    """Build a raw poll record, received by default at the end of the hour it was polled in."""
    received_at = poll_time.replace(minute=0, second=0, microsecond=0) + timedelta(
        hours=1
    )
    numeric_fields = {
        "in_octets": in_octets,
        "out_octets": out_octets,
        "sys_uptime_s": uptime,
    }
    return {
        "device_id": key[0],
        "interface_id": key[1],
        "poll_ts": poll_time.isoformat(),
        **{
            name: None if value is None else str(value)
            for name, value in numeric_fields.items()
        },
        "if_speed_mbps": "100",
        "admin_status": "up",
        "poll_id": f"{key[0]}|{key[1]}|{poll_time.isoformat()}",
        "source_file": f"{received_at:%d%H}.csv",
        "received_at": received_at,
        **overrides,
    }


def make_regular_polls(
    key: tuple, deltas: list[int], out_share: float = 0.5
) -> list[dict]:
    """Build evenly spaced polls from ``START`` with the given inbound octet ``deltas``."""
    polls, in_total = [], 0
    for slot, delta in enumerate([0, *deltas]):
        in_total += delta
        out_total = int(in_total * out_share)
        uptime = 10**6 + 300 * slot
        polls.append(
            make_poll(
                key,
                START + slot * STEP,
                in_total % COUNTER_MODULUS,
                out_total % COUNTER_MODULUS,
                uptime,
            )
        )
    return polls


def make_inventory_row(key: tuple, rated_mbps="100", role="core", site="North") -> dict:
    return dict(zip(DIMENSION.names, (*key, site, rated_mbps, role), strict=True))


def _make_noisy_series(
    rng: random.Random, key: tuple, length: int, step_s: float
) -> list[dict]:
    polls = []
    poll_time = START
    in_total = 0
    out_total = 0
    uptime = 50_000
    status = "up"
    modulus = 2**64 if key == ("C", "eth1/4") else COUNTER_MODULUS
    for index in range(length):
        elapsed = (
            step_s * rng.choices([1, 1.01, 0, 0.01, 2, 13], [70, 15, 3, 3, 6, 3])[0]
        )
        poll_time += timedelta(seconds=elapsed)
        octets = rng.choice(
            [0, 300_000_000, 300_000_001, rng.randrange(200_000_000, 400_000_000)]
        )
        in_total = in_total + octets
        out_total = out_total + 3 * octets
        uptime = uptime + int(elapsed)
        if rng.random() < (0.4 if uptime < 900 else 0.02):
            in_total = octets // 9
            out_total = 0
            uptime = rng.randrange(1, 200)
        if rng.random() < (0.3 if status == "down" else 0.06):
            status = "up" if status == "down" else "down"
        timestamp_variants = [
            poll_time.isoformat(" "),
            f" {poll_time.isoformat()}Z\t",
            f"{(poll_time + timedelta(hours=5.5)).isoformat()}+05:30",
            f"{(poll_time - timedelta(minutes=30)).isoformat()}-00:30",
        ]
        row = make_poll(
            key,
            poll_time,
            in_total % modulus,
            out_total % modulus,
            uptime,
            admin_status=status,
        )
        row["poll_ts"] = rng.choice(timestamp_variants)
        row["poll_id"] = f"{rng.randrange(100)}|{key[0]}|{key[1]}|{index}"
        row["if_speed_mbps"] = (
            "0" if status == "down" else rng.choice(["10", "10", "100"])
        )
        polls.append(row)
    return polls


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    column = rng.choice(POLL.names)
    if column == "poll_ts":
        return {**row, column: rng.choice(BAD_TIMES + OUTLIER_TIMES)}
    is_text = column.endswith("_id") or column == "admin_status"
    return {**row, column: rng.choice(EDGE_CASE_STRINGS if is_text else BAD_NUMBERS)}


def _make_dirty_polls(rng: random.Random) -> list[dict]:
    keys = [
        ("A", "eth1/2"),
        ("B", "eth1/3"),
        ("C", "eth1/4"),
        ("D", "eth1/1"),
        ("a", "eth1/1"),
    ]
    keys += [
        ("B ", "eth1/3"),
        ("NULL", "eth1/1"),
        ("😀", "eth1/1"),
        ("Ａ", "eth1/1"),
        ("A", None),
    ]
    base_polls = [
        row
        for key in keys
        for row in _make_noisy_series(rng, key, 110, 300 * rng.choice([1, 3]))
    ]
    base_polls += _make_noisy_series(rng, ("A", "eth1/1"), 900, 120)
    base_polls += _make_noisy_series(rng, (None, "eth1/1"), 500, 200)
    base_polls += _make_noisy_series(rng, ("E", "eth1/1"), 1, 300)
    polls = []
    for row in base_polls:
        for _ in range(rng.choices([1, 2, 3], [88, 9, 3])[0]):
            row_copy = _corrupt_row(rng, row) if rng.random() < 0.1 else dict(row)
            if rng.random() < 0.08:
                row_copy["received_at"] += timedelta(hours=rng.choice([0, 2, 40]))
                row_copy["source_file"] = f"resent-{row_copy['received_at']:%d}.csv"
            polls.append(row_copy)
    # Extreme readings: each gives a huge delta and an offsetting one, so only partial sums overflow.
    for key in (("D", "eth1/2"), ("D", "eth1/3")):
        for slot, octets in enumerate([5, 10**9, 2**63 - 1, 3 * 10**9, 7]):
            polls.append(
                make_poll(key, START + slot * STEP, octets, octets, 1000 + slot)
            )
    # End a hot key's series with counters stuck for over an hour, followed by an uptime rollover.
    for slot in range(16):
        uptime = (COUNTER_MODULUS // 100 - 4400 + 300 * slot) % (COUNTER_MODULUS // 100)
        polls.append(
            make_poll(("A", "eth1/1"), START + (600 + slot) * STEP, 77, 88, uptime)
        )
    polls += [polls[0]] * 450
    polls += [{**polls[1], **dict.fromkeys(POLL.names)}] * 2
    rng.shuffle(polls)
    return polls


def _make_dirty_master() -> list[dict]:
    return [
        make_inventory_row(("A", "eth1/1"), "10", "access"),
        make_inventory_row(("A ", " eth1/1"), "10", "access"),
        make_inventory_row(("A", "eth1/1"), " 11 ", "edge", 'South, hall "2"'),
        make_inventory_row(("A", "eth1/2"), "10", "access", None),
        make_inventory_row(("B ", "eth1/3"), "0", "Edge", "NULL"),
        make_inventory_row(("B", "eth1/3"), "10M", None, ""),
        make_inventory_row(("C", "eth1/4"), "1000"),
        make_inventory_row(("D", "eth1/1"), "-10", "core ", " 東\n"),
        make_inventory_row(("E", "eth1/1"), "10", "access"),
        make_inventory_row(("NULL", "eth1/1"), "10", "NULL"),
        make_inventory_row(("😀", "eth1/1"), "10"),
        make_inventory_row(("Ａ", "eth1/1"), "10"),
        make_inventory_row(("a\t", "eth1/1")),
        make_inventory_row(("a ", "eth2/7.20"), "50", "edge"),
        make_inventory_row((None, "eth1/1")),
        make_inventory_row(("  ", "eth1/0")),
        make_inventory_row(("F", "")),
        make_inventory_row(("F", "eth1/2/x")),
        make_inventory_row(("F", "eth1/99999999999")),
        make_inventory_row(("F", "eth1/000000000000004")),
        make_inventory_row(("F", "7")),
        make_inventory_row((None, None), None, None, None),
    ]


def _random_time(rng: random.Random) -> datetime:
    return START + timedelta(hours=rng.randrange(44))


def _make_dirty_changes(rng: random.Random) -> list[dict]:
    keys = [
        ("A", "eth1/1"),
        (" A", "eth1/1"),
        ("B", "eth1/3"),
        ("a", "eth1/1"),
        ("C", "eth1/4"),
    ]
    keys += [("new", "eth9/9"), (None, "eth1/1"), ("A", ""), (" ", "eth1/0")]
    changes = [
        {
            "change_id": change_id,
            "changed_at": START + timedelta(hours=4 * rng.randrange(1, 10)),
            "change_type": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "UPSERT"]
            ),
            **make_inventory_row(
                rng.choice(keys),
                rng.choice(["5", "10", " 20", "0", "x", None]),
                site="",
            ),
        }
        for change_id in range(50)
    ]
    return changes + changes[:7]


def _make_dirty_windows(rng: random.Random) -> list[dict]:
    windows = []
    for window_id in range(45):
        starts_at = _random_time(rng)
        windows.append(
            {
                "window_id": window_id,
                "device_id": rng.choice(["A", "A ", "B", "C", "b", None]),
                "interface_id": rng.choice([None, "eth1/1", " eth1/3", "eth1/4", ""]),
                "starts_at": None if window_id % 11 == 0 else starts_at,
                "ends_at": starts_at
                + timedelta(minutes=rng.choice([-30, 0, 20, 60, 200])),
            }
        )
    open_ended = {
        "window_id": 99,
        "device_id": "D",
        "starts_at": START + timedelta(hours=5),
    }
    device_wide = {
        **open_ended,
        "window_id": 98,
        "device_id": "A",
        "ends_at": START + 80 * STEP,
    }
    return [*windows, open_ended, device_wide]


_GOOD_LINES = [
    "A,eth1/1,2026-03-07 10:00:00,1,2,10,up,3,P1",
    '"A","eth1/1","2026-03-07T10:05:00+05:30","5","","10","NULL",NULL,"P,2"',
    ' A ,東,, 7 ,,,null,,"say ""hi"", then go"',
    ",,,,,,,,",
]
_BAD_LINES = [
    'A,eth1/1,2026-03-07 10:00:00,"1,024",2,10,up,3,P3',
    "A,eth1/1,yesterday,1,2,10,up,3,P4",
    "A,eth1/1",
    "A,eth1/1,2026-03-07 10:00:00,1,2,10,up,3,P5,",
    "# warning: " + "x" * 5000,
    '"' + "y," * 5000 + '"',
    "   ",
    "\t",
    POLL_HEADER,
]


def _make_dirty_lines(rng: random.Random) -> list[dict]:
    lines = [{"file_name": "headless.csv", "line_no": 2, "line_text": POLL_HEADER}]
    for file_index, header in enumerate(
        [POLL_HEADER, POLL_HEADER.upper(), "", POLL_HEADER]
    ):
        file_lines = [
            header,
            *rng.choices([*_GOOD_LINES, *_BAD_LINES, ""], k=20 * file_index),
        ]
        for line_no, text in enumerate(file_lines, 1):
            lines.append(
                {
                    "file_name": f"{file_index}.csv",
                    "line_no": line_no,
                    "line_text": text,
                }
            )
    return lines


def _make_dirty_uploads(rng: random.Random) -> list[dict]:
    inventory = ['A ,eth1/1,"South, hall ""Ø""", 10 ,core', 'A,eth1/1,NULL,"",null']
    files = [
        ("polls", "\n".join([POLL_HEADER, *_GOOD_LINES])),
        ("polls", "\r\n".join([POLL_HEADER, "", *_GOOD_LINES, "", ""])),
        ("polls", "\n" + _GOOD_LINES[0]),
        ("polls", ""),
        ("polls", POLL_HEADER),
        *(
            ("polls", f"{POLL_HEADER}\n{_GOOD_LINES[0]}\n{line}\n")
            for line in _BAD_LINES
        ),
        ("master", "\r\n".join([MASTER_HEADER, *inventory])),
        ("master", f"{MASTER_HEADER}\n"),
        ("master", ""),
        ("master", f"{MASTER_HEADER}\nA,eth1/1,North,10M,core"),
        ("master", f"{MASTER_HEADER}\nA,eth1/1,North,10"),
        ("Polls", POLL_HEADER),
    ]
    return [
        {
            "upload_id": upload_id,
            "file_name": rng.choice(["one.csv", "two.csv"]),
            "layout": layout,
            "uploaded_at": START + timedelta(hours=rng.randrange(3)),
            "body": body,
        }
        for upload_id, (layout, body) in enumerate(files * 3)
    ]


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all six input tables with many nulls, duplicates, ties and malformed values, and three hot keys."""
    rng = random.Random(seed)
    return {
        "if_polls": _make_dirty_polls(rng),
        "if_master": _make_dirty_master(),
        "if_master_changes": _make_dirty_changes(rng),
        "outage_windows": _make_dirty_windows(rng),
        "poll_lines": _make_dirty_lines(rng),
        "stage_files": _make_dirty_uploads(rng),
    }
