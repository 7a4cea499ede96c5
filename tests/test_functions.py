"""Unit tests for parsing, time arithmetic and counter logic."""

from __future__ import annotations

import hashlib
from datetime import datetime
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from linkgauge.functions import clock
from linkgauge.functions.counters import (
    completed_wraps,
    counter_reading,
    mbps,
    utilisation,
)
from linkgauge.functions.parsing import parse
from linkgauge.functions.text import csv_field_count, csv_fields, row_hash
from linkgauge.operators.intervals import build_intervals
from linkgauge.schemas import (
    DOUBLE,
    INT,
    LONG,
    POLL,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from linkgauge.sources.inputs import create_small_dataframe
from tests.samples import START, STEP, COUNTER_MODULUS
from tests.support import to_tuples


def assert_maps(spark, column, input_type, cases: dict) -> None:
    """Assert that ``column``, an expression over ``x``, maps each key of ``cases`` to its value."""
    df = create_small_dataframe(
        spark, ([value] for value in cases), build_schema(x=input_type)
    )
    assert dict(to_tuples(df.select("x", column))) == cases


def make_silver(spark, readings: dict[str, list[tuple]]):
    """Build a DataFrame of evenly spaced polls from each device's (counter, uptime) readings."""
    polls = [
        (
            device,
            "eth1/1",
            START + n * STEP,
            octets,
            octets,
            10,
            "up",
            uptime,
            f"{device}-{n}",
        )
        for device, series in readings.items()
        for n, (octets, uptime) in enumerate(series)
    ]
    return create_small_dataframe(spark, polls, POLL)


def test_integers_are_parsed_strictly(spark):
    valid = {"7": 7, "+007": 7, "-1": -1, " \t42\r\n": 42, "2147483647": 2**31 - 1}
    # Synthetic malformed values.
    invalid = [
        "",
        " ",
        "12.0",
        "1E5",
        "1,024",
        "1 2",
        "４２",
        "-",
        "2147483648",
        "7\x00",
        "\xa07",
        None,
    ]
    assert_maps(spark, parse("x", INT), STRING, valid | dict.fromkeys(invalid))


def test_timestamps_are_parsed_into_utc(spark):
    valid = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        " 2026-03-08T02:30:00.1234569Z\t": datetime(2026, 3, 8, 2, 30, 0, 123456),
        "2026-03-08T02:30:00+05:30": datetime(2026, 3, 7, 21),
        "2026-03-08T02:30:00.5-00:30": datetime(2026, 3, 8, 3, 0, 0, 500000),
    }
    # Synthetic malformed values.
    invalid = [
        "2026-02-30 10:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08T02:30:00+25:00",
        "2026",
        "now",
    ]
    assert_maps(
        spark, parse("x", TIMESTAMP_NTZ), STRING, valid | dict.fromkeys(invalid)
    )


def test_slots_ignore_daylight_saving_and_round_down_before_1970(spark):
    slot_starts = {
        datetime(2026, 3, 8, 2, 34, 59, 999999): datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 2, 35): datetime(2026, 3, 8, 2, 35),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23, 55),
    }
    assert_maps(spark, clock.slot_start("x"), TIMESTAMP_NTZ, slot_starts)
    assert_maps(
        spark,
        clock.from_epoch_micros(clock.epoch_micros("x")),
        TIMESTAMP_NTZ,
        {ts: ts for ts in slot_starts},
    )


def test_row_hash_distinguishes_null_from_null_string(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    hashes = {
        "東 ": sha256_hex("東 ||東 "),
        "NULL": sha256_hex("NULL||NULL"),
        None: sha256_hex("<null>||<null>"),
    }
    assert_maps(spark, row_hash(["x", "x"]), STRING, hashes)


def test_splits_csv_lines_with_any_field_count(spark):
    wide_line = "a,b" + ",c" * 50_000
    counts = {"": 1, ",": 2, '"a,b",c': 2, '"a"",b",': 2, wide_line: 50_002}
    assert_maps(spark, csv_field_count("x"), STRING, counts)
    fields = {
        "a": {"one": "a", "two": None},
        ' a ,"b,""c"""': {"one": " a ", "two": 'b,"c"'},
        '"",NULL,extra': {"one": None, "two": "NULL"},
        "#a,b": {"one": "#a", "two": "b"},
        "\x00a,b": {"one": "\x00a", "two": "b"},
        "\ufeffa,b": {"one": "\ufeffa", "two": "b"},
        wide_line: {"one": "a", "two": "b"},
    }
    assert_maps(
        spark, csv_fields("x", build_schema(one=STRING, two=STRING)), STRING, fields
    )


def test_rates_are_null_on_division_by_zero(spark):
    assert_maps(spark, mbps("375000000", "x"), LONG, {300: 10.0, 0: None, None: None})
    assert_maps(spark, utilisation("8D", "x"), DOUBLE, {10.0: 80.0, 0.0: None})


def test_total_splits_into_wrap_count_and_counter_reading(spark):
    assert_maps(
        spark,
        counter_reading("x"),
        LONG,
        {0: 0, COUNTER_MODULUS: 0, 3 * COUNTER_MODULUS + 5: 5, -1: COUNTER_MODULUS - 1},
    )
    assert_maps(
        spark,
        completed_wraps("x"),
        LONG,
        {0: 0, COUNTER_MODULUS: 1, 3 * COUNTER_MODULUS + 5: 3, -1: -1},
    )


def test_flags_and_deltas_for_all_counter_and_uptime_transitions(spark):
    next_readings = {"rises": 150, "falls": 40, "unknown": None}
    readings = {
        f"counter {counter}, uptime {uptime}": [
            (100, 100),
            (next_readings[counter], next_readings[uptime]),
        ]
        for counter in next_readings
        for uptime in next_readings
    }
    intervals = build_intervals(make_silver(spark, readings)).rows.collect()
    assert {
        r.device_id: (r.reboot_flag, r.wrap_flag, r.in_octets_delta) for r in intervals
    } == {
        "counter rises, uptime rises": (False, False, 50),
        "counter falls, uptime rises": (False, True, COUNTER_MODULUS - 60),
        "counter unknown, uptime rises": (False, None, None),
        "counter rises, uptime falls": (True, False, None),
        "counter falls, uptime falls": (True, False, None),
        "counter unknown, uptime falls": (True, False, None),
        "counter rises, uptime unknown": (None, False, 50),
        "counter falls, uptime unknown": (None, None, COUNTER_MODULUS - 60),
        "counter unknown, uptime unknown": (None, None, None),
    }


def test_delta_is_null_on_overflow(spark):
    silver_df = make_silver(spark, {"A": [(-(2**63), 1), (2**63 - 1, 2)]})
    assert to_tuples(build_intervals(silver_df).rows.select("raw_in", "in_mbps")) == [
        (None, None)
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.sampled_from([16, 32, 48]), st.data())
def test_wrap_correction_recovers_deltas_for_any_counter_width(spark, bits, data):
    deltas = data.draw(st.lists(st.integers(0, 2**bits - 1), min_size=5, max_size=60))
    readings = [
        (total % 2**bits, n) for n, total in enumerate(accumulate([0, *deltas]))
    ]
    intervals_df = build_intervals(
        make_silver(spark, {"A": readings}), modulus=2**bits
    ).rows
    sorted_rows = sorted(to_tuples(intervals_df.select("poll_ts", "in_octets_delta")))
    assert [octets for _, octets in sorted_rows] == deltas
