"""Tests of estimators and models against brute-force results, synthetic ground truth or holdout data."""

from __future__ import annotations

import hashlib
import math
import random
import statistics
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from linkgauge import Marts
from linkgauge.functions.expressions import derive
from linkgauge.models.recovery import recover_wraps
from linkgauge.operators.intervals import build_intervals
from linkgauge.plans import catalog, counters, learning, quality
from linkgauge.schemas import INTERFACE_KEYS
from tests import samples
from tests.samples import START, STEP, COUNTER_MODULUS
from tests.support import to_tuples, run_reference_sql

KEYS = list(INTERFACE_KEYS)
MBPS_PER_OCTET = 8 / 300 / 1e6


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def load_deltas_by_interface(data_dir: str) -> dict[tuple, list[tuple]]:
    """Return (interval start, inbound octet delta) pairs for each interface, skipping null deltas."""
    pairs = run_reference_sql("corrected_pairs", data_dir).select(
        [*KEYS, "bucket_start", "in_octets_delta"]
    )
    series = {}
    for device, interface, start, octets in to_tuples(pairs):
        if octets is not None:
            series.setdefault((device, interface), []).append((start, octets))
    return series


def clip_by_brute_force(values: list[int]) -> tuple:
    inliers, iterations = values, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
        next_inliers = [
            value for value in inliers if (value - mean) ** 2 <= 9 * variance
        ]
        if len(next_inliers) == len(inliers):
            rate_stats = (
                float(mean) * MBPS_PER_OCTET,
                math.sqrt(variance) * MBPS_PER_OCTET,
            )
            return len(values), len(inliers), iterations, *rate_stats
        inliers, iterations = next_inliers, iterations + 1


def test_clipping_keeps_rate_at_exactly_three_sigma(either_spark, tmp_path):
    boundary_polls = samples.make_regular_polls(
        ("A", "1"), ([10**9 + 1] * 9 + [10**9 + 8]) * 50
    )
    outlier_polls = samples.make_regular_polls(
        ("B", "1"), ([10**9 + 1] * 10 + [10**9 + 8]) * 50
    )
    data_dir = samples.write_tables(tmp_path, if_polls=boundary_polls + outlier_polls)
    baseline_df = learning.clipped_baseline(either_spark, data_dir)
    counts_df = baseline_df.select("device_id", "samples", "kept")
    assert sorted(to_tuples(counts_df)) == [("A", 500, 500), ("B", 550, 500)]


def test_forecast_has_no_leakage_from_holdout_period(spark, tmp_path):
    rng = random.Random(2)
    train_deltas = [rng.randrange(10**8) for _ in range(288)]
    holdout_deltas = {("A", "1"): [5] * 288, ("B", "1"): [10**9] * 288}
    polls = [
        row
        for key in holdout_deltas
        for row in samples.make_regular_polls(key, train_deltas + holdout_deltas[key])
    ]
    data_dir = samples.write_tables(tmp_path, if_polls=polls)
    forecast_df = learning.throughput_forecast(
        spark, data_dir, START + timedelta(days=1)
    )
    forecasts = to_tuples(forecast_df.select("hour_start", "forecast_mbps"))
    assert len(forecasts) == 48 and len(set(forecasts)) == 24


def test_forecast_applies_seasonality_only_if_pattern_repeats(spark, tmp_path):
    daily_pattern = [10**8 * (1 + slot // 12 % 2) for slot in range(288)]
    histories = {
        ("repeats", "1"): daily_pattern * 3,
        ("does not", "1"): daily_pattern + daily_pattern[::-1] + daily_pattern,
    }
    polls = [
        row
        for key in histories
        for row in samples.make_regular_polls(key, histories[key])
    ]
    data_dir = samples.write_tables(tmp_path, if_polls=polls)
    forecasts = learning.throughput_forecast(
        spark, data_dir, START + timedelta(days=2)
    ).collect()
    assert len(forecasts) == 48
    for row in forecasts:
        expected = (
            row.actual_mbps if row.device_id == "repeats" else 1.5e8 * MBPS_PER_OCTET
        )
        assert row.forecast_mbps == pytest.approx(expected)


def test_role_classifier_accuracy_on_holdout_interfaces(spark, large_dir):
    predictions = learning.role_classifier(spark, large_dir).collect()
    for row in predictions:
        digest = hashlib.sha256(
            f"{row.device_id}||{row.interface_id}".encode()
        ).hexdigest()
        assert row.held_out == (digest[0] in "0123")
    assert {row.predicted_role for row in predictions} == {"access", "edge", "core"}
    holdout_rows = [row for row in predictions if row.held_out and row.known_role]
    assert len(holdout_rows) >= 100
    assert (
        statistics.fmean(row.predicted_role == row.known_role for row in holdout_rows)
        >= 0.8
    )


def test_reboot_classifier_auc_on_holdout_days(spark, large_dir):
    predictions = learning.reboot_classifier(spark, large_dir).toArrow().to_pandas()
    assert predictions.reboot_probability.between(0, 1).all()
    holdout_scores = (
        predictions[predictions.held_out].groupby("is_reboot").reboot_probability
    )
    reboot_scores, wrap_scores = (
        holdout_scores.get_group(label).to_numpy() for label in (True, False)
    )
    assert min(len(reboot_scores), len(wrap_scores)) >= 50
    roc_auc = (np.sign(reboot_scores[:, None] - wrap_scores).mean() + 1) / 2
    assert roc_auc >= 0.9


def test_classifiers_return_defaults_without_training_data(spark, tmp_path):
    polls = [
        samples.make_poll(("A", "1"), START + n * STEP, octets)
        for n, octets in enumerate([9, 3])
    ]
    data_dir = samples.write_tables(tmp_path, if_polls=polls)
    (role_row,) = learning.role_classifier(spark, data_dir).collect()
    assert (role_row.known_role, role_row.predicted_role) == (None, "access")
    (reboot_row,) = learning.reboot_classifier(spark, data_dir).collect()
    assert (reboot_row.is_reboot, reboot_row.reboot_probability) == (None, 0.5)


def test_detects_level_shifts_but_ignores_seasonality_and_bursts(spark, tmp_path):
    rng = random.Random(3)
    factors = {
        "steady": lambda hour: 1,
        "burst": lambda hour: 4 if 40 <= hour < 43 else 1,
        "rerouted in": lambda hour: 2.5 if hour >= 37 else 1,
        "rerouted out": lambda hour: 0.3 if hour >= 50 else 1,
    }
    polls = []
    for device, factor in factors.items():
        hours = [slot // 12 for slot in range(4 * 288)]
        loads = [(3 if 9 <= hour % 24 < 21 else 1) * factor(hour) for hour in hours]
        deltas = [int(10**8 * load * rng.uniform(0.9, 1.1)) for load in loads]
        polls += samples.make_regular_polls((device, "1"), deltas)
    data_dir = samples.write_tables(tmp_path, if_polls=polls)
    shifts_df = learning.level_shift_detection(spark, data_dir)
    assert sorted(
        to_tuples(shifts_df.select("device_id", "shift_at", "direction", "factor"))
    ) == [
        ("rerouted in", START + timedelta(hours=37), "up", pytest.approx(2.5, rel=0.1)),
        (
            "rerouted out",
            START + timedelta(hours=50),
            "down",
            pytest.approx(0.3, rel=0.1),
        ),
    ]


def test_recovers_wraps_across_missed_polls(either_spark, tmp_path):
    rng = random.Random(4)
    key = ("A", "1")
    deltas = [rng.randrange(19 * 10**8, 21 * 10**8) for _ in range(500)]
    polls = samples.make_regular_polls(key, deltas)
    data_dir = samples.write_tables(
        tmp_path,
        if_polls=polls[:201] + polls[210:],
        if_master=[samples.make_inventory_row(key, "100")],
    )
    (gap,) = counters.multi_wrap_recovery(either_spark, data_dir).collect()
    true_octets = sum(deltas[200:210])
    assert (gap.in_octets_estimate, gap.in_extra_wraps) == (
        true_octets,
        true_octets // COUNTER_MODULUS,
    )
    assert gap.out_octets_estimate == pytest.approx(true_octets / 2, abs=1)
    assert gap.basis == "neighbours"


def test_recovers_traffic_from_counters_truncated_to_29_bits(spark, sample_dir):
    marts, modulus = Marts(spark, sample_dir), 2**29
    truncated_df = derive(marts.silver, in_octets=f"in_octets % {modulus}")
    recovered_df = recover_wraps(
        build_intervals(truncated_df, modulus=modulus), marts.dimension, modulus
    )
    slow_links_df = marts.dimension.where("rated_mbps <= 100")
    estimates = dict(
        to_tuples(
            recovered_df.join(slow_links_df, KEYS)[["poll_id", "in_octets_estimate"]]
        )
    )
    ground_truth = dict(
        to_tuples(marts.intervals.rows.select("poll_id", "in_octets_delta"))
    )
    accuracy = statistics.fmean(
        octets == ground_truth[poll_id] for poll_id, octets in estimates.items()
    )
    baseline_accuracy = statistics.fmean(
        ground_truth[poll_id] < modulus for poll_id in estimates
    )
    assert baseline_accuracy < 0.6 and accuracy > 0.75


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    polls = run_reference_sql("hashed_polls", sample_dir).to_pandas()
    polls_by_day = {None: polls, **dict(list(polls.groupby(polls.received_at.dt.date)))}
    expected = {
        day: (
            len(day_polls),
            pytest.approx(day_polls.poll_id.nunique(), rel=0.05, abs=2),
            pytest.approx(
                len(day_polls[KEYS].dropna().drop_duplicates()), rel=0.05, abs=2
            ),
        )
        for day, day_polls in polls_by_day.items()
    }
    actual = to_tuples(quality.approx_distinct_polls(spark, sample_dir))
    assert {row[0]: row[1:] for row in actual} == expected
