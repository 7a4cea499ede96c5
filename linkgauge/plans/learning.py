"""Baselines, anomalies, forecasts and classifiers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkgauge.marts import open_marts
from linkgauge.models import baseline, changes, classifiers, forecast, profiles

# Default train/test split: models train on data before this time and are tested on the rest.
TRAINING_CUTOFF = datetime(2026, 4, 1)


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interface's baseline rate by iteratively removing spikes until none remain."""
    marts = open_marts(spark, data_dir)
    return baseline.compute_clipped_baseline(
        marts.intervals, interval_s=marts.interval_s
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals that are outliers for their interface and hour of day."""
    marts = open_marts(spark, data_dir)
    return changes.traffic_anomalies(marts.intervals, interval_s=marts.interval_s)


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours at which an interface's traffic had a sustained level shift."""
    return changes.detect_level_shifts(open_marts(spark, data_dir).intervals.rows)


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interfaces into four clusters by daily load profile."""
    intervals = open_marts(spark, data_dir).intervals.rows
    return profiles.cluster_profiles(profiles.build_daily_profiles(intervals))


def throughput_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly inbound rates for the holdout period."""
    return forecast.forecast_throughput(
        open_marts(spark, data_dir).intervals.rows, cutoff
    )


def role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each interface's role from its traffic."""
    marts = open_marts(spark, data_dir)
    return classifiers.classify_roles(marts.intervals.rows, marts.dimension)


def reboot_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Distinguish reboots from wraps using only counters, for devices that report no uptime."""
    marts = open_marts(spark, data_dir)
    return classifiers.classify_reboots(marts.intervals, cutoff, marts.modulus)
