"""Cluster interfaces by daily traffic profile, using k-means with deterministic initialization.

MLlib's k-means does not accept initial centroids and stops at a tolerance, so the iterations are
implemented here: each task computes partial sums per cluster, and Spark aggregates them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.schemas import (
    DOUBLE,
    INT,
    INTERFACE_KEYS,
    LONG,
    POLL,
    select_fields,
    build_schema,
)
from linkgauge.sources.scratch import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOURS = 24

_CELL_SCHEMA = build_schema(cell=LONG, total=DOUBLE)
_ASSIGNMENT_SCHEMA = build_schema(
    select_fields(POLL, *INTERFACE_KEYS), cluster=INT, cluster_size=LONG, peak_hour=INT
)

# Relative tolerance within which a centroid's hourly values tie for the peak hour.
_TIE_TOLERANCE = 1e-12


def build_daily_profiles(intervals: DataFrame) -> DataFrame:
    """Compute each hour's share of mean daily inbound traffic, for interfaces with data for every hour."""
    hourly_means = (
        intervals.where("in_octets_delta IS NOT NULL")
        .groupBy(*INTERFACE_KEYS, *alias_columns(hour="hour(bucket_start)"))
        .agg(*alias_columns(mean="avg(in_octets_delta)"))
    )
    daily_vectors = hourly_means.groupBy(*INTERFACE_KEYS).agg(
        *alias_columns(means="sort_array(collect_list(struct(hour, mean))).mean")
    )
    return (
        derive(
            daily_vectors, volume="aggregate(means, 0D, (total, mean) -> total + mean)"
        )
        .where(f"size(means) = {HOURS} AND volume > 0")
        .select(
            *INTERFACE_KEYS,
            *alias_columns(profile="transform(means, mean -> mean / volume)"),
        )
    )


def _to_profile_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["profile"].flatten().to_numpy().reshape(-1, HOURS)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point, breaking ties by lowest index."""
    return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)


def _compute_cluster_stats(
    profiles: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> np.ndarray:
    """Return one row per cluster: size, members gained since ``prev_centroids``, and sum of all member profiles."""
    shape = (len(centroids), 2 + HOURS)

    def aggregate_partition(batches):
        totals = np.zeros(shape)
        for points in map(_to_profile_matrix, batches):
            labels = _find_nearest_centroids(points, centroids)
            reassigned = labels != (
                -1
                if prev_centroids is None
                else _find_nearest_centroids(points, prev_centroids)
            )
            np.add.at(
                totals,
                labels,
                np.column_stack([np.ones(len(points)), reassigned, points]),
            )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = profiles.select("profile").mapInArrow(
        aggregate_partition, _CELL_SCHEMA
    )
    totals = np.zeros(shape)
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        totals.flat[cell] = total
    return totals


def _fit_kmeans(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means until no assignment changes; return the centroids and cluster sizes."""
    prev_centroids = None
    while True:
        sizes, reassigned, sums = np.hsplit(
            _compute_cluster_stats(profiles, centroids, prev_centroids), [1, 2]
        )
        if not reassigned.any():
            return centroids, sizes.ravel().astype("int64")
        prev_centroids = centroids
        centroids = np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the output of ``build_daily_profiles``; each initial centroid covers one block of hours."""
    initial_centroids = np.zeros((num_clusters, HOURS))
    for cluster_id, hours in enumerate(np.array_split(np.arange(HOURS), num_clusters)):
        initial_centroids[cluster_id, hours] = 1 / len(hours)
    profiles = materialize(profiles)
    centroids, sizes = _fit_kmeans(profiles, initial_centroids)
    is_peak = centroids >= centroids.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE)
    peak_hours = is_peak.argmax(axis=1).astype("int32")

    def assign_clusters(batches):
        for batch in batches:
            labels = _find_nearest_centroids(
                _to_profile_matrix(batch), centroids
            ).astype("int32")
            columns = [
                *batch.select(INTERFACE_KEYS).columns,
                labels,
                sizes[labels],
                peak_hours[labels],
            ]
            yield pa.record_batch(columns, names=_ASSIGNMENT_SCHEMA.names)

    return profiles.mapInArrow(assign_clusters, _ASSIGNMENT_SCHEMA)
