"""Clustering of accounts by hourly login profile, to separate people, nightly jobs and services."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    count,
    lit,
    pmod,
    sqrt,
    transform,
    when,
    zip_with,
)

from gatebook.distributed.joins import broadcast_if_small
from gatebook.distributed.training import repartition_deterministically
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.text import fold_columns

HOURS = range(24)

_SMOOTHING_KERNEL = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}
_CONCENTRATION_WEIGHT = 2.0


def build_hourly_profiles(logins: DataFrame, min_logins: int = 10) -> DataFrame:
    """Build a ``profile`` of login shares by UTC hour for accounts with at least ``min_logins``."""
    hourly_counts = logins.groupBy(
        *fold_columns("login_name"), F.hour("event_ts").alias("hour")
    ).count()
    total = F.sum("count")
    shares = [
        F.sum(when(col("hour") == h, col("count")).otherwise(0)) / total for h in HOURS
    ]
    return (
        hourly_counts.filter(col("login_name") != "")
        .groupBy("login_name")
        .agg(total.alias("n_logins"), array(shares).alias("profile"))
        .filter(col("n_logins") >= min_logins)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign ``cluster_id`` with k-means. The result is deterministic for the same profiles."""
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    repartitioned = repartition_deterministically(profiles, ["login_name"])
    features = repartitioned.withColumn(
        "features", array_to_vector(_clustering_features(col("profile")))
    )
    k_means = KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id")
    return checkpoint(k_means.fit(features).transform(features).drop("features"))


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's mean profile (``centre``) and account count."""
    centroid = array([avg(col("profile")[hour]) for hour in HOURS])
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("n_accounts"), centroid.alias("centre")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each account's Euclidean ``distance`` from its cluster centroid."""
    return clustered.join(broadcast_if_small(centroids), "cluster_id").select(
        "login_name",
        "n_logins",
        "cluster_id",
        _euclidean_distance("profile", "centre").alias("distance"),
    )


def _clustering_features(profile: Column) -> Column:
    """Build the feature array: the smoothed hourly profile and a measure of its concentration.

    On raw profiles, jobs at 02:00 and 03:00 are the maximum distance apart, so k-means would waste
    clusters on single hours. Smoothing across adjacent hours brings such profiles closer together.
    """

    def smooth(hour: Column) -> Column:
        terms = [
            weight * profile[pmod(hour + offset, 24)]
            for offset, weight in _SMOOTHING_KERNEL.items()
        ]
        return sqrt(sum(terms) / sum(_SMOOTHING_KERNEL.values()))

    concentration = _CONCENTRATION_WEIGHT * _l2_norm(profile)
    return array_append(transform(profile, lambda _, hour: smooth(hour)), concentration)


def _euclidean_distance(a: str, b: str) -> Column:
    return _l2_norm(zip_with(a, b, lambda x, y: x - y))


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
