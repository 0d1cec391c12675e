"""Cluster customers into peer groups by channel usage.

Uses k-means, initialised from each customer's most used channel. MLlib initialises from a sample that
depends on partitioning. This initialisation is deterministic and needs no seed, so reruns give the same
assignments. No iteration can increase the error, so the fit is at least as good as grouping by main channel.
"""

import warnings
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    map_from_arrays,
    rint,
    sqrt,
    try_element_at,
)

from caudal import bank
from caudal.plans.views import current_transactions, is_approved
from caudal.sources.schemas import TRANSACTIONS
from caudal.sources.storage import materialize
from caudal.sources.tables import read_table

MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 0.005
# Shares are summed as fixed-point integers so that centroids do not depend on summation order.
_FIXED_POINT_SCALE = 2**26

Centroids = dict[int, list[float]]


class ClusterFit(NamedTuple):
    """The centroids of the non-empty clusters and the within-cluster sum of squared distances."""

    centres: Centroids
    error: float


def build_channel_profiles(transactions_df: DataFrame) -> DataFrame:
    """Count each customer's approved ``transactions`` on known channels and compute each channel's share."""
    channel = col("channel")
    return (
        current_transactions(transactions_df)
        .filter(
            is_approved()
            & col("customer_id").isNotNull()
            & channel.isin(*bank.CHANNELS)
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            *[
                (count_if(channel == name) / count("*")).alias(name)
                for name in bank.CHANNELS
            ],
        )
    )


def _squared_distance(centre: Column | list[float]) -> Column:
    diffs = [col(name) - centre[axis] for axis, name in enumerate(bank.CHANNELS)]
    return sum(diff * diff for diff in diffs)


def _centroids_to_map(centroids: Centroids) -> Column:
    return map_from_arrays(lit(list(centroids)), lit(list(centroids.values()))).cast(
        "map<int,array<double>>"
    )


def _nearest_cluster(centroids: Centroids) -> Column:
    distances = array(*map(_squared_distance, centroids.values()))
    return element_at(
        lit(list(centroids)),
        array_position(distances, array_min(distances)).cast("int"),
    )


def _compute_centroids(profiles_df: DataFrame, assignment: Column) -> ClusterFit:
    def fixed_point_sum(value: Column) -> Column:
        return F.sum(rint(value * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE

    mean = array(*[fixed_point_sum(col(name)) / count("*") for name in bank.CHANNELS])
    sum_squares = fixed_point_sum(_squared_distance([0.0] * len(bank.CHANNELS)))
    cluster_stats = sorted(
        profiles_df.groupBy(assignment).agg(mean, sum_squares, count("*")).collect()
    )
    error = sum(
        sum_squares - size * sum(share**2 for share in centroid)
        for _, centroid, sum_squares, size in cluster_stats
    )
    return ClusterFit(
        {cluster_id: centroid for cluster_id, centroid, _, _ in cluster_stats}, error
    )


def cluster_profiles(
    profiles_df: DataFrame, most_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Add each customer's ``cluster_no`` and ``distance`` to that cluster's centroid.

    Warns if k-means has not converged after ``most_steps`` iterations.
    """
    profiles_df = materialize(profiles_df)
    shares = array(*bank.CHANNELS)
    assignment = (array_position(shares, array_max(shares)) - 1).cast("int")
    fit = _compute_centroids(profiles_df, assignment)
    converged, iteration = not fit.centres, 0
    while not converged and iteration < most_steps:
        assignment = _nearest_cluster(fit.centres)
        iteration = iteration + 1
        previous_fit = fit
        fit = _compute_centroids(profiles_df, assignment)
        converged = previous_fit.error - fit.error <= CONVERGENCE_TOLERANCE * abs(
            previous_fit.error
        )
    if not converged:
        warnings.warn(
            f"the peer groups had not settled after {most_steps} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    assigned_centroid = try_element_at(
        _centroids_to_map(fit.centres), col("cluster_no")
    )
    return profiles_df.withColumn("cluster_no", assignment).withColumn(
        "distance", sqrt(_squared_distance(assigned_centroid))
    )


def aml_behaviour_clusters(
    spark: SparkSession, data_dir: str, *, most_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Cluster customers by channel usage into at most five peer groups for monitoring."""
    clustered_df = cluster_profiles(
        build_channel_profiles(read_table(spark, data_dir, TRANSACTIONS)), most_steps
    )
    return clustered_df.select("customer_id", "transactions", "cluster_no", "distance")
