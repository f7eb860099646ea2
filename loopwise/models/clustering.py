"""K-means clustering of detectors by their daily traffic profiles."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import hour_of_day
from loopwise.operators.series import SERIES_KEY
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved

log = logging.getLogger(__name__)

_HOURS_PER_DAY = 24
_MAX_ITERATIONS = 300
# Centroid movement below this is floating-point noise caused by summation order.
_CONVERGENCE_TOLERANCE = 1e-12
_SEEDS = range(1, 11)


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build a `profile` of each hour's share of daily flow for every detector with flow data for all 24 hours."""
    hourly_flows = (
        readings.filter(F.col("flow") >= 0)
        .groupBy(*SERIES_KEY, hour_of_day().alias("hour"))
        .agg(F.avg("flow").alias("flow"))
    )
    return (
        hourly_flows.groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "flow"))).alias("hours"),
            F.sum("flow").alias("total"),
        )
        .filter((F.size("hours") == _HOURS_PER_DAY) & (F.col("total") > 0))
        .select(
            *SERIES_KEY,
            F.transform("hours", lambda hour: hour.flow / F.col("total")).alias(
                "profile"
            )
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster_id` and each profile's `distance` from its cluster centroid.

    The number of clusters is capped at the number of distinct profiles.
    """
    profiles = saved(profiles.withColumn("features", array_to_vector("profile")))
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    labelled = (
        _assign_clusters(profiles, num_clusters)
        if num_clusters > 1
        else profiles.withColumn("cluster_id", F.lit(0))
    )
    centroid = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(_HOURS_PER_DAY)]
    )
    centroids = labelled.groupBy("cluster_id").agg(centroid.alias("centre"))
    joined = Lookup(centroids, ["cluster_id"], at_most=num_clusters).onto(labelled)
    return joined.select(
        *SERIES_KEY,
        "profile",
        "cluster_id",
        _euclidean_distance("profile", "centre").alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if the initialisation leaves a cluster empty."""
    k_means = KMeans(
        k=num_clusters,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster_id",
    )
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    else:
        log.warning(
            "k-means filled fewer than %d clusters in all %d attempts",
            num_clusters,
            len(_SEEDS),
        )
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("k-means had not converged after %d iterations", _MAX_ITERATIONS)
    return model.transform(profiles)


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
