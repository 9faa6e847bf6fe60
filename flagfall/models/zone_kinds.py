"""Cluster zones by hourly pickup profile, for example into commuter and nightlife zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import map_concurrently
from flagfall.workspace import checkpoint

MIN_ZONE_TRIPS = 30

# k-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 1_000


def build_hourly_profiles(
    trips: DataFrame, min_trips: int = MIN_ZONE_TRIPS
) -> DataFrame:
    """Build a ``profile`` of 24 hourly pickup shares per zone with at least ``min_trips`` trips."""
    shares_sql = "transform(sequence(0, 23), h -> coalesce(try_element_at(by_hour, h), 0) / trips)"
    return (
        trips.dropna(subset=["pickup_at", "pulocationid"])
        .groupBy("pulocationid", F.hour("pickup_at").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("trips") >= min_trips)
        .select("pulocationid", "trips", F.expr(shares_sql).alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each zone's ``cluster_id`` (smallest member id) and ``distance`` to the centroid.

    Produces ``num_clusters`` clusters, or one per distinct profile if there are fewer.
    """
    profiles = checkpoint(profiles)
    distinct_count = (
        profiles.select("profile").distinct().limit(num_clusters + 1).count()
    )
    if distinct_count > num_clusters:
        assignments = _run_k_means(profiles, num_clusters)
    else:
        assignments = profiles.withColumn("mean", F.col("profile"))

    # Small enough to broadcast: at most ``num_clusters`` rows.
    cluster_ids = assignments.groupBy("mean").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(cluster_ids), "mean").select(
        "pulocationid", "trips", "cluster_id", distance.alias("distance")
    )


def _run_k_means(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence and add each profile's cluster centroid as ``mean``."""
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, tol=1e-12, maxIter=MAX_ITERATIONS).fit(
            features_df
        )

    models = map_concurrently(profiles.sparkSession, fit, range(NUM_INITIALIZATIONS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = F.lit([center.tolist() for center in best_model.clusterCenters()])
    return best_model.transform(features_df).withColumn(
        "mean", F.get(centroids, "prediction")
    )
