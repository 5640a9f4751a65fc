"""Compare subjects by the hourly distribution of their steps."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.steps import walking_profiles
from pulselake.operators.neighbours import find_nearest_neighbours
from pulselake.sources.scratch import materialize

HOURS_PER_DAY = 24


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def similar_subjects(steps: DataFrame, k: int = 5, recall: float = 0.98) -> DataFrame:
    """Return each subject's ``k`` approximate nearest neighbours by profile cosine similarity, targeting ``recall``."""
    profiles = walking_profiles(steps).withColumn("length", _l2_norm(F.col("profile")))
    unit_vectors = profiles.select(
        F.col("subject_id").alias("id"),
        F.transform("profile", lambda share: share / F.col("length")).alias("vector"),
    )
    neighbours = find_nearest_neighbours(materialize(unit_vectors), k, recall)
    return neighbours.withColumnsRenamed({"id": "subject_id", "peer": "peer_id"})


def cluster_activity_profiles(
    steps: DataFrame,
    num_clusters: int = 5,
    max_iterations: int = 300,
    max_starts: int = 10,
) -> DataFrame:
    """Cluster subjects by walking profile with k-means, and return each one's ``distance`` from its centroid.

    A run is accepted only if it converges within ``max_iterations`` with no empty cluster. Raises ``RuntimeError`` if
    all ``max_starts`` runs fail.
    """
    profiles = materialize(walking_profiles(steps))
    members = _assign_clusters(profiles, num_clusters, max_iterations, max_starts)
    means = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(members.groupBy("cluster").agg(means.alias("centre")))
    distance = _l2_norm(
        F.zip_with("profile", "centre", lambda share, mean: share - mean)
    )
    return members.join(centroids, "cluster").select(
        "subject_id", "cluster", distance.alias("distance"), "peak_hour"
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, max_iterations: int, max_starts: int
) -> DataFrame:
    distinct_profiles = profiles.groupBy("profile").agg(F.count("*").alias("subjects"))
    sample = sorted(row.profile for row in distinct_profiles.take(num_clusters + 1))
    if len(sample) <= num_clusters:
        position = F.array_position(
            F.lit(sample).cast("array<array<double>>"), F.col("profile")
        )
        return profiles.withColumn("cluster", (position - 1).cast("int"))

    features = array_to_vector("profile")
    k_means = KMeans(
        k=num_clusters,
        weightCol="subjects",
        predictionCol="cluster",
        maxIter=max_iterations,
    )
    for seed in range(max_starts):
        model = k_means.setSeed(seed).fit(
            distinct_profiles.withColumn("features", features)
        )
        if (
            model.summary.numIter < max_iterations
            and sum(map(bool, model.summary.clusterSizes)) == num_clusters
        ):
            return model.transform(profiles.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"k-means did not settle on {num_clusters} clusters; raise max_iterations or max_starts"
    )
