"""Cluster instruments by their return profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, sqrt, xxhash64, zip_with

from fundlake.models.profiles import Profiles, dot

_MIN_TASKS = 8
_PROFILES_PER_TASK = 50_000


def instrument_clusters(profiles: Profiles, num_clusters: int, seed: int) -> DataFrame:
    """Return each instrument's k-means cluster and its distance from the cluster centroid."""
    points = profiles.rows.withColumn("features", array_to_vector("profile"))
    # KMeans fails if k exceeds the number of distinct points.
    num_clusters = (
        profiles.rows.select(xxhash64("profile")).distinct().limit(num_clusters).count()
    )
    if num_clusters > 1:
        # Initial centroids are sampled per partition, so partitioning must depend only on the data.
        num_partitions = max(_MIN_TASKS, profiles.count // _PROFILES_PER_TASK)
        partitioned = points.repartition(
            num_partitions, "instrument_id"
        ).sortWithinPartitions("instrument_id")
        model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
            partitioned
        )
        assignments = model.transform(points)
    else:
        assignments = points.withColumn("cluster_id", lit(0))

    centroid = vector_to_array(Summarizer.mean(col("features")))
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("mean"))
    return (
        assignments.join(broadcast(centroids), "cluster_id")
        .withColumn(
            "offset", zip_with("profile", "mean", lambda value, mean: value - mean)
        )
        .select(
            "instrument_id",
            "return_count",
            "cluster_id",
            sqrt(dot("offset", "offset")).alias("distance"),
        )
    )
