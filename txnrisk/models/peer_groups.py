"""K-means clustering of accounts by spending, into peer groups that can have their own rule settings."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, lit, log1p, struct

from txnrisk.functions import moments
from txnrisk.session import checkpointed

CLUSTERING_FEATURES = ("txn_count", "avg_amount", "stddev")
NUM_GROUPS = 5
MAX_ITERATIONS = 100

# K-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002

# A squared distance below this is treated as centroid rounding error rather than a distinct point.
SAME_POINT_TOLERANCE = 1e-24


def assign_peer_groups(
    profiles: DataFrame, num_groups: int = NUM_GROUPS, seed: int = 0
) -> DataFrame:
    """Assign each account a `segment` and a `point`: its log-transformed features, standardised over all accounts.

    There are fewer than `num_groups` segments only if there are fewer distinct points.
    """
    accounts = checkpointed(profiles.select("account_id", *CLUSTERING_FEATURES))
    log_features = [log1p(F.abs(feature)) for feature in CLUSTERING_FEATURES]
    feature_stats = accounts.agg(*map(moments.of_group, log_features)).first()
    if feature_stats[0] is None:
        return accounts.withColumns({"point": array(*log_features), "segment": lit(0)})

    def standardise(value: Column, stats: Row) -> Column:
        stddev = math.sqrt(stats.squared_diff / stats["count"])
        return (value - stats.mean) / stddev if stddev else lit(0.0)

    points = accounts.withColumn(
        "point", array(*map(standardise, log_features, feature_stats))
    )
    # The block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_groups, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    model = k_means.fit(points.select(array_to_vector("point").alias("features")))
    cluster_sizes = model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), cluster_sizes, strict=False)
        if size
    ]

    # Random initialisation can leave a cluster empty; reseed it with the point farthest from its nearest centroid.
    while len(centroids) < num_groups:
        farthest = points.agg(
            F.max(
                struct(
                    _nearest_centroid(centroids)["distance"].alias("distance"), "point"
                )
            )
        ).first()[0]
        if farthest.distance < SAME_POINT_TOLERANCE:
            break
        centroids.append(farthest.point)
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index as `segment`."""

    def build_distance_struct(segment: int, centroid: Sequence[float]) -> Column:
        deltas = [col("point")[axis] - value for axis, value in enumerate(centroid)]
        return struct(
            sum(delta * delta for delta in deltas).alias("distance"),
            lit(segment).alias("segment"),
        )

    return array_min(
        array(
            *(
                build_distance_struct(segment, centroid)
                for segment, centroid in enumerate(centroids)
            )
        )
    )


def describe_groups(assignments: DataFrame) -> DataFrame:
    """Summarise each segment by its account count, centroid (`centre`) and feature means."""
    return assignments.groupBy("segment").agg(
        count("*").alias("account_count"),
        array(
            *(avg(col("point")[axis]) for axis in range(len(CLUSTERING_FEATURES)))
        ).alias("centre"),
        *(avg(feature).alias(f"mean_{feature}") for feature in CLUSTERING_FEATURES),
    )
