"""Cluster devices by usage profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.functions.features import CPU, DISTANCE, NETWORK, RATE_ONLY, SCREEN
from drainsift.operators.cohort import Cohort
from drainsift.workspace import checkpoint

# Clustering features: the fraction of a device's baskets that have each label.
USAGE_SHARES = {
    "busy_share": (CPU, "q4"),
    "bright_share": (SCREEN, "q4"),
    "mobile_share": (NETWORK, "mobile"),
    "moving_share": (DISTANCE, "yes"),
}

_MAX_KMEANS_RUNS = 10
_ACCEPTABLE_SPREAD = 0.6


def build_usage_profiles(flat_df: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Compute :data:`USAGE_SHARES` per device with at least ``min_baskets``, fitting cut points on all records."""
    cohort = Cohort(
        flat_df, RATE_ONLY.extended(feature for feature, _ in USAGE_SHARES.values())
    )
    shares = [
        F.avg(F.col(feature.label_column).eqNullSafe(label).cast("int")).alias(name)
        for name, (feature, label) in USAGE_SHARES.items()
    ]
    by_device = cohort.labelled.filter(F.col("uuid").isNotNull()).groupBy("uuid")
    return (
        by_device.agg(F.count("*").alias("baskets"), *shares)
        .filter(F.col("baskets") >= min_baskets)
        .drop("baskets")
    )


def cluster_profiles(
    profiles: DataFrame, k: int, seed: int
) -> tuple[DataFrame, list[dict[str, float]]]:
    """Run k-means and return the profiles with a ``cluster_no``, plus the centroids ordered by cluster number.

    k-means can converge to a poor local optimum, so it is restarted while a cluster is empty or most of the variance
    is unexplained, and the best run is used. With at most ``k`` distinct profiles, each gets its own cluster.
    """
    points = checkpoint(
        profiles.withColumn("features", array_to_vector(F.array(*USAGE_SHARES)))
    )
    sum_squares_expr = sum(F.var_pop(share) for share in USAGE_SHARES) * F.count("*")
    num_distinct, total_sum_squares = points.agg(
        F.count_distinct(*USAGE_SHARES), sum_squares_expr
    ).first()
    if num_distinct <= k:
        centroids = sorted(points.select(*USAGE_SHARES).distinct().collect())
        centroid_array = F.lit([list(row) for row in centroids]).cast(
            "array<array<double>>"
        )
        cluster_no = (
            F.array_position(centroid_array, F.array(*USAGE_SHARES)).cast("int") - 1
        )
        return points.drop("features").withColumn("cluster_no", cluster_no), [
            row.asDict() for row in centroids
        ]

    runs = []
    for attempt in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=k, seed=seed + attempt, maxIter=100, tol=1e-5, predictionCol="cluster_no"
        ).fit(points)
        num_empty = min(k, num_distinct) - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        runs.append((num_empty, model.summary.trainingCost, attempt, model))
        if (
            not num_empty
            and model.summary.trainingCost <= _ACCEPTABLE_SPREAD * total_sum_squares
        ):
            break
    best_model = min(runs)[-1]
    centroids = [
        dict(zip(USAGE_SHARES, centroid.tolist()))
        for centroid in best_model.clusterCenters()
    ]
    return best_model.transform(points).drop("features"), centroids
