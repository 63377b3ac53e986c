"""Behavioural segments: k-means over standardised recency, frequency and spend."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    when,
)

from tillcast.session import materialize

NUM_CLUSTERS = 5
SEED = 42
MAX_ITERATIONS = 300
# K-means has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.003

_COORDINATE_COLUMNS = ("_recency", "_frequency", "_spend")


def _with_coordinates(features: DataFrame) -> DataFrame:
    """Add standardised recency, log-frequency and log-spend columns.

    The log transform prevents a few very large accounts from each forming their own cluster.
    """
    unscaled_cols = (
        col("recency"),
        log("frequency"),
        log1p(greatest("price_sum", lit(0.0))),
    )
    moments = features.select(
        [array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in unscaled_cols]
    ).first()
    return features.withColumns(
        {
            name: (value - mean) / stddev if stddev else lit(0.0)
            for name, value, (mean, stddev) in zip(
                _COORDINATE_COLUMNS, unscaled_cols, moments, strict=True
            )
        }
    )


def _compute_centroids(clustered: DataFrame) -> dict[int, list[float]]:
    centroids = clustered.groupBy("cluster").agg(*map(avg, _COORDINATE_COLUMNS))
    return {cluster_id: centroid for cluster_id, *centroid in centroids.collect()}


def _distance_to(point: Sequence[float]) -> Column:
    return sqrt(
        sum(
            (col(name) - value) ** 2
            for name, value in zip(_COORDINATE_COLUMNS, point, strict=True)
        )
    )


def _distance_to_assigned_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    distances = [
        when(col("cluster") == cluster_id, _distance_to(centroid))
        for cluster_id, centroid in centroids.items()
    ]
    return coalesce(*distances)


def _reseed_empty_cluster(
    clustered: DataFrame,
    centroids: Mapping[int, Sequence[float]],
    empty_cluster_id: int,
) -> DataFrame:
    """Reseed an empty cluster at the point farthest from its assigned centroid.

    Points closer to the new seed than to their current centroid are reassigned to it.
    """
    distance = _distance_to_assigned_centroid(centroids)
    outlier = (
        clustered.orderBy(distance.desc(), *_COORDINATE_COLUMNS)
        .select(*_COORDINATE_COLUMNS)
        .first()
    )
    new_assignment = when(_distance_to(outlier) < distance, empty_cluster_id).otherwise(
        col("cluster")
    )
    return clustered.withColumn("cluster", new_assignment)


def cluster_customers(
    features: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add each customer's ``cluster`` and their ``distance`` from its centroid.

    No cluster is left empty if there are at least ``num_clusters`` distinct points.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    assembler = VectorAssembler(inputCols=list(_COORDINATE_COLUMNS), outputCol="_point")
    points = assembler.transform(_with_coordinates(features))
    k_means = KMeans(
        featuresCol="_point",
        predictionCol="cluster",
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    clustered = k_means.fit(points).transform(points)
    centroids = _compute_centroids(clustered)
    # MLlib can initialise fewer centroids than requested, or leave a cluster empty.
    for empty_cluster_id in sorted(set(range(num_clusters)) - set(centroids)):
        clustered = _reseed_empty_cluster(clustered, centroids, empty_cluster_id)
        centroids = _compute_centroids(clustered)
    return clustered.select(
        *features.columns,
        "cluster",
        _distance_to_assigned_centroid(centroids).alias("distance")
    )
