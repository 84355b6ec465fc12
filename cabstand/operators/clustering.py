"""Deterministic k-means clustering, independent of input partitioning."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, get, lit, log

from cabstand.functions.numbers import hashed_uniform
from cabstand.sources.workspace import checkpoint

Centroids = list[list[float]]


def k_means(points: DataFrame, k: int, tolerance: float = 1e-4) -> DataFrame:
    """Add each point's ``cluster`` and its ``distance`` to that cluster's centroid.

    ``points`` must have a unique ``id`` and a ``vector``. Produces ``k`` non-empty clusters, or one
    per distinct vector if there are fewer than ``k``. Each cluster is labelled with its minimum id.
    No point is closer to another centroid than to its own by more than twice the ``tolerance``.
    Only the ``k`` centroids are collected to the driver.
    """
    points = checkpoint(points)
    centroids = _sample_centroids(points, [], k)
    if not centroids:
        return points.withColumns({"cluster": col("id"), "distance": lit(0.0)})

    k = len(centroids)
    mean_vector = expr(
        f"array({', '.join(f'avg(vector[{i}])' for i in range(len(centroids[0])))})"
    )
    while True:
        assigned = points.withColumn(
            "distances", _centroid_distances(centroids)
        ).withColumn(
            "index", expr("int(array_position(distances, array_min(distances))) - 1")
        )
        summary = assigned.groupBy("index").agg(
            mean_vector.alias("mean"), F.min("id").alias("name")
        )
        clusters = sorted(summary.collect())
        means = [cluster.mean for cluster in clusters]
        if len(means) == k and max(map(math.dist, means, centroids)) <= tolerance:
            break
        # Round away floating-point differences caused by summation order.
        centroids = _sample_centroids(
            points, [[round(x, 12) for x in mean] for mean in means], k
        )

    return assigned.select(
        *points.columns,
        get(lit([cluster.name for cluster in clusters]), "index")
        .cast(points.schema["id"].dataType)
        .alias("cluster"),
        get(_centroid_distances(means), "index").alias("distance"),
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from ``vector`` to each centroid."""
    squared_diffs = "zip_with(vector, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'),"
        f" centre -> sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)))"
    )


def _sample_centroids(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Sample additional centroids, up to ``k`` in total, weighted by squared distance (k-means++)."""
    while len(centroids) < k:
        min_distance = (
            array_min(_centroid_distances(centroids)) if centroids else lit(1.0)
        )
        # Weighted sampling: each exponential key is smallest with probability proportional to its rate.
        sampling_key = -log(hashed_uniform("id", lit(len(centroids)))) / F.pow("gap", 2)
        sampled = (
            points.withColumn("gap", min_distance)
            .where("gap > 0")
            .orderBy(sampling_key, "id")
            .first()
        )
        if sampled is None:
            break
        centroids = [*centroids, sampled.vector]
    return centroids
