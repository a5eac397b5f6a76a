"""Cluster daily price profiles into typical shapes, such as a solar trough or an evening peak."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    avg,
    col,
    count,
    get,
    lit,
    max_by,
    sqrt,
    zip_with,
)

from spotgrid.functions.statistics import TIE_TOLERANCE
from spotgrid.functions.times import HOURS_PER_DAY
from spotgrid.models.vectors import as_matrix, fit_kmeans_centroids
from spotgrid.operators.profiles import complete_day_profiles
from spotgrid.schemas import ZONE
from spotgrid.workspace import materialize

# Days whose hourly means span no more than this range are treated as flat and excluded.
_FLAT_RANGE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ShapeClusters:
    """Clustering result: each day's ``cluster_id`` and ``distance`` in ``days``, and the centroids in ``centres``."""

    days: DataFrame
    centres: DataFrame


def compute_daily_shapes(prices: DataFrame) -> DataFrame:
    """Compute the ``shape`` of each complete, non-flat day by z-score normalising its hourly means."""
    profile = col("profile")
    centred = col("centred")
    mean = _array_mean(profile)
    std = sqrt(_array_mean(zip_with(centred, centred, lambda a, b: a * b)))
    # Keep the mean and standard deviation out of the lambdas, or Spark would recompute them for every hour.
    means = array_repeat(mean, HOURS_PER_DAY)
    stds = array_repeat(std, HOURS_PER_DAY)
    return (
        complete_day_profiles(prices)
        .filter(array_max(profile) - array_min(profile) > _FLAT_RANGE_TOLERANCE)
        .withColumn("centred", zip_with(profile, means, lambda a, b: a - b))
        .select(
            ZONE, "date", zip_with(centred, stds, lambda a, b: a / b).alias("shape")
        )
    )


def cluster_daily_shapes(
    prices: DataFrame, k: int = 6, max_misassigned: float = 0.01
) -> ShapeClusters:
    """Group the days of all zones into ``k`` clusters, or fewer if there are not enough distinct shapes.

    The initial k-means result is refined until no cluster is empty, every centroid is exactly the mean
    of its members, and the fraction of days closer to another centroid is at most ``max_misassigned``.
    """
    shapes = materialize(compute_daily_shapes(prices))
    if shapes.isEmpty():
        return _build_cluster_result(
            shapes.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
        )

    centroids = fit_kmeans_centroids(shapes, "shape", k, maxIter=30, tol=0.01)
    while True:
        centroids = _deduplicate_centroids(centroids)
        assignments = materialize(_assign_clusters(shapes, centroids))
        means = np.array(
            [row.shape for row in sorted(_compute_centroids(assignments).collect())]
        )
        if len(means) < len(centroids):
            centroids = means
            continue

        scored = assignments.withColumn("distances", _distances_to_centroids(means))
        scored = scored.withColumn("distance", get("distances", "cluster_id"))
        is_misassigned = col("distance") > array_min("distances") + TIE_TOLERANCE
        misassigned_fraction, max_distance, farthest_shape = scored.agg(
            avg(is_misassigned.cast("int")),
            F.max("distance"),
            max_by("shape", "distance"),
        ).first()
        if len(means) < k and max_distance > TIE_TOLERANCE:
            centroids = np.vstack([means, farthest_shape])
        elif misassigned_fraction > max_misassigned:
            centroids = means
        else:
            return _build_cluster_result(scored)


def _assign_clusters(shapes: DataFrame, centroids: np.ndarray) -> DataFrame:
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    return shapes.withColumn("distances", _distances_to_centroids(centroids)).select(
        *shapes.columns, nearest.alias("cluster_id")
    )


def _build_cluster_result(scored: DataFrame) -> ShapeClusters:
    return ShapeClusters(
        scored.select(ZONE, "date", "cluster_id", "distance"),
        _compute_centroids(scored),
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    mean = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("n_days"), mean.alias("shape")
    )


def _deduplicate_centroids(centroids: np.ndarray) -> np.ndarray:
    """Drop centroids that differ from an earlier one only by floating-point error."""
    is_duplicate = (
        np.linalg.norm(centroids[:, None] - centroids, axis=2) <= TIE_TOLERANCE / 2
    )
    return centroids[~np.tril(is_duplicate, -1).any(axis=1)]


def _distances_to_centroids(centroids: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def compute_distances(shapes: pa.Array) -> pa.Array:
        values = np.linalg.norm(as_matrix(shapes)[:, None] - centroids, axis=2).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(shapes) + 1) * len(centroids), values
        )

    return compute_distances("shape")


def _array_mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / HOURS_PER_DAY
