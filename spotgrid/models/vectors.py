"""Helpers for columns that hold one value per hour of the day."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from spotgrid.functions.times import HOURS_PER_DAY


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert hourly vectors to a NumPy matrix with one row per vector. Null elements become NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(-1, HOURS_PER_DAY)
    )


def fit_kmeans_centroids(df: DataFrame, column: str, k: int, **options) -> np.ndarray:
    """Fit distributed k-means on the vectors in ``column`` and return at most ``k`` centroids."""
    model = KMeans(k=k, seed=1, **options).fit(
        df.select(array_to_vector(df[column]).alias("features"))
    )
    return np.array(model.clusterCenters())
