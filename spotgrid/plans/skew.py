"""Detect hot keys that have too many rows for one task, and repartition the remaining rows by key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spotgrid.settings import ROWS_PER_GROUP, get_shuffle_partitions

_MIN_BUCKETS = 16_384
_HOT_FACTOR = 4


def build_hot_key_condition(
    df: DataFrame, keys: list[str], weight: str | None = None
) -> Column | None:
    """Return a condition on ``keys`` that matches every hot key in ``df``, or None if there are none.

    Rows are counted per hash bucket of the key, which bounds the number of counts shuffled or collected
    regardless of key cardinality. A bucket is hot when it exceeds both the per-group limit and a few
    times the average bucket size, which is at most one shuffle partition. Small keys in a hot bucket
    are harmless false positives. If ``weight`` is given, that column is summed instead of counting rows.
    """
    n_buckets = max(_MIN_BUCKETS, get_shuffle_partitions(df.sparkSession))
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    bucket_sizes = df.groupBy(bucket.alias("bucket")).agg(
        F.sum(weight or lit(1)).alias("n_rows")
    )
    large_buckets = bucket_sizes.filter(
        col("n_rows") > ROWS_PER_GROUP.get(df.sparkSession)
    ).collect()
    threshold = _HOT_FACTOR * sum(row.n_rows for row in large_buckets) / n_buckets
    hot_buckets = [row.bucket for row in large_buckets if row.n_rows > threshold]
    return bucket.isin(hot_buckets) if hot_buckets else None


def compute_partitioned_by_key(
    df: DataFrame,
    keys: list[str],
    is_hot: Column | None,
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``compute``, a per-key transformation that produces nearly as many groups as input rows.

    By default, Spark would sort or partially aggregate a whole input split, which may be huge once
    decompressed, and then shuffle almost as many, wider rows. Instead, the raw rows are shuffled once by
    ``keys`` into partitions that are not coalesced afterwards. Only the hot keys identified by
    ``build_hot_key_condition`` skip the repartition and are aggregated map-side.
    """
    non_skewed_df = df if is_hot is None else df.filter(~is_hot)
    result = compute(
        non_skewed_df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    )
    return result if is_hot is None else result.unionByName(compute(df.filter(is_hot)))
