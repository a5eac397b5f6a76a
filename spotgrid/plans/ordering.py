"""Ordered window functions for keys that may be too large for one window partition."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from spotgrid.plans.skew import build_hot_key_condition
from spotgrid.settings import get_shuffle_partitions
from spotgrid.workspace import materialize

CHUNK, COPIES = "_chunk", "_copies"
_CHUNKS_PER_PARTITION = 4
# Limits the size of the quantile summary used to compute chunk boundaries.
_MAX_CHUNKS = 8192


@dataclass(frozen=True)
class KeyOrder:
    """A per-key ordering by a column on which only exact duplicates may tie.

    ``chunk`` splits the ordering into consecutive ranges, such as the days of a time series. Window
    functions then run within each chunk, and a second window over one summary row per chunk carries
    values across chunks. Without ``chunk``, each key is a single window partition.
    """

    keys: list[str]
    order: str
    chunk: Column | None = None

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the previous row's ``value``. Nullable values must be wrapped in a struct."""
        return self._add(df, name, value, max_by(value, self.order), _lag, coalesce)

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the next row's ``value``. Nullable values must be wrapped in a struct."""
        return self._add(df, name, value, min_by(value, self.order), _lead, coalesce)

    def max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the maximum of ``value`` over all preceding rows."""
        return self._add(df, name, value, F.max(value), _max_before, greatest)

    def sum_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the sum of ``value`` over all preceding rows, or 0 for the first row."""
        return self._add(
            df,
            name,
            value,
            F.sum(value),
            _sum_before,
            lambda local_sum, offset: local_sum + offset,
        )

    def total(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the sum of ``value`` over all rows with the same key."""
        return self._add(
            df,
            name,
            value,
            F.sum(value),
            _partition_sum,
            lambda _, key_total: key_total,
        )

    def _add(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        chunk_agg: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        key_window = Window.partitionBy(*self.keys)
        if self.chunk is None:
            return df.withColumn(name, window_fn(value, key_window.orderBy(self.order)))

        chunk_key = ["_part", *self.keys]
        df = df.withColumn("_part", self.chunk)
        cross_chunk_df = (
            df.groupBy(*chunk_key)
            .agg(chunk_agg.alias("_summary"))
            .select(
                *chunk_key,
                window_fn(col("_summary"), key_window.orderBy("_part")).alias(
                    "_carried"
                )
            )
        )
        local_value = window_fn(
            value, Window.partitionBy(*chunk_key).orderBy(self.order)
        )
        # The join shuffles by chunk, and the window reuses that shuffle.
        joined_df = df.join(cross_chunk_df.hint("shuffle_hash"), chunk_key)
        return joined_df.withColumn(name, combine(local_value, col("_carried"))).drop(
            "_part", "_carried"
        )


def apply_in_key_order(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    compute: Callable[[DataFrame, KeyOrder], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to the rows of each key, ordered by the numeric column ``order_col``.

    Non-skewed keys use regular windows and need a single shuffle. For hot keys, exact duplicates are
    collapsed into one row with their count in ``COPIES``, then split into even chunks at quantiles of
    ``order_col``. ``compute`` must preserve the ``CHUNK`` column for as long as it uses the ordering.
    """
    is_hot = build_hot_key_condition(df, keys)
    non_skewed_df = df if is_hot is None else df.filter(~is_hot)
    result = compute(
        non_skewed_df.withColumns({CHUNK: lit(0.0), COPIES: lit(1)}),
        KeyOrder(keys, order_col),
    )
    if is_hot is None:
        return result

    skewed_df = materialize(
        df.filter(is_hot).groupBy(*df.columns).agg(count("*").alias(COPIES))
    )
    n_chunks = min(
        _CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_CHUNKS
    )
    bucketizer = QuantileDiscretizer(
        numBuckets=n_chunks,
        relativeError=0.25 / n_chunks,
        inputCol=order_col,
        outputCol=CHUNK,
    ).fit(skewed_df)
    return result.unionByName(
        compute(bucketizer.transform(skewed_df), KeyOrder(keys, order_col, col(CHUNK)))
    )


def top_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows for each key, with a 1-based ``rank``.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_columns = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("rank"), *non_key_columns).filter(
        col("rank") <= k
    )


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _max_before(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _partition_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
