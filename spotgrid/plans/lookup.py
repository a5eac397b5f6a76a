"""Skew-aware lookup joins that avoid sending a hot key from either side to a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from spotgrid.plans.skew import build_hot_key_condition
from spotgrid.settings import BROADCAST_BYTES, MATCHES_PER_ROW, get_shuffle_partitions
from spotgrid.workspace import materialize, store_measured

_FIELD_BYTES = 16
# Salts are hash-partitioned, so several are needed per partition to balance the load.
_SALTS_PER_PARTITION = 32
_MAX_SALTS = 4096


class Lookup:
    """A lookup table with few rows per key, whose join strategy depends on its estimated size.

    Zone lists and per-zone statistics grow with the data, so they are broadcast only while they fit
    within ``BROADCAST_BYTES``. Otherwise both sides are shuffled, and hot keys are salted.
    """

    def __init__(self, table: DataFrame, n_bytes: int | None = None):
        if n_bytes is None:
            n_bytes = table.agg(_estimate_total_bytes(table)).first()[0]
        self.table = table
        self.is_empty = not n_bytes
        self._fits = n_bytes <= BROADCAST_BYTES.get(table.sparkSession)

    @classmethod
    def computed(cls, table: DataFrame) -> "Lookup":
        """Materialize an expensive table so that size estimation and joins do not recompute it."""
        return cls(materialize(table))

    @classmethod
    def stored(cls, table: DataFrame, folder: str) -> "Lookup":
        """Write ``table`` under ``folder`` and estimate its size in the same pass."""
        return cls(*store_measured(table, folder, _estimate_total_bytes(table)))

    def join(self, df: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table on ``keys``. Supports inner, left, semi and anti joins."""
        if self._fits:
            return df.join(broadcast(self.table), keys, how)
        is_hot = build_hot_key_condition(df, keys)
        if is_hot is None:
            return df.join(self.table.hint("merge"), keys, how)

        n_partitions = get_shuffle_partitions(df.sparkSession)
        n_salts = when(
            is_hot, min(_SALTS_PER_PARTITION * n_partitions, _MAX_SALTS)
        ).otherwise(1)
        # Hash the row instead of using a random number so that task retries get the same salts. Include
        # the partition ID so that exact duplicates stay as distributed as they are in the input.
        scalar_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salted_df = df.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), *scalar_columns), n_salts)
        )
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )


class FanOutLookup:
    """Like ``Lookup``, for a table in which a key may have very many rows, such as a zone's neighbours.

    Joining on a high-fan-out key would cause a row explosion in the task that reads its few input rows.
    The key's lookup rows are therefore split into shards of about ``MATCHES_PER_ROW``, and its input
    rows are replicated once per shard and repartitioned across all tasks before the join.
    """

    def __init__(self, table: DataFrame, keys: list[str]):
        n_shards = ceil(count("*") / MATCHES_PER_ROW.get(table.sparkSession)).alias(
            "_n_shards"
        )
        key_stats = table.groupBy(*keys).agg(
            n_shards, _estimate_total_bytes(table).alias("_bytes")
        )
        n_hot, n_bytes = key_stats.agg(
            count_if(col("_n_shards") > 1), F.sum("_bytes")
        ).first()

        self._keys = keys
        self._hubs = (
            Lookup.computed(key_stats.filter(col("_n_shards") > 1).drop("_bytes"))
            if n_hot
            else None
        )
        if self._hubs is None:
            self._ordinary = Lookup(table, n_bytes)
        else:
            self._ordinary = Lookup(self._hubs.join(table, keys, "left_anti"))
            self._shards = Lookup(
                self._of_hubs(table, pmod(F.hash(*table.columns), "_n_shards"))
            )

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the lookup table."""
        unsharded_matches = self._ordinary.join(df, self._keys)
        if self._hubs is None:
            return unsharded_matches
        replicated_df = self._of_hubs(
            df, explode(sequence(lit(0), col("_n_shards") - 1))
        )
        shuffled_df = replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *replicated_df.columns
        )
        return unsharded_matches.unionByName(
            self._shards.join(shuffled_df, [*self._keys, "_shard"]).drop("_shard")
        )

    def _of_hubs(self, df: DataFrame, shard: Column) -> DataFrame:
        return (
            self._hubs.join(df, self._keys)
            .withColumn("_shard", shard)
            .drop("_n_shards")
        )


def _estimate_total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``table``, erring on the high side."""
    return coalesce(
        F.sum(sum(_bytes(table[field.name], field.dataType) for field in table.schema)),
        lit(0),
    )


def _bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        n_bytes = sum(_bytes(value[field.name], field.dataType) for field in data_type)
    elif isinstance(data_type, ArrayType):
        n_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _bytes(x, data_type.elementType),
        )
    else:
        n_bytes = (
            octet_length(value)
            if isinstance(data_type, StringType | BinaryType)
            else lit(0)
        )
    return coalesce(n_bytes, lit(0)).cast("long") + _FIELD_BYTES
