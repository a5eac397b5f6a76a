"""Size thresholds for choosing execution plans. They are set via Spark config and never affect results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table. Larger tables are shuffled, with hot keys salted.
BROADCAST_BYTES = IntSetting("spark.spotgrid.broadcastBytes", 32 * 1024 * 1024)

# Skew threshold: a key is split if its row count exceeds this and is several times that of an average shuffle task.
ROWS_PER_GROUP = IntSetting("spark.spotgrid.rowsPerGroup", 250_000)

# Maximum join fan-out per row (e.g. a zone's neighbours) before the matches are sharded.
MATCHES_PER_ROW = IntSetting("spark.spotgrid.matchesPerRow", 512)

# A date partition with n * n times this many rows is split into n zone buckets.
ROWS_PER_BUCKET = IntSetting("spark.spotgrid.rowsPerBucket", 10_000)

_PYTHON_BATCH_BYTES = IntSetting(
    "spark.sql.execution.arrow.maxBytesPerBatch", 2 * 1024 * 1024
)


def limit_python_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a size.

    Spark reads the setting at execution time, so it cannot be restored here and stays set for the session.
    """
    if spark.conf.get(_PYTHON_BATCH_BYTES.key, None) is None:
        spark.conf.set(_PYTHON_BATCH_BYTES.key, _PYTHON_BATCH_BYTES.default)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size within this context, overriding any larger session value and restoring it on exit.

    A Python worker needs several times the batch size in memory, and batches grow with the input up to the limit.
    """
    limit_python_batches(spark)
    key = _PYTHON_BATCH_BYTES.key
    max_bytes = _PYTHON_BATCH_BYTES.default
    original_size = spark.conf.get(key)
    if (
        0
        < spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_size
        )
        <= max_bytes
    ):
        yield
        return
    spark.conf.set(key, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(key, original_size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is the maximum useful number of splits for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
