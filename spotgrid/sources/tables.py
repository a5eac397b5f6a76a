"""Read the standard Parquet tables, in batch or as a stream, always with their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from spotgrid import schemas
from spotgrid.files import StoragePath
from spotgrid.operators.history import replace_nan_with_null

DEFAULT_BYTES_PER_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_pairs")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return replace_nan_with_null(spark.read.schema(schema).parquet(path))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the files that land at ``path``. A backlog is processed in micro-batches of ``bytes_per_batch``."""
    if StoragePath(spark, path).is_file():
        # The file source requires a folder or a glob, so wrap a single file's name in a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark ignores files that are over a week older than the newest it has seen.
    return replace_nan_with_null(reader.option("maxFileAge", "36500d").parquet(path))
