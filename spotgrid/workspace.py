"""Store intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

Nothing is kept on executor disks or in executor memory, so results survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spotgrid.files import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spotgrid-"))
    return spark.sparkContext.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/spotgrid/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder path for a job's temporary tables. The folder is deleted on exit."""
    folder = make_unique_path(spark, "scratch")
    try:
        yield folder
    finally:
        StoragePath(spark, folder).delete()


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield store(rows, folder)


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table under ``folder`` and read it back."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_measured(
    rows: DataFrame, folder: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like ``store``, but also return the aggregate ``metric``, observed during the write."""
    observation = Observation()
    table = store(rows.observe(observation, metric.alias("value")), folder)
    return table, observation.get["value"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that remains available to lazily evaluated results."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
