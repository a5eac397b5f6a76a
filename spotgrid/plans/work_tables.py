"""Intermediate tables for multi-step jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame

from spotgrid.plans.lookup import Lookup
from spotgrid.workspace import scratch_folder, store, store_measured


class WorkTables:
    """Storage for a base table, ``first``, and derived tables with a similar or smaller row count.

    Derived tables are coalesced to the base table's file count or the number of cores, whichever is larger.
    Shuffles sized for the job's full input would otherwise produce thousands of small files per table.
    """

    def __init__(self, first: DataFrame, folder: str):
        self.first = store(first, folder)
        self._folder = folder
        self._max_files = max(
            len(self.first.inputFiles()),
            first.sparkSession.sparkContext.defaultParallelism,
        )

    def compact(self, df: DataFrame) -> DataFrame:
        return df.coalesce(self._max_files)

    def store(self, df: DataFrame) -> DataFrame:
        return store(self.compact(df), self._folder)

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        return store_measured(self.compact(df), self._folder, metric)

    def lookup(self, df: DataFrame) -> Lookup:
        return Lookup.stored(self.compact(df), self._folder)


@contextmanager
def work_tables(first: DataFrame) -> Iterator[WorkTables]:
    """Yield ``WorkTables`` backed by a scratch folder on shared storage. The folder is deleted on exit."""
    with scratch_folder(first.sparkSession) as folder:
        yield WorkTables(first, folder)
