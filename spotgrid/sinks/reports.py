"""Write result tables and reports of rows that need manual review."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

log = logging.getLogger(__name__)

_CONCURRENT_WRITES = 4


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. ``path`` must not exist yet."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_with_count(
    df: DataFrame, path: str, count_expr: Column
) -> tuple[DataFrame, int]:
    """Like ``write_table``, but also return the aggregate ``count_expr``, observed during the write."""
    observation = Observation()
    table = write_table(df.observe(observation, count_expr.alias("count")), path)
    return table, observation.get["count"] or 0


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``write_table`` concurrently for independent tables, writing each under its name in ``folder``."""
    return _run_concurrently(
        tables, lambda name: write_table(tables[name], f"{folder}/{name}")
    )


def report_rows(df: DataFrame, folder: str, name: str) -> int:
    """Write ``df`` as the table ``name`` in ``folder``, log a warning if it has rows, and return the row count."""
    path = f"{folder}/{name}"
    _, n_rows = write_table_with_count(df, path, count("*"))
    if n_rows:
        log.warning(
            "%s: %d, listed in %s", name.replace("_", " ").capitalize(), n_rows, path
        )
    return n_rows


def report_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Run ``report_rows`` concurrently for independent tables."""
    return _run_concurrently(
        tables, lambda name: report_rows(tables[name], folder, name)
    )


def _run_concurrently(
    tables: dict[str, DataFrame], action: Callable[[str], object]
) -> dict:
    """Run one action per table in a thread pool, so that small jobs do not leave cores idle."""
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        # Each action gets its own copy of the caller's job group and tags.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}
