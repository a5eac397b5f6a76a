"""Helpers for reading Spark's runtime metrics. Plan text alone can show pruning that never happens at runtime."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.builders import session_settings

FILES = "number of files read"
ROWS = "number of output rows"
PEAK_MB = "peak memory"
SHUFFLED_MB = "data size"
SHUFFLED_ROWS = "shuffle records written"
_MB_PER_UNIT = {"B": 2**-20, "KiB": 2**-10, "MiB": 1, "GiB": 2**10}


@contextmanager
def scans_of(spark: SparkSession, location: str) -> Iterator[Counter]:
    """Yield a counter of the ``FILES`` and ``ROWS`` the block's queries scan at ``location``, populated on exit."""
    totals = Counter()
    with _capture_plan_nodes(spark) as nodes:
        yield totals
    for node, metrics in nodes:
        if node.name().startswith("Scan parquet") and location in node.desc():
            totals.update(
                {
                    name: int(value.replace(",", ""))
                    for name, value in metrics
                    if name in (FILES, ROWS)
                }
            )


@contextmanager
def footprint_of(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's shuffle totals and peak memory, populated on exit.

    ``PEAK_MB`` is the highest per-task peak of any single sort or aggregation.
    """
    totals = Counter()
    with _capture_plan_nodes(spark) as nodes:
        yield totals
    for node, metrics in nodes:
        for name, value in (
            metrics if node.name() in ("Exchange", "Sort", "HashAggregate") else ()
        ):
            # Size metrics list the total, followed by the min, median and max across tasks.
            sizes = [
                float(n) * _MB_PER_UNIT[unit]
                for n, unit in re.findall(r"([\d.]+) (\w*B)", value)
            ] or [0]
            if name == PEAK_MB:
                totals[name] = max(totals[name], sizes[-1])
            elif name == SHUFFLED_MB:
                totals[name] += sizes[0]
            elif name == SHUFFLED_ROWS:
                totals[name] += int(value.replace(",", ""))


@contextmanager
def _capture_plan_nodes(spark: SparkSession) -> Iterator[list]:
    """Yield a list of the block's query plan nodes, each with its (name, value) metrics, populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    nodes = []

    def to_list(scala_seq) -> list:
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq))

    def get_recent_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in to_list(
                status_store.executionsList(
                    max(status_store.executionsCount() - 100, 0), 100
                )
            )
        }

    def iter_node_metrics(
        node, metric_values: dict[str, str]
    ) -> Iterator[tuple[str, str]]:
        for metric in to_list(node.metrics()):
            yield metric.name(), metric_values.get(str(metric.accumulatorId()), "0")

    baseline_id = max(get_recent_execution_ids(), default=-1)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield nodes
    for execution_id in (
        recent_id for recent_id in get_recent_execution_ids() if recent_id > baseline_id
    ):
        entries = (
            line.partition(" -> ")
            for line in status_store.executionMetrics(execution_id)
            .mkString("\0")
            .split("\0")
        )
        metric_values = {accumulator_id: value for accumulator_id, _, value in entries}
        nodes += [
            (node, iter_node_metrics(node, metric_values))
            for node in to_list(status_store.planGraph(execution_id).allNodes())
        ]


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
