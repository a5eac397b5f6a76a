"""Local-mode Spark session. On a cluster, ``spark-submit`` supplies the settings instead."""

from pyspark.sql import SparkSession

_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:ReservedCodeCacheSize=512m"
)


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a local session sized for ``cores``. These settings do not affect query results."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("spotgrid")
    return builder.config(map=defaults | (settings or {})).getOrCreate()
