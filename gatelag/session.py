"""SparkSession setup for the CLI jobs, and helpers that operators use to size caches and shuffles."""

from collections.abc import Mapping
from statistics import median_low

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_cache_capacity(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory of all executors, in bytes.

    Spark lists the driver as an executor, so it is excluded from the count unless it is the only entry.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return median_low(
        executor.totalOnHeapStorageMemory() for executor in executors
    ) * max(1, len(executors) - 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
