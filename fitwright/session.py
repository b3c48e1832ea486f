"""Spark session defaults, the broadcast size limit and parallelism helpers."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.fitwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column's call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "fitwright", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. All jobs also accept a caller's own session."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll(list({**_DEFAULTS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast limit. Operators shuffle larger data."""
    return n_bytes <= broadcast_limit(spark)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def tasks_for(
    spark: SparkSession, n_items: float, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that targets one task per core, subject to the items-per-task bounds."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(n_items / max_per_task),
        min(cores, math.ceil(n_items / min_per_task)),
        1,
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run ``actions`` in parallel threads and return their results in order.

    Intended for a few iterative fits, each of which alone leaves the cluster idle between jobs.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
