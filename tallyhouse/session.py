"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; the library returns the same rows without them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clock skew gives a task hundreds of dates; above 128 daily sketches Spark would use sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # One warehouse run or micro-batch compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. Leave ``master`` unset under ``spark-submit``."""
    settings = {**SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tallyhouse").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        local_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            # Listing a local folder on the driver is much faster than launching a task to do it.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
        }
        spark_conf = spark.sparkContext.getConf()
        for key, value in local_defaults.items():
            if key not in settings and not spark_conf.contains(key):
                spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A job that materializes every step never reuses them, so it only needs disk space for one step at a time.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on the items concurrently, so that small tables do not queue behind large ones.

    Waits for all actions to finish before returning or raising the first error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently."""
    map_concurrently(spark, lambda action: action(), actions)
