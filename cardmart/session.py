"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
_PATH_PATTERN_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = "16"

# These settings affect performance and skew handling, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE detect skewed keys in shuffles with more than 2000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # A load compiles several hundred generated classes, which the next load or micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("cardmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    # Spark logs a warning with a stack trace whenever a table location is a glob, as it is for gold tables.
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(_PATH_PATTERN_LOGGER, log4j.Level.ERROR)
    return spark


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers to avoid a sort on partitioned writes, unless already configured.

    The setting is never reverted, since that would break a write that another thread has planned without a sort.
    """
    if spark.conf.get(_OPEN_FILES, None) is None:
        spark.conf.set(_OPEN_FILES, _OPEN_FILES_PER_TASK)


def run_steps_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently, so that small jobs use the task slots a large one leaves idle.

    Results are returned in the order of `steps`. Each step inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each of `items` concurrently."""
    return run_steps_concurrently(spark, *(partial(func, item) for item in items))
