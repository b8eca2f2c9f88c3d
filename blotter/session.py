"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with a skewed key are similar and compress well, so partition size understates the processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fact tables have up to about 200 monthly partitions. Listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Replays and streams run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("blotter").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 3.5 MB unless already configured. The JVM and Python each hold a few copies."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        # A batch can exceed the limit by one row, and its buffers grow by doubling. This limit keeps them at 4 MB.
        spark.conf.set(_ARROW_BATCH_BYTES, "3584k")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first error is raised, so no write continues after the call exits.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
