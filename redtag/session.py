"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"

_JOIN_OPTIONS = {
    # One plan, style or store can account for a third of a table. Splitting the skewed partition
    # is worth an extra shuffle, which Spark only adds when forced.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default Spark only builds Bloom filters from tables small enough to broadcast. Raise the
    # limits to allow much larger tables, using a 32 MB filter.
    f"{_BLOOM_FILTER}.creationSideThreshold": "512m",
    **{
        f"{_BLOOM_FILTER}.{option}": str(1 << 25)
        for option in ("expectedNumItems", "maxNumItems")
    },
    **{
        f"{_BLOOM_FILTER}.{option}": str(1 << 28)
        for option in ("numBits", "maxNumBits")
    },
}

_WRITE_OPTIONS = {
    # Let each task keep one file open per output partition. Otherwise Spark first sorts all of the
    # task's rows by the partition columns, uncompressed and in memory.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

_STARTUP_OPTIONS = {
    # A weekly run has several hundred stages, many with the same generated code. Compile it once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Each of the many small broadcast tables allocates at least one memory page.
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the planner's SparkSession. The caller sets cluster size and shuffle partitions."""
    builder = SparkSession.builder.appName("redtag")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**_STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Enable skew join optimization, larger Bloom filters and partitioned writes without a sort.

    Options already set on the session are not overridden.
    """
    for option, value in (_JOIN_OPTIONS | _WRITE_OPTIONS).items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark


def run_in_parallel(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
