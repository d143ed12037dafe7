"""Spark session setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning defaults that the jobs need in any session. None of them affects query results.
_DEFAULT_SPARK_CONF = {
    # HotSpot does not JIT-compile methods above 8000 bytes, and a feed's validation rules exceed
    # that under whole-stage codegen. With this limit Spark generates small methods for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write accepted and rejected rows concurrently to avoid sorting by validation status.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Split a small table's row groups across tasks, since validation costs more than the scan.
    "spark.sql.files.openCostInBytes": "1m",
    # Avoid spills: a feed's rows take ten to twenty times their on-disk size during a sort.
    "spark.sql.files.maxPartitionBytes": "32m",
}

_MAX_CONCURRENT_JOBS = 32


def build_session(
    app_name: str = "coldledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and parallelism come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return apply_default_conf(builder.getOrCreate())


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults for any config keys not already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    # Spark's defaults here are one listing task per folder, and 200 shuffle tasks on any machine.
    parallelism_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(cores, 8)
    }
    if is_local(spark):
        parallelism_conf["spark.sql.shuffle.partitions"] = cores
    for key, value in (_DEFAULT_SPARK_CONF | parallelism_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count, rounded up to a multiple of the core count to avoid idle cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (rows_per_task * cores)), 1)


def parallel_map_to_dict[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Run ``parallel_map`` and return the results keyed by item."""
    return dict(zip(items, parallel_map(spark, job, items), strict=True))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently with ``parallel_map`` and return their results."""
    return parallel_map(spark, operator.call, jobs)


def parallel_map[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small jobs can use otherwise idle cores.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
