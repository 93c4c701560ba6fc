"""SparkSession setup for the CLI and tests, and a helper for running independent jobs concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tables are small and queries are short, so fixed overhead matters: split even small files across
# cores, use small memory pages and cache generated code.
LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "256k",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings.

    On a cluster, every session must set ``spark.checkpoint.dir`` to a directory shared by all executors.
    """
    base_settings = DEFAULT_SETTINGS | ({"spark.master": master} if master else {})
    if master and master.startswith("local"):
        base_settings |= LOCAL_MODE_SETTINGS
    return (
        SparkSession.builder.appName("cohortloom")
        .config(map={**base_settings, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Submit independent Spark jobs from a thread pool so each can use cores the others leave idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
