"""Spark session configuration and job execution helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect performance, not results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keeps well-compressed tables from looking small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "4",
    # A single ingestion batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("orderlog").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where no shared storage is needed."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for every action to complete or fail before propagating an exception.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    # Each thread needs its own copy of the caller's job properties, so wrap each action separately.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(action) for action in wrapped_actions]
    return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a file scan that would leave most cores idle during expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, unique_column)


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors can run it directly.

    This avoids having to install this package on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
