"""Concurrency and partitioning helpers for when a single Spark job would leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. Failures are raised only after all steps finish."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan ahead of expensive per-row work, but only if it has too few splits for the cores."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if 2 * scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the session is configured to run in parallel."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def coalesce_to_task_slots(df: DataFrame) -> DataFrame:
    """Coalesce to at most `task_slots` partitions, so the number of partial sketches to merge stays bounded."""
    return df.coalesce(task_slots(df.sparkSession))
