"""Materialization of intermediate DataFrames in the cluster's shared checkpoint directory.

Results that are reused, or that feed the next iteration of a loop, are written as Parquet and read back. This
truncates their lineage, protects against executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from fangrid.sources.location import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_dirs: dict[str, str] = {}
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)
_compression: ContextVar[str | None] = ContextVar("compression", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can read and write"
        )
    temp_dir = (
        Location(spark, f"file://{tempfile.gettempdir()}")
        / f"fangrid-{uuid.uuid4().hex}"
    )
    temp_dir.make_temporary_folder()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory, which is deleted on application exit."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _run_dirs:
        run_dir = Location(spark, shared_dir) / f"fangrid-{uuid.uuid4().hex}"
        run_dir.make_temporary_folder()
        _run_dirs[shared_dir] = run_dir.path
    return f"{_step_dir.get() or _run_dirs[shared_dir]}/{label}-{uuid.uuid4().hex}"


@contextmanager
def freed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Scope scratch tables to a directory deleted on context exit, so long-running jobs do not accumulate them."""
    batch_dir = new_scratch_path(spark, "batch")
    with Location(spark, batch_dir).passing_folder():
        token = _step_dir.set(batch_dir)
        try:
            yield
        finally:
            _step_dir.reset(token)


@contextmanager
def stored_compactly() -> Iterator[None]:
    """Use Zstandard for scratch tables in this context. It compresses id arrays far better than the default codec."""
    token = _compression.set("zstd")
    try:
        yield
    finally:
        _compression.reset(token)


def _store(df: DataFrame, path: str) -> DataFrame:
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=_compression.get())
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage and return a DataFrame backed by the written files."""
    return _store(df, new_scratch_path(df.sparkSession, "step"))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the given aggregate metrics, computed over the written rows.

    An `Observation` would avoid the second scan, but in Spark 4.1 it leaves the session unable to apply MLlib's
    logistic regression models.
    """
    path = new_scratch_path(df.sparkSession, "step")
    stored_df = _store(df, path)
    # Output written by a single task is small enough to aggregate in one partition, which avoids a shuffle.
    agg_input = (
        stored_df.coalesce(1)
        if Location(df.sparkSession, path).entry_count() == 1
        else stored_df
    )
    return (
        stored_df,
        agg_input.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .collect()[0]
        .asDict(),
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    stored_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return stored_df, metrics["rows"]
