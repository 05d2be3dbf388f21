"""Utilities for scratch folders on shared storage, lineage truncation and concurrent Spark actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.sources import paths

MAX_PARALLEL_ACTIONS = 8
# Parquet options for rows of about 1 MB. Writers and readers would otherwise buffer hundreds of such rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}

# Track the folders created in the innermost ``scratch_scope`` and the folder backing each materialized table.
_scratch_scope: ContextVar[list[str]] = ContextVar("scratch_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scoreloom-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/scoreloom/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when its scope or the application exits."""
    path = new_unique_path(spark, "scratch")
    file_system, hadoop_path = paths.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scratch_scope.get([]).append(path)
    return path


def _remove_scratch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = paths.resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. No DataFrame may read from them afterwards."""
    token = _scratch_scope.set(created_paths := [])
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in created_paths:
            _remove_scratch(spark, path)


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    Unlike a cache, the table survives executor loss, lets each reader prune columns and gives the
    planner accurate size statistics.
    """
    return materialize_job(rows.sparkSession, lambda: rows, **options)


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], **options: object
) -> DataFrame:
    """Materialize the result of ``job``, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        result_df = job()
        result_df.write.options(**options).parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(result_df.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete a materialized table that will not be read again. This is a no-op for any other DataFrame."""
    if folder := _materialized_paths.pop(df, None):
        _remove_scratch(df.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_max_shuffle_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks in a post-shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_scan(df: DataFrame, key: str, min_splits: int = 1) -> DataFrame:
    """Repartition a scan whose rows are expensive to process so that it uses all cores.

    A small Parquet file has few row groups, so most of its splits are empty. The shuffle is skipped if the
    scan has at least two splits per core, as it is already balanced, or fewer than ``min_splits`` splits.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    return df.repartition(n_cores, key) if min_splits <= n_splits < 2 * n_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
