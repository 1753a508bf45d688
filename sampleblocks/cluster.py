"""Cluster utilities for shared scratch storage, checkpointing, caching and concurrent jobs."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sampleblocks.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MIN_CONCURRENT_JOBS = 4
_MAX_CONCURRENT_JOBS = 64

_CACHE_BATCH_SIZE_KEY = "spark.sql.inMemoryColumnarStorage.batchSize"
_CACHE_BATCH_SIZE_LOCK = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{filesystem.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="sampleblocks-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_summary(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as compressed Parquet and read them back.

    Use this instead of :func:`checkpoint_summary` for large DataFrames. It also gives each row a file position.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, batch_rows: int | None = None) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the context. Lost partitions are recomputed.

    ``batch_rows`` sets the columnar cache batch size and defaults to the session's setting.
    """
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    try:
        yield (
            rows.persist()
            if batch_rows is None
            else _persist_with_batch_size(rows, batch_rows)
        )
    finally:
        rows.unpersist()


def _persist_with_batch_size(rows: DataFrame, batch_rows: int) -> DataFrame:
    """Persist ``rows`` with the given cache batch size.

    Spark captures the config when ``persist`` is called, so the session's value can be restored immediately.
    """
    conf = rows.sparkSession.conf
    with _CACHE_BATCH_SIZE_LOCK:
        original_batch_size = conf.get(_CACHE_BATCH_SIZE_KEY)
        conf.set(_CACHE_BATCH_SIZE_KEY, batch_rows)
        try:
            return rows.persist()
        finally:
            conf.set(_CACHE_BATCH_SIZE_KEY, original_batch_size)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    tasks_per_job: int | None = None,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that short stages do not leave cores idle.

    If ``tasks_per_job`` is given, the pool is sized to saturate the cluster, within the concurrency limits.
    """
    n_jobs = (
        spark.sparkContext.defaultParallelism // tasks_per_job if tasks_per_job else 0
    )
    with ThreadPoolExecutor(
        min(max(n_jobs, _MIN_CONCURRENT_JOBS), _MAX_CONCURRENT_JOBS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
