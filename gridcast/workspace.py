"""Manage intermediate tables in the cluster's shared storage.

A result that is reused by several branches of a plan, or whose partitioning must be stable across
reads, is written as Parquet under `spark.checkpoint.dir`. Unlike a cache, it survives executor
loss, supports column pruning for each reader, and gives the optimizer accurate size statistics.
"""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.filesystem import (
    ScratchFolder,
    get_default_work_dir,
    qualify_path,
)

MAX_CONCURRENT_STEPS = 8

_scratch_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    If none is configured, a temporary one is created on Spark's default file system and lasts
    until Spark shuts down. On a cluster whose default file system is node-local, this fallback
    raises RuntimeError.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        work_dir = get_default_work_dir(spark)
        if work_dir.startswith("file:") and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = ScratchFolder(
            spark, f"{work_dir}/gridcast-{uuid.uuid4().hex}"
        ).location
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/gridcast/{label}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing scope exits or Spark shuts down."""
    folder = ScratchFolder(spark, new_shared_path(spark, "scratch"))
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    return folder.location


def new_mounted_folder(spark: SparkSession) -> str | None:
    """Create a scratch folder that tasks can open by local path; None if storage is not mounted."""
    if not qualify_path(spark, shared_folder(spark)).startswith("file:"):
        return None
    return qualify_path(spark, new_scratch_folder(spark)).removeprefix("file:")


def materialise(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate its lineage, in `spark` if given."""
    spark = spark or df.sparkSession
    folder = new_scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the tables materialised inside the block, limiting storage use in long runs.

    Yields a `keep` function, which excludes the tables that a DataFrame reads from cleanup and
    transfers them to the enclosing scope.
    """
    folders: list[ScratchFolder] = []
    parent_scope = _scratch_scope.get()

    def keep(df: DataFrame) -> DataFrame:
        input_folder_names = (
            {file.split("/")[-2] for file in df.inputFiles()} if folders else ()
        )
        for folder in [
            folder for folder in folders if folder.name in input_folder_names
        ]:
            folders.remove(folder)
            if parent_scope is not None:
                parent_scope.append(folder)
        return df

    token = _scratch_scope.set(folders)
    try:
        yield keep
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.release()


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to clean up the intermediate tables that its result does not read."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as keep:
            return keep(step(*args, **kwargs))

    return wrapper


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps that submit Spark jobs in a thread pool; return results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
