"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# This process writes all scratch data under a unique folder to avoid collisions with other runs.
_RUN_FOLDER = f"armsize-{uuid4().hex}"
_FOLDER = ContextVar("folder", default=_RUN_FOLDER)
_PLANNING = ContextVar("planning", default=False)


@contextmanager
def planning_only() -> Iterator[None]:
    """Skip materialization and measurement in this context so that query plans show every stage.

    The resulting DataFrames are for ``explain`` only and must not be executed.
    """
    token = _PLANNING.set(True)
    try:
        yield
    finally:
        _PLANNING.reset(token)


def is_planning() -> bool:
    return _PLANNING.get()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path below the folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_shared_folder(spark)}/{_FOLDER.get()}/{prefix}-{uuid4().hex}"


def snapshot(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and read it back.

    This truncates the lineage and replaces Spark's size estimate with the actual size. A join then
    broadcasts the snapshot only if it is below ``spark.sql.autoBroadcastJoinThreshold``, and
    shuffles otherwise.
    """
    if is_planning():
        return df
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the snapshots created in this context on exit. Write out results before exiting."""
    token = _FOLDER.set(f"{_FOLDER.get()}/scope-{uuid4().hex}")
    try:
        yield
    finally:
        scope_folder = _FOLDER.get()
        _FOLDER.reset(token)
        _delete_folder(spark, scope_folder)


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folder. DataFrames that still read from it become unusable."""
    _delete_folder(spark, _RUN_FOLDER)


def _delete_folder(spark: SparkSession, subfolder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(_get_shared_folder(spark), subfolder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="armsize-", ignore_cleanup_errors=True)
