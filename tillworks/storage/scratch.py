"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillworks.storage import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session that runs in one process may do without it, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, target_dir: str | None) -> str:
    """Return ``target_dir`` if set, otherwise a unique output path in the shared directory."""
    return target_dir or f"{shared_folder(spark)}/{files.unique_name('tillworks')}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, cleaned up when its scope or application exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{files.unique_name('rows')}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread wrote inside the block."""
    with files.temporary_folder(spark, shared_folder(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def releasing_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in its own scratch scope. Its result must not read scratch tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so downstream joins
    broadcast the result only when it is small enough.
    """
    return _materialize(df, scratch_path(df.sparkSession), partition_by)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete intermediate data.

    The shuffle files of each intermediate table are deleted as soon as that table is written.
    The tables themselves are deleted once the final result is written.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = scratch_path(spark)
        with scratch_scope(spark), _enable_shuffle_cleanup(spark):
            return _materialize(step(df, *args, **kwargs), path)

    return wrapper


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless the option is already set.

    Without it, Spark retains shuffle files until garbage collection triggers their removal.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = files.make_temp_folder(
            spark, shared_folder(spark)
        )
    return _application_folders[app_id]
