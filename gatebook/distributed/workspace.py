"""Checkpoints and intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gatebook.sources.folders import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_steps_to_remove: ContextVar[list[str] | None] = ContextVar(
    "steps_to_remove", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gatebook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/gatebook-{label}-{uuid.uuid4().hex}"


def new_step_folder(spark: SparkSession) -> str:
    """Return a new scratch path, registered for cleanup by any enclosing ``temporary_steps``."""
    path = new_scratch_folder(spark, "step")
    if (step_paths := _steps_to_remove.get()) is not None:
        step_paths.append(path)
    return path


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the step folders created inside this block.

    Write data that must outlive the block to its own path, such as one from ``new_scratch_folder``.
    """
    step_paths: list[str] = []
    token = _steps_to_remove.set(step_paths)
    try:
        yield
    finally:
        _steps_to_remove.reset(token)
        for path in step_paths:
            Folder(spark, path).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Checkpoint ``df`` as a Parquet table, in the new folder ``path`` if given.

    This costs slightly more to write than ``checkpoint``, but allows column pruning and gives the
    optimizer the true size. A regular checkpoint inherits a size estimate, which iterative joins
    inflate without bound. The step's shuffle files are released as soon as the write completes.
    """
    path = path or new_step_folder(df.sparkSession)
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup so a loop's shuffle files do not accumulate until the next GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
