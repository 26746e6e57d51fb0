"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coppice.support.files import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    folder = _scope.get()
    if folder is None:
        cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(
                spark, get_checkpoint_dir(spark)
            )
        folder = _application_folders[cache_key]
    return f"{folder.path}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames created inside the block must not be used after it."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    reset_token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(reset_token)
        folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage as Parquet and reading it back.

    Unlike a cache, the result survives executor loss, and readers get column pruning and size statistics.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_fn()``, then delete the intermediate scratch tables it created."""
    path = scratch_path(spark, prefix)
    with scratch_scope(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
