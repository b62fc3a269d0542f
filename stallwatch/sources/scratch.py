"""Intermediate tables staged in the shared folder configured by `spark.checkpoint.dir`.

A materialised table survives executor loss and gives Spark accurate size statistics for planning the next join.
The only folders ever deleted are the randomly named ones that the running application created here.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stallwatch.errors import StallwatchError
from stallwatch.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise StallwatchError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallwatch-"))
    return sc.getCheckpointDir()


@functools.cache
def session_folder(spark: SparkSession) -> str:
    """Return this session's scratch folder, which is deleted when the application exits."""
    folder = f"{checkpoint_folder(spark)}/stallwatch-{uuid.uuid4().hex}"
    fs, hadoop_path = files.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data."""
    return f"{_scope.get() or session_folder(spark)}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialise the DataFrame as Parquet, and return a DataFrame that reads the written files."""
    return _stored(df, new_folder(df.sparkSession, label))


@contextmanager
def scope(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete data staged inside the block on exit. Yield a `stage` function for results that must outlive the block."""
    scope_folder = new_folder(spark, "scope")
    results_folder = new_folder(spark, "results")
    token = _scope.set(scope_folder)
    try:
        yield lambda df, label: _stored(df, f"{results_folder}/{label}")
    finally:
        _scope.reset(token)
        fs, hadoop_path = files.locate(spark, scope_folder)
        fs.delete(hadoop_path, True)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
