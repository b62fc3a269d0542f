"""SparkSession configuration, task sizing and concurrency helpers."""

import contextvars
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. Master, memory and the checkpoint directory are left to spark-submit.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A price row takes ~16 bytes in Parquet but several hundred in a hash table, so default partitions are too large.
TASK_ROWS_SETTING = "spark.stallwatch.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
_STORED_ROW_BYTES, _SHUFFLED_ROW_BYTES = 16, 32
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Per session: the number of active `limit_task_size` blocks and the ExitStack that restores the original settings.
_active_task_limits: dict[SparkSession, tuple[int, ExitStack]] = {}
_task_limits_lock = threading.Lock()


def session_builder(name: str = "stallwatch") -> SparkSession.Builder:
    """Return a session builder with the project's default settings."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)


@contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def limit_task_size(*tables: DataFrame, width: int = 1) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes, so large tables get more tasks instead of larger ones.

    `width` is the memory needed per row, as a multiple of one price row. Triggers one `count()` per table.
    Settings that already produce smaller tasks are preserved. If blocks overlap across threads, the strictest
    limits apply until the last block exits.
    """
    spark = tables[0].sparkSession
    rows_per_task = math.ceil(_get_max_task_rows(spark) / width)
    num_tasks = math.ceil(sum(df.count() for df in tables) / rows_per_task)
    with _task_limits_lock:
        settings = {
            _SHUFFLE_PARTITIONS_SETTING: max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), num_tasks
            ),
            _MAX_PARTITION_BYTES_SETTING: min(
                _get_conf_bytes(spark, _MAX_PARTITION_BYTES_SETTING),
                _get_max_task_rows(spark) * _STORED_ROW_BYTES,
            ),
            _ADVISORY_PARTITION_SIZE_SETTING: min(
                _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_SETTING),
                rows_per_task * _SHUFFLED_ROW_BYTES,
            ),
        }
        ref_count, exit_stack = _active_task_limits.get(spark, (0, ExitStack()))
        exit_stack.enter_context(
            override_conf(spark, {name: str(value) for name, value in settings.items()})
        )
        _active_task_limits[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _task_limits_lock:
            ref_count, exit_stack = _active_task_limits.pop(spark)
            if ref_count > 1:
                _active_task_limits[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of tasks needed to process `size_bytes` of Parquet within the per-task row limit."""
    return math.ceil(size_bytes / (_get_max_task_rows(spark) * _STORED_ROW_BYTES))


def _get_max_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    size = spark.conf.get(setting)
    return (
        -1
        if size.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
