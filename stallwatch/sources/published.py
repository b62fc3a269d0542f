"""Versioned outputs with atomic commits.

A job writes to a new folder under the output path, then commits it by recording the folder in a numbered
manifest, `_published/<number>.json`. Readers use the latest manifest, so they never see partial output, and an
interrupted job leaves the previous version current. The only folders ever deleted are those whose creation a
`Retention` tracked during the same run.
"""

import json
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stallwatch.errors import ConcurrentWriteError, MissingInputError, StallwatchError
from stallwatch.session import run_concurrently
from stallwatch.sources import files

_MANIFEST_FOLDER = "_published"
_FOLDER_PREFIX = "version-"

_retention: ContextVar["Retention | None"] = ContextVar("retention", default=None)
# Last version number seen for each path, used as the starting point when searching for the latest manifest.
_last_seen_versions: dict[str, int] = {}


@dataclass(frozen=True)
class Version:
    """A version of an output, with the metadata recorded by its writer in `notes`."""

    path: str
    number: int
    name: str
    notes: dict[str, Any] = field(compare=False)

    @property
    def folder(self) -> str:
        return f"{self.path}/{self.name}"

    @property
    def content(self) -> str:
        """The path to the data files: the version folder, unless they were moved to a `fixed` location."""
        return f"{self.path}/{self.notes.get('fixed', self.name)}"

    def needs(self) -> set[str]:
        """Return the names of the version folders that this version references, including its own."""
        return {self.name, *self.notes.get("builds_on", [])}


class Retention:
    """Deletes a long-running job's own superseded versions once their retention period has elapsed."""

    def __init__(self, spark: SparkSession, seconds: float):
        self.spark, self.seconds = spark, seconds
        self._superseded_at: dict[Version, float | None] = {}

    @contextmanager
    def watching(self) -> Iterator[None]:
        """Apply this retention policy to versions published inside the block."""
        token = _retention.set(self)
        try:
            yield
        finally:
            _retention.reset(token)

    def _record(self, new_version: Version) -> None:
        now = time.monotonic()
        referenced = new_version.needs()
        self._superseded_at[new_version] = None
        for version, superseded_at in list(self._superseded_at.items()):
            if (
                superseded_at is None
                and version.path == new_version.path
                and version.name not in referenced
            ):
                self._superseded_at[version] = now
            elif superseded_at is not None and now - superseded_at >= self.seconds:
                fs, hadoop_path = files.locate(self.spark, version.folder)
                fs.delete(hadoop_path, True)
                del self._superseded_at[version]


def get_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or None if there is none.

    Manifests are numbered consecutively, so an exponential search finds the latest without listing the folder.
    """

    def is_committed(number: int) -> bool:
        return files.exists(spark, _manifest_path(path, number))

    if files.is_file(spark, path):
        return None
    number, step = (
        _last_seen_versions[path]
        if path in _last_seen_versions and is_committed(_last_seen_versions[path])
        else 0
    ), 1
    while is_committed(number + step):
        number, step = number + step, 2 * step
    while step := step // 2:
        number += step * is_committed(number + step)
    if number == 0:
        return None
    _last_seen_versions[path] = number
    return Version(
        path, **json.loads(files.read_text(spark, _manifest_path(path, number)))
    )


def _manifest_path(path: str, number: int) -> str:
    return f"{path}/{_MANIFEST_FOLDER}/{number:010d}.json"


def require_version(
    spark: SparkSession, path: str, description: str = "table"
) -> Version:
    """Return the latest committed version, or raise `MissingInputError` with the path."""
    version = get_latest_version(spark, path)
    if version is None:
        raise MissingInputError(description, path)
    return version


def resolve_path(spark: SparkSession, path: str, description: str = "table") -> str:
    """Return the latest version's data folder, or the path itself if it holds unversioned files."""
    version = get_latest_version(spark, path)
    if version:
        return version.content
    uncommitted_folder = files.find_last_path(
        spark, path, f"{_FOLDER_PREFIX}{1:010d}-*"
    )
    if uncommitted_folder or not files.exists(spark, path):
        raise MissingInputError(description, path)
    return path


def get_fingerprint(spark: SparkSession, path: str, description: str = "input") -> str:
    """Return a fingerprint that changes with the current data at the path, whether versioned or not."""
    version = get_latest_version(spark, path)
    return (
        version.name
        if version
        else files.fingerprint(spark, resolve_path(spark, path, description))
    )


@contextmanager
def publish_version(spark: SparkSession, path: str, **notes: Any) -> Iterator[Version]:
    """Yield a pending version to write to, and commit it if the block exits without an error."""
    if files.is_file(spark, path):
        raise StallwatchError(f"an output is a folder, but {path} is a file")
    previous = get_latest_version(spark, path)
    number = previous.number + 1 if previous else 1
    pending = Version(
        path, number, f"{_FOLDER_PREFIX}{number:010d}-{uuid.uuid4().hex[:8]}", notes
    )
    yield pending
    manifest = json.dumps(
        {"number": number, "name": pending.name, "notes": pending.notes}
    )
    if not files.create_text_atomically(spark, _manifest_path(path, number), manifest):
        raise ConcurrentWriteError(
            f"another job published version {number} of {path} first"
        )
    if retention := _retention.get():
        retention._record(pending)


def write_table(df: DataFrame, path: str, **notes: Any) -> DataFrame:
    """Publish the DataFrame as a new Parquet version, and return a DataFrame that reads the written files."""
    with publish_version(df.sparkSession, path, **notes) as pending:
        df.write.parquet(pending.folder)
    return df.sparkSession.read.schema(df.schema).parquet(pending.folder)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str, **notes: Any
) -> dict[str, DataFrame]:
    """Publish several named tables as one version, and return DataFrames that read the written files."""
    with publish_version(spark, path, **notes) as pending:
        return write_to_version(spark, tables, pending)


def write_to_version(
    spark: SparkSession, tables: Mapping[str, DataFrame], pending: Version
) -> dict[str, DataFrame]:
    """Write named tables to a pending version, and return DataFrames that read the written files."""
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(f"{pending.folder}/{name}"),
        tables,
    )
    return {
        name: spark.read.schema(df.schema).parquet(f"{pending.folder}/{name}")
        for name, df in tables.items()
    }


def append_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str, batch_id: int
) -> None:
    """Append a batch as a new partition of each plain Parquet table at `<path>/<name>`.

    Each partition is staged and then moved into place. Partitions already moved by an interrupted run are skipped.
    """
    partition_paths = {name: f"{path}/{name}/batch={batch_id}" for name in tables}
    to_write = {
        name: df
        for name, df in tables.items()
        if not files.exists(spark, partition_paths[name])
    }
    with publish_version(spark, path, batch=batch_id, appends=True) as pending:
        run_concurrently(
            spark,
            lambda name: to_write[name].write.parquet(f"{pending.folder}-{name}"),
            to_write,
        )
        for name in to_write:
            files.move(spark, f"{pending.folder}-{name}", partition_paths[name])


def read_table(spark: SparkSession, path: str, name: str = "") -> DataFrame:
    """Read the latest version of a Parquet table. Use `name` to pick one of several published or appended together."""
    version = require_version(spark, path)
    if version.notes.get("appends"):
        return (
            spark.read.parquet(f"{path}/{name}")
            .filter(f"batch <= {version.notes['batch']}")
            .drop("batch")
        )
    return spark.read.parquet(f"{version.folder}/{name}")


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that the latest version no longer references, for use by an external retention policy.

    These belong to older versions and interrupted runs. Jobs that started earlier may still be reading them.
    """
    version = require_version(spark, path)
    referenced = version.needs()
    next_version_prefix = f"{_FOLDER_PREFIX}{version.number + 1:010d}"
    names = files.list_names(spark, path, f"{_FOLDER_PREFIX}*")
    return [
        f"{path}/{name}"
        for name in names
        if name < next_version_prefix and name not in referenced
    ]
