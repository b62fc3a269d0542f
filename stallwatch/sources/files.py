"""File operations missing from Spark's readers and writers, built on the Hadoop FileSystem API to support any URI."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for the path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or folder matches the path or glob pattern."""
    fs, hadoop_path = locate(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the folder's entries that match the glob pattern."""
    return [match.getPath().getName() for match in _matches(spark, folder, pattern)]


def find_last_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last path under the folder that matches the glob pattern, or None if nothing matches."""
    matches = _matches(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def iter_names_recursive(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the file names in a folder and its subfolders, skipping hidden entries."""
    fs, hadoop_path = locate(spark, folder)
    if fs.isDirectory(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                yield from (
                    [name]
                    if entry.isFile()
                    else iter_names_recursive(spark, entry.getPath().toString())
                )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"cannot move {source} to {target}")


def _matches(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    # Globbing under a file raises an error on HDFS instead of returning an empty result.
    fs, hadoop_path = locate(spark, folder)
    return (
        []
        if fs.isFile(hadoop_path)
        else fs.globStatus(hadoop_path.suffix(f"/{pattern}")) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder is rewritten or changes size."""
    fs, hadoop_path = locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return ":".join(map(str, metadata))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if the path already exists."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
