"""A merge-on-read Parquet table whose upsert and delete cost scales with the change size, not the table size.

Rows are bucketed by a hash of the first key column. Each merge publishes a new change folder in every affected
bucket, and the latest row for each key takes precedence. Other buckets are neither read nor rewritten. To adopt a
table format that supports MERGE, only this class needs replacing.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from stallwatch.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    estimate_task_count,
)
from stallwatch.sources import files, published

TOMBSTONE_COLUMN = "_removed"
_MERGE = "_merge"

# Bucket count for new tables. Defaults to one bucket per core.
BUCKETS_SETTING = "spark.stallwatch.tableBuckets"
# Compact a bucket's change folders at this count. Also rewrite its base if they reach this fraction of its size.
MAX_CHANGE_FOLDERS = 8
REWRITE_SHARE = 0.25


class KeyedTable:
    """A table with one row per key. Supports a single writer at a time and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def version(self) -> published.Version | None:
        """Return the latest committed version, or None before the first merge."""
        return published.get_latest_version(self.spark, self.path)

    def buckets_of(self, df: DataFrame) -> list[str]:
        """Return the distinct buckets that the DataFrame's first key column hashes to."""
        buckets_df = df.select(self._bucket(self._notes()["buckets"])).distinct()
        return [str(row.bucket) for row in buckets_df.collect()]

    def read(self, buckets: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the given buckets (all by default). Later merges do not affect the DataFrame.

        Only the changes are deduplicated with a window, and only buckets with changes are anti-joined against them.
        The parallelism of both steps scales with table size, regardless of when the DataFrame is evaluated.
        """
        notes = self._notes()
        bucket_folders = _get_bucket_folders(notes, buckets)

        def read_base(has_changes: bool) -> DataFrame:
            base_folders = [
                folders[0]
                for folders in bucket_folders
                if (len(folders) > 1) == has_changes
            ]
            return (
                self._scan(notes, base_folders)
                .filter(~col(TOMBSTONE_COLUMN))
                .drop(TOMBSTONE_COLUMN, _MERGE)
            )

        if all(len(folders) == 1 for folders in bucket_folders):
            return read_base(False)
        changed_buckets = [folders for folders in bucket_folders if len(folders) > 1]
        change_folders = [name for folders in changed_buckets for name in folders[1:]]
        base_df, changes_df, size = (
            read_base(True),
            self._scan(notes, change_folders),
            self._size(change_folders),
        )
        if size > get_broadcast_threshold(self.spark):
            num_tasks = estimate_task_count(
                self.spark, size + self._size(folders[0] for folders in changed_buckets)
            )
            partition_args = (
                [num_tasks] if num_tasks > get_shuffle_partitions(self.spark) else []
            )
            base_df, changes_df = (
                df.repartition(*partition_args, *self.keys)
                for df in (base_df, changes_df)
            )
        unchanged_df = read_base(False).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )
        return unchanged_df.unionByName(self.newest(changes_df))

    def log(self, buckets: Sequence[str] | None = None) -> DataFrame:
        """Read the given buckets (all by default), including superseded rows. Filter before passing to `newest`."""
        notes = self._notes()
        return self._scan(
            notes,
            [
                name
                for folders in _get_bucket_folders(notes, buckets)
                for name in folders
            ],
        )

    def newest(self, log_df: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deletes. The input must hold all `log` rows for each of its keys."""
        return (
            self._last_words(log_df)
            .filter(~col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN, _MERGE)
        )

    def last_changes(self) -> DataFrame:
        """Return the changes passed to the most recent merge."""
        version = published.require_version(self.spark, self.path)
        return self._scan(version.notes, [f"{version.name}/changes"]).drop(
            _MERGE, "bucket"
        )

    def merge(self, changes_df: DataFrame, **notes: Any) -> None:
        """Atomically upsert the rows.

        A row flagged in the optional `_removed` column is a tombstone: it deletes its key, unless the same merge
        also upserts that key.
        """
        if TOMBSTONE_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, lit(False))
        previous = self.version()
        num_buckets = (
            previous.notes["buckets"] if previous else self._buckets_of_new_table()
        )
        with published.publish_version(
            self.spark, self.path, keys=self.keys, buckets=num_buckets, **notes
        ) as pending:
            changes_df = changes_df.withColumn(_MERGE, lit(pending.number))
            written = self._write(changes_df, f"{pending.name}/changes", num_buckets)
            folders = (
                previous.notes["folders"]
                | self._compacted(previous.notes, written, pending)
                if previous
                else {}
            )
            folders |= {
                bucket: [*folders.get(bucket, []), name]
                for bucket, name in written.items()
            }
            dependencies = sorted(
                {name.partition("/")[0] for names in folders.values() for name in names}
            )
            pending.notes.update(
                schema=changes_df.schema.jsonValue(),
                folders=folders,
                builds_on=dependencies,
            )

    def _compacted(
        self,
        notes: Mapping[str, Any],
        affected: Iterable[str],
        pending: published.Version,
    ) -> dict[str, list[str]]:
        """Compact affected buckets with too many folders to read efficiently, and return their new folder lists."""
        to_compact = [
            bucket
            for bucket in affected
            if len(notes["folders"].get(bucket, [])) > MAX_CHANGE_FOLDERS
        ]
        if not to_compact:
            return {}
        retained = {}
        buckets_to_rewrite = []
        folders_to_merge = []
        for bucket in to_compact:
            base, *changes = notes["folders"][bucket]
            base_size, *sizes = (
                files.size_in_bytes(self.spark, f"{self.path}/{name}")
                for name in (base, *changes)
            )
            if sum(sizes) >= REWRITE_SHARE * base_size:
                buckets_to_rewrite.append(bucket)
            else:
                retained[bucket] = base
                folders_to_merge += changes
        base_df = self.read(buckets_to_rewrite).withColumns(
            {TOMBSTONE_COLUMN: lit(False), _MERGE: lit(0)}
        )
        compacted_df = base_df.unionByName(
            self._last_words(self._scan(notes, folders_to_merge))
        )
        written = self._write(compacted_df, f"{pending.name}/folded", notes["buckets"])
        return {
            bucket: [names[bucket] for names in (retained, written) if bucket in names]
            for bucket in to_compact
        }

    def _write(self, df: DataFrame, name: str, num_buckets: int) -> dict[str, str]:
        """Write rows sorted by key to enable page skipping, and return the folder of each non-empty bucket."""
        bucketed = df.select("*", self._bucket(num_buckets)).hint("rebalance", "bucket")
        bucketed.sortWithinPartitions("bucket", *self.keys).write.partitionBy(
            "bucket"
        ).parquet(f"{self.path}/{name}")
        partitions = files.list_names(self.spark, f"{self.path}/{name}", "bucket=*")
        return {
            partition.removeprefix("bucket="): f"{name}/{partition}"
            for partition in partitions
        }

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.keys[0]), num_buckets).alias("bucket")

    def _buckets_of_new_table(self) -> int:
        return int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )

    def _notes(self) -> dict[str, Any]:
        return published.require_version(self.spark, self.path).notes

    def _size(self, folders: Iterable[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, f"{self.path}/{name}") for name in folders
        )

    def _scan(self, notes: Mapping[str, Any], folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(notes["schema"]))
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).filter(
            lit(bool(folders))
        )

    def _last_words(self, log_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(
            desc(_MERGE), TOMBSTONE_COLUMN
        )
        return (
            log_df.withColumn("_rank", row_number().over(latest_first))
            .filter("_rank = 1")
            .drop("_rank")
        )


def _get_bucket_folders(
    notes: Mapping[str, Any], buckets: Sequence[str] | None
) -> list[list[str]]:
    """Return the folders of each non-empty selected bucket: the base folder followed by its change folders."""
    folders = notes["folders"]
    return [
        folders[bucket]
        for bucket in (folders if buckets is None else buckets)
        if bucket in folders
    ]
