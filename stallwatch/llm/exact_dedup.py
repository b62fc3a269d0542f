"""Exact deduplication against a persistent index of text digests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from stallwatch.llm.documents import lower_ascii, prepare_texts, corpus_scratch_scope
from stallwatch.operators.skew import salted_join
from stallwatch.session import override_conf, get_shuffle_partitions
from stallwatch.sources import published, scratch


class DigestIndex:
    """Persistent index mapping the SHA-256 digest of each text to the id of its retained document.

    The index is a Parquet table bucketed and sorted by digest. New documents are joined to it bucket by bucket, so
    the index is never shuffled, and only new digests are appended. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """Open the index, or create it with the given bucket count (default: the number of shuffle partitions)."""
        if published.get_latest_version(spark, path) is None:
            with published.publish_version(
                spark, path, buckets=buckets or get_shuffle_partitions(spark)
            ):
                pass
        self.spark = spark
        self.path = path
        self.buckets = published.require_version(spark, path).notes["buckets"]

    @property
    def folder(self) -> str:
        """The current version's data folder. Compaction changes it, even for an index that is already open."""
        return published.require_version(self.spark, self.path).folder

    def add(self, docs: DataFrame, instalments: int = 1) -> DataFrame:
        """Deduplicate documents against the index and each other, and append their new digests.

        Texts are compared after ASCII lowercasing. If a text is already indexed, the indexed document is retained;
        otherwise the one with the largest `doc_id` is. Returns one row per document with `doc_id`, `keep_id`,
        `group_size` (the number of documents in `docs` with that text), `kept` and `digest`.

        `instalments` splits a large write into batches by descending id range, without affecting the result.
        Adding documents is idempotent, so an interrupted run can be retried.

        Null text is treated as empty, and texts are hashed without truncation. Rows with a null id are dropped,
        and duplicate ids resolve to the maximum text. Other columns are ignored. Empty input returns no rows
        and leaves the index unchanged.
        """
        digest = unhex(sha2(lower_ascii(col("text")), 256)).alias("digest")
        digests = scratch.stage(prepare_texts(docs).select("doc_id", digest), "digests")
        with corpus_scratch_scope(self.spark) as stage_output, self._table(
            self.folder
        ) as table:
            groups = digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
            groups = scratch.stage(groups, "groups")
            for id_filter in _id_ranges(groups, instalments):
                self._unseen(groups.filter(id_filter), table).select(
                    "digest", "keep_id"
                ).write.insertInto(table)
            indexed_groups = self._in_buckets(groups.drop("keep_id")).join(
                self.spark.table(table), "digest"
            )
            keep_ids = stage_output(indexed_groups, "verdicts")
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        return salted_join(digests, keep_ids, ["digest"]).select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def entries(self) -> DataFrame:
        """Return the `digest` and `keep_id` of every indexed text."""
        with self._table(self.folder) as table:
            return self.spark.table(table)

    def compact(self) -> None:
        """Rewrite the index as one sorted file per bucket, so the next sort-merge join need not sort it.

        Each append adds a file per bucket, so compact periodically. The new version is published atomically, and an
        interrupted compaction has no effect. Old versions are retained; see `published.list_superseded_folders`.
        """
        # Force a bucketed scan so each task reads one whole bucket without a shuffle.
        entries = self.entries()
        scan_conf = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
        with published.publish_version(
            self.spark, self.path, buckets=self.buckets
        ) as new_version:
            with self._table(new_version.folder) as table, override_conf(
                self.spark, scan_conf
            ):
                entries.write.insertInto(table)

    def _unseen(self, groups: DataFrame, table: str) -> DataFrame:
        return self._in_buckets(groups).join(
            self.spark.table(table), "digest", "left_anti"
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition to match the index's bucketing, for a sort-merge join with one bucket per task."""
        return df.repartition(self.buckets, "digest").hint("merge")

    @contextmanager
    def _table(self, folder: str) -> Iterator[str]:
        """Temporarily register the folder as an external table, since Spark reads bucketing only from the catalog."""
        name = f"digest_index_{uuid.uuid4().hex}"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            # Let Spark use the stored sort order of single-file buckets instead of sorting them again.
            with override_conf(
                self.spark,
                {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"},
            ):
                yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def _id_ranges(groups: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split `keep_id` into equal-width ranges, in descending order."""
    min_id, max_id = groups.agg(F.min("keep_id"), F.max("keep_id")).first()
    if min_id is None:
        return []
    bounds = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_ranges
            for i in range(num_ranges + 1)
        },
        reverse=True,
    )
    return [col("keep_id").between(low, high - 1) for high, low in pairwise(bounds)]
