"""Parquet file streaming sources and helpers for processing their micro-batches."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from stallwatch.schema import INPUT_TABLES, to_ddl
from stallwatch.session import override_conf
from stallwatch.sources import published, scratch

BatchHandler = Callable[[DataFrame, int], None]

# A duplicate can arrive years after the original, so state never expires and must be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source over the landing folder of one input table.

    `every` is the trigger interval; if None, the stream processes the available files and stops. `state_tasks` is the
    number of state partitions. It defaults to the session's shuffle partitions and is fixed after the first run.
    Versions superseded by the running stream are deleted after `retention_seconds`, giving readers time to finish.
    """

    folder: str
    every: str | None = "60 seconds"
    files_per_batch: int | None = None
    state_tasks: int | None = None
    retention_seconds: float = 6 * 3600

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        # By default Spark ignores files more than a week older than the newest one.
        reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name])).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(published.resolve_path(spark, self.folder, "feed folder"))

    def start(
        self, stream_df: DataFrame, path: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls `handler(df, batch_id)` per micro-batch and checkpoints under the output `path`.

        After a restart, the last batch may be replayed with the same rows and ID. Each batch is staged
        first, so the streaming state is updated exactly once no matter how often the handler reads it.
        """
        spark = stream_df.sparkSession
        retention = published.Retention(spark, self.retention_seconds)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope(spark), retention.watching():
                staging_folder = scratch.new_folder(spark, "batch")
                batch_df.write.parquet(staging_folder)
                handler(
                    spark.read.schema(batch_df.schema).parquet(staging_folder), batch_id
                )

        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{path}/_progress"
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if self.state_tasks:
            settings["spark.sql.shuffle.partitions"] = str(self.state_tasks)
        # A query copies the session config when it starts, so the caller's settings can be restored afterwards.
        with _stream_start_lock, override_conf(spark, settings):
            return writer.foreachBatch(process_batch).start()


def backfill(spark: SparkSession, path: str, num_batches: int = 3) -> Feed:
    """Return a feed that replays all rows of a stored Parquet table, unchanged, in several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files.
    """
    folder = published.resolve_path(spark, path)
    df = spark.read.parquet(folder)
    parallelism = spark.sparkContext.defaultParallelism
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        folder = scratch.new_folder(spark, "arrivals")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (num_batches * parallelism))
        ).parquet(folder)
        file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return Feed(
        folder,
        every=None,
        files_per_batch=math.ceil(file_count / num_batches),
        state_tasks=parallelism,
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. State holds a 32-byte digest per key.

    `dropDuplicates` alone would shuffle every duplicate of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))

    # Adding zero normalises -0.0 to 0.0, so equal values get the same digest.
    key_exprs = (
        expr(
            f"{name} + 0D AS {name}"
            if dict(stream_df.dtypes)[name] == "double"
            else name
        )
        for name in keys
    )
    hashed_df = stream_df.withColumn(
        "_digest", unhex(sha2(to_json(struct(*key_exprs)), 256))
    )
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
