"""Shared helpers for loading and normalizing documents and managing scratch storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    translate,
)

from stallwatch.operators.skew import lookup_join
from stallwatch.session import override_conf
from stallwatch.sources import scratch

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# About 100 MB as a hash table.
_MAX_BROADCAST_IDS = 2_000_000
_SCRATCH_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """The rows with a `doc_id`, and of rows that share one, the one with the greatest text.

    Only the ids are shuffled to look for repeats, and only repeated rows are compared.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = scratch.stage(
        duplicate_ids.withColumn("repeated", lit(True)), "repeated-ids"
    )
    flagged_df = lookup_join(
        docs.select("doc_id", struct("*").alias("row")),
        duplicate_ids,
        ["doc_id"],
        "left",
    )
    max_row = max_by(
        "row", struct(col("row.text").cast("string"), to_json("row"))
    ).alias("row")
    deduplicated_df = flagged_df.filter("repeated").groupBy("doc_id").agg(max_row)
    return (
        flagged_df.filter("repeated IS NULL")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select a unique `doc_id` and a non-null `text`, ignoring other columns. See `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    )


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and anti-join them against `excluded_df`, preserving their columns.

    The excluded ids are counted and, if few enough, broadcast to avoid shuffling the text.
    """
    excluded_ids = scratch.stage(excluded_df.select("doc_id"), "dropped-ids")
    excluded_ids = (
        broadcast(excluded_ids)
        if excluded_ids.count() <= _MAX_BROADCAST_IDS
        else excluded_ids
    )
    deduplicated_df = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return deduplicated_df.join(excluded_ids, "doc_id", "left_anti").select("row.*")


@contextmanager
def corpus_scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scratch scope that enables skew join optimization and cleans up shuffle files once results are written."""
    with override_conf(spark, _SCRATCH_SPARK_CONF), scratch.scope(
        spark
    ) as persist_result:
        yield persist_result
