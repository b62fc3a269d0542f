"""Split documents into shards of near-equal size using histogram sort (Kalé and Krishnan, 1993).

Documents are sorted by text hash and then by id, so duplicate texts are adjacent. Each pass broadcasts candidate
boundaries (probes) and computes the exact byte and row counts below them. This narrows the key range containing
each boundary until it is within tolerance. The documents themselves are shuffled only once, at the end.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from stallwatch.llm import arrays
from stallwatch.llm.documents import sanitized_text, corpus_scratch_scope
from stallwatch.session import get_shuffle_partitions
from stallwatch.sources import published
from stallwatch.sources.scratch import stage

# A sort key is a 64-bit text hash followed by a 64-bit id: an int on the driver, 32 hex digits in DataFrames.
_ID_BITS, _KEY_DIGITS = 64, 32
# Number of subranges that each unresolved range is split into per pass.
_NUM_PROBES = 32
# Partitions within a shard exist only for parallelism, so their boundaries get a looser relative tolerance.
_PARTITION_TOLERANCE = 0.2


class _KeyRange(NamedTuple):
    """A histogram bucket between two adjacent probes, with exact byte and row totals for all preceding documents."""

    first_key: int
    last_key: int
    size: int
    size_before: int
    rows_before: int

    @property
    def is_one_text(self) -> bool:
        return self.first_key >> _ID_BITS == self.last_key >> _ID_BITS


class _BoundaryTarget(NamedTuple):
    """A boundary's target byte offset and tolerance. `group_slack` applies when keeping duplicate texts together."""

    size_before: float
    slack: float
    group_slack: float


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    group_tolerance: float = 0.01,
) -> DataFrame:
    """Add `size`, zero-based `shard` and `slot` (consecutive from 0 per shard), with each partition in slot order.

    A row's size is the UTF-8 byte length of its text plus 1. Each boundary is within `tolerance` times the shard size
    of its target, or at the nearest document boundary. Duplicate texts stay in one shard, unless that would move the
    boundary by more than both `group_tolerance` times the shard size and the size of the largest document.

    Shards are subdivided to use all of the session's shuffle partitions, and cumulative row counts give each
    partition's first slot. This avoids forcing a whole shard or a whole duplicate group through a single task.

    All rows are preserved: a null text has size 1, a null id sorts as 0, and duplicate rows get consecutive slots.
    Texts are never split, so one larger than a shard leaves some shards empty. The new columns overwrite existing
    columns of the same name. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    key_cols = xxhash64(sanitized_text()), coalesce(
        col("doc_id").cast("bigint"), lit(0)
    )
    keyed = docs.drop("size", "shard", "slot").select(
        concat(
            *(lpad(F.hex(key_col), _KEY_DIGITS // 2, "0") for key_col in key_cols)
        ).alias("key"),
        (octet_length(sanitized_text()).cast("bigint") + 1).alias("size"),
        struct("*").alias("row"),
    )
    partitions_per_shard = math.ceil(get_shuffle_partitions(spark) / num_shards)
    with corpus_scratch_scope(spark):
        split_points = _find_split_points(
            stage(keyed.drop("row"), "keys"),
            num_shards,
            partitions_per_shard,
            tolerance,
            group_tolerance,
        )

    rows_before = np.array([0, *(point.rows_before for point in split_points)])
    first_slots = lit(
        rows_before
        - np.repeat(rows_before[::partitions_per_shard], partitions_per_shard)
    )
    partition_id = _bucket_index(
        spark, [point.first_key for point in split_points if point.size]
    )
    shuffled = keyed.withColumn("part", partition_id).repartitionById(
        num_shards * partitions_per_shard, "part"
    )
    row_index = row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    slot = (get(first_slots, col("part")) + row_index).alias("slot")
    return shuffled.select(
        "row.*", "size", expr(f"int(part div {partitions_per_shard}) AS shard"), slot
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Publish the documents as Parquet partitioned by shard, and return a DataFrame that reads the output."""
    sharded = shard_documents(docs, num_shards)
    with published.publish_version(docs.sparkSession, path, shards=num_shards) as draft:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(draft.folder)
    return docs.sparkSession.read.schema(sharded.schema).parquet(draft.folder)


def _find_split_points(
    keys: DataFrame,
    num_shards: int,
    partitions_per_shard: int,
    tolerance: float,
    group_tolerance: float,
) -> list[_KeyRange]:
    """Return the starting key range of each partition but the first. Ranges past the last document have size 0."""
    num_rows, total_size, max_doc_size = (
        value or 0
        for value in keys.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    )
    shard_size = total_size / num_shards
    partition_size = total_size / (num_shards * partitions_per_shard)
    shard_slack = tolerance * shard_size, max(
        group_tolerance * shard_size, max_doc_size
    )
    partition_slack = _PARTITION_TOLERANCE * partition_size, 0
    slacks = [shard_slack, *[partition_slack] * (partitions_per_shard - 1)] * num_shards
    targets = [
        _BoundaryTarget(partition_id * partition_size, *slack)
        for partition_id, slack in enumerate(slacks)
    ]

    sentinel = _KeyRange(0, 0, 0, total_size, num_rows)
    probes = set()
    new_probes = set(
        _generate_probe_keys(
            _KeyRange(0, 16**_KEY_DIGITS - 1, total_size, 0, 0),
            _NUM_PROBES * len(targets),
        )
    )
    while new_probes:
        probes |= new_probes
        histogram = [*_build_histogram(keys, sorted(probes)), sentinel]
        edges = [key_range.size_before for key_range in histogram]
        target_indices = [
            bisect_right(edges, target.size_before) - 1 for target in targets
        ]
        unresolved = {
            histogram[i]
            for i, target in zip(target_indices, targets)
            if not _is_boundary_resolved(histogram[i], target)
        }
        new_probes = {
            probe
            for key_range in unresolved
            for probe in _generate_probe_keys(key_range)
        }
        # Later passes only need the edges of the ranges that contain a target.
        probes = {
            key
            for i in target_indices
            for key in (histogram[i].first_key, histogram[i].last_key + 1)
        }

    split_indices = [
        _nearest_edge_index(edges, target.size_before) for target in targets
    ]
    # A shard boundary can shift by more than a partition's size, so clamp partition boundaries to their shard.
    shard_bounds = [*split_indices[::partitions_per_shard], len(histogram) - 1]
    split_indices = np.clip(
        split_indices,
        np.repeat(shard_bounds[:-1], partitions_per_shard),
        np.repeat(shard_bounds[1:], partitions_per_shard),
    )
    return [histogram[i] for i in split_indices[1:]]


def _is_boundary_resolved(key_range: _KeyRange, target: _BoundaryTarget) -> bool:
    distance = min(
        target.size_before - key_range.size_before,
        key_range.size_before + key_range.size - target.size_before,
    )
    return key_range.first_key == key_range.last_key or distance <= max(
        target.slack, key_range.is_one_text * target.group_slack
    )


def _nearest_edge_index(edges: Sequence[int], target: float) -> int:
    upper = min(bisect_left(edges, target), len(edges) - 1)
    return (
        upper - 1
        if upper and target - edges[upper - 1] < edges[upper] - target
        else upper
    )


def _generate_probe_keys(key_range: _KeyRange, count: int = _NUM_PROBES) -> list[int]:
    """Return keys that split the range by text hash, or by id if the range contains a single text hash."""
    if key_range.is_one_text:
        return _evenly_spaced(key_range.first_key, key_range.last_key, count)
    return [
        text_hash << _ID_BITS
        for text_hash in _evenly_spaced(
            key_range.first_key >> _ID_BITS, key_range.last_key >> _ID_BITS, count
        )
    ]


def _evenly_spaced(low: int, high: int, count: int) -> list[int]:
    """Return evenly spaced integers between `low` (exclusive) and `high` (inclusive)."""
    return [high - (high - low) * step // count for step in range(count)]


def _build_histogram(keys: DataFrame, probes: Sequence[int]) -> list[_KeyRange]:
    """Aggregate byte and row counts between the probes. Collects at most one row per bucket to the driver."""
    grouped = keys.groupBy(_bucket_index(keys.sparkSession, probes).alias("range"))
    bucket_stats = grouped.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).collect()
    histogram, size_before, rows_before = [], 0, 0
    for _, first_key, last_key, size, num_rows in sorted(bucket_stats):
        histogram.append(
            _KeyRange(
                int(first_key, 16), int(last_key, 16), size, size_before, rows_before
            )
        )
        size_before = size_before + size
        rows_before = rows_before + num_rows
    return histogram


def _bucket_index(spark: SparkSession, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries at or below `key`. The broadcast is small: at most a few dozen per task."""
    hex_boundaries = [
        f"{key:0{_KEY_DIGITS}X}" for key in boundaries if key < 16**_KEY_DIGITS
    ]
    broadcast_boundaries = spark.sparkContext.broadcast(
        np.array(hex_boundaries, f"S{_KEY_DIGITS}")
    )

    @arrow_udf("int")
    def find_bucket(keys: pa.Array) -> pa.Array:
        hex_keys = arrays.flatten_bytes(keys)[0].view(broadcast_boundaries.value.dtype)
        return pa.array(
            np.searchsorted(broadcast_boundaries.value, hex_keys, "right"), pa.int32()
        )

    return find_bucket("key")
