"""Distributed level-wise tree training, with one Spark job per level across all trees (Panda et al., PLANET, 2009).

Each shard aggregates its rows into per-node histograms. These are shuffled by node, and the task that receives a node
selects its split, so only finalized nodes reach the driver. Once a node's rows take less space than its histograms
would, the rows are shuffled instead, and a single task builds the entire subtree.

Levels with only a few megabytes of histograms are merged on the driver without a shuffle. Boosting runs hundreds of
such levels sequentially, and shuffle overhead would exceed the computation. Without feature subsampling, the driver
also derives the larger child's histogram by subtracting the smaller child's from the parent's.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from stallwatch.ml import nodes
from stallwatch.schema import TARGET

# Pickle by value so executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(nodes)

# Small-node threshold in average rows per shard. The total is clamped to the bounds below.
_SMALL_ROWS_PER_SHARD = 512
_LEAST_SMALL_ROWS = 4_096
_MOST_SMALL_ROWS = 250_000
# Each pass scans every row, however few nodes are pending, so below the top levels
# the threshold increases by a fraction of the total row count per level.
_TOP_DEPTH, _SMALL_SHARE_PER_LEVEL = 3, 1 / 128
# Target task size, in small-node rows or the equivalent volume of histograms.
_ROWS_PER_TASK = 1_000_000
# A level is aggregated on the driver if its rows and histograms cannot exceed this size.
_MAX_COLLECT_BYTES = 4_000_000
_ROW_BYTES, _SUM_BYTES = 80, 16
# Histogram subtraction loses precision and saves negligible time below this row count.
_LEAST_DERIVED_ROWS = 100_000
_MAX_DEPTH = 30

# (tree ID, node ID)
_NodeKey = tuple[int, int]


def to_shard_rdd(df: DataFrame, inputs: Sequence[str], rule: nodes.TreeParams) -> RDD:
    """Convert each non-empty partition to a tuple of `nodes.Shard` fields."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            *columns, targets, hashes = (np.array(column) for column in batch.columns)
            chunks.append((rule.layout.cells(columns), targets, hashes.view(np.uint64)))
        if chunks:
            cells, targets, hashes = map(np.concatenate, zip(*chunks))
            cells = np.asfortranarray(cells)
            hashes = hashes if rule.resample else None
            fields = (
                TaskContext.get().partitionId(),
                cells,
                targets,
                hashes,
                nodes.bundle_features(cells, rule.layout),
            )
            yield pa.record_batch({"shard": [pickle.dumps(fields)]})

    input_df = df.select(*inputs, col(TARGET).cast("double"), xxhash64("line_no"))
    return input_df.mapInArrow(serialize_partition, "shard binary").rdd.map(
        lambda row: pickle.loads(row.shard)
    )


def grow_trees(
    shards: RDD, num_rows: int, rule: nodes.TreeParams, trees: int
) -> list[np.ndarray]:
    """Train trees and return their nodes sorted by ID. Upper levels do not depend on max depth or tree count."""
    if not (
        trees >= 1 and rule.least_leaf_rows >= 1 and 0 <= rule.max_depth <= _MAX_DEPTH
    ):
        raise ValueError(
            f"there must be at least one tree, one row to a leaf, and a depth from 0 to {_MAX_DEPTH}"
        )
    base_threshold = max(
        _SMALL_ROWS_PER_SHARD * shards.getNumPartitions(), _LEAST_SMALL_ROWS
    )
    tree_nodes = [[] for _ in range(trees)]
    splits = {}
    histograms = {}
    depth = 0
    waiting = {(tree, nodes.ROOT): num_rows for tree in range(trees)}
    while waiting:
        threshold = min(
            max(
                base_threshold,
                int((depth - _TOP_DEPTH) * _SMALL_SHARE_PER_LEVEL * num_rows),
            ),
            _MOST_SMALL_ROWS,
        )
        if _can_collect_to_driver(shards, rule, waiting, threshold):
            results, histograms = _grow_level_on_driver(
                shards, rule, splits, waiting, threshold, histograms
            )
        else:
            results = _grow_level_on_executors(shards, rule, splits, waiting, threshold)
            histograms = {}
        waiting, depth = {}, depth + 1
        for (tree, node), (finalized, children) in results:
            tree_nodes[tree].append(finalized)
            if children:
                splits[tree, node] = int(finalized["cell"][0])
                waiting |= {(tree, child): weight for child, weight in children.items()}
    return [tree[tree["node"].argsort()] for tree in map(np.concatenate, tree_nodes)]


def _can_collect_to_driver(
    shards: RDD, rule: nodes.TreeParams, waiting: Mapping[_NodeKey, float], small: int
) -> bool:
    histogram_bytes = (
        shards.getNumPartitions() * int(rule.layout.starts[-1]) * _SUM_BYTES
    )
    max_bytes = sum(
        weight * _ROW_BYTES if weight <= small else histogram_bytes
        for weight in waiting.values()
    )
    return max_bytes <= _MAX_COLLECT_BYTES and max(waiting.values()) > small


def _grow_level_on_driver(
    shards: RDD,
    rule: nodes.TreeParams,
    splits: Mapping[_NodeKey, int],
    waiting: Mapping[_NodeKey, float],
    small: int,
    parents: Mapping[_NodeKey, nodes.Sums],
) -> tuple[list[tuple], dict[_NodeKey, nodes.Sums]]:
    """Finalize pending nodes on the driver. Also return the histograms to use as the next level's `parents`."""
    to_scan = dict(waiting)
    for (tree, node), weight in waiting.items():
        parent = parents.get((tree, node // 2))
        if parent and weight > max(parent.weight / 2, small, _LEAST_DERIVED_ROWS):
            del to_scan[tree, node]
            to_scan[tree, node ^ 1] = parent.weight - weight
    serialized = _described(shards, rule, splits, to_scan, small).collect()
    partials = {
        key: nodes.deserialize_partials(
            (part for part_key, part in serialized if part_key == key), rule.layout
        )
        for key in to_scan
    }
    for tree, node in waiting.keys() - to_scan.keys():
        sibling = nodes.merge_partials(partials[tree, node ^ 1], rule, tree, node ^ 1)
        partials[tree, node] = [parents[tree, node // 2].without(sibling)]
    large_nodes = [
        key
        for key, weight in waiting.items()
        if weight > _LEAST_DERIVED_ROWS and rule.input_share >= 1
    ]
    results = [(key, nodes.settle(partials[key], rule, *key)) for key in waiting]
    return results, {
        key: nodes.merge_partials(partials[key], rule, *key) for key in large_nodes
    }


def _grow_level_on_executors(
    shards: RDD,
    rule: nodes.TreeParams,
    splits: Mapping[_NodeKey, int],
    waiting: Mapping[_NodeKey, float],
    small: int,
) -> list[tuple]:
    """Shuffle partial results by node and finalize each pending node on an executor."""

    def finalize_node(group: tuple) -> tuple:
        key, serialized = group
        return key, nodes.settle(
            nodes.deserialize_partials(serialized, rule.layout), rule, *key
        )

    shuffle_rows = sum(min(weight, small) for weight in waiting.values())
    num_trees = len({tree for tree, _ in waiting})
    num_tasks = max(
        math.ceil(shuffle_rows / _ROWS_PER_TASK),
        min(num_trees, shards.context.defaultParallelism),
    )
    results_rdd = (
        _described(shards, rule, splits, waiting, small)
        .groupByKey(num_tasks, hash)
        .map(finalize_node)
    )
    try:
        return results_rdd.collect()
    finally:
        results_rdd.cleanShuffleDependencies()


def _described(
    shards: RDD,
    rule: nodes.TreeParams,
    splits: Mapping[_NodeKey, int],
    waiting: Mapping[_NodeKey, float],
    small: int,
) -> RDD:
    """Compute each shard's serialized partial result for every pending node in a single pass."""
    plans = {tree: ({}, {}) for tree, _ in waiting}
    for (tree, node), weight in waiting.items():
        ancestor_splits, is_small = plans[tree]
        is_small[node] = weight <= small
        while (node := node // 2) and node not in ancestor_splits:
            ancestor_splits[node] = splits[tree, node]

    def compute_shard_partials(fields: tuple) -> Iterator[tuple]:
        shard = nodes.Shard(*fields)
        router = nodes.RowRouter(shard.cells, rule.layout)
        for tree, plan in plans.items():
            for node, part in nodes.compute_partials(shard, rule, tree, *plan, router):
                yield (tree, node), nodes.serialize_partial(
                    shard.number, part, rule.layout
                )

    return shards.flatMap(compute_shard_partials)
