"""Training a single tree shuffles a level only if its aggregates are large."""

from pyspark import RDD

from stallwatch.ml import growing, nodes
from tests.test_forest_passes import make_synthetic_shards


def test_small_levels_skip_shuffle_and_produce_same_tree(spark, monkeypatch):
    original_group_by_key = RDD.groupByKey
    shuffle_counts = []

    def spy_group_by_key(*args):
        shuffle_counts[-1] += 1
        return original_group_by_key(*args)

    def grow_tree(layout):
        shuffle_counts.append(0)
        return growing.grow_trees(
            spark.sparkContext.parallelize(shards, 2),
            40_000,
            nodes.TreeParams(layout, 4, 50),
            1,
        )[0]

    monkeypatch.setattr(RDD, "groupByKey", spy_group_by_key)
    narrow_layout, shards = make_synthetic_shards(40_000, 2)
    assert (
        grow_tree(narrow_layout).tolist()
        == grow_tree(nodes.Layout.of(narrow_layout.thresholds, [200_000])).tolist()
    )
    assert shuffle_counts == [0, 4]


def test_aggregating_only_smaller_children_produces_same_tree(spark, monkeypatch):
    original_described = growing._described
    aggregated_counts = []

    def spy_described(shards, params, splits, pending_nodes, small):
        aggregated_counts[-1] += sum(pending_nodes.values())
        return original_described(shards, params, splits, pending_nodes, small)

    def grow_tree():
        aggregated_counts.append(0)
        return growing.grow_trees(
            spark.sparkContext.parallelize(shards, 2),
            40_000,
            nodes.TreeParams(layout, 4, 500),
            1,
        )[0]

    layout, shards = make_synthetic_shards(40_000, 2)
    for _, cells, targets, _ in shards:
        # The first split isolates a leaf, and the second isolates a small node.
        targets += 1e6 * (cells[:, 2] == layout.starts[2]) + 1e5 * (cells[:, 0] < 3)
    monkeypatch.setattr(growing, "_described", spy_described)
    baseline_tree = grow_tree()
    monkeypatch.setattr(growing, "_LEAST_DERIVED_ROWS", 0)
    assert (
        grow_tree().tolist() == baseline_tree.tolist()
        and aggregated_counts[1] < aggregated_counts[0] / 2
    )
