"""Forest training makes few passes over the data and evaluates each split condition once per pass."""

import numpy as np

from stallwatch.ml import growing, nodes


def make_synthetic_shards(num_rows, num_shards):
    """Return a layout with two numeric features and one categorical feature, plus shard tuples of random rows."""
    rng = np.random.default_rng(5)
    x1, x2, market = columns = list(rng.integers(60, size=(3, num_rows)))
    targets = 1.0 * (x1**2 + 20 * x2 + 90 * (market % 3))
    hashes = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    layout = nodes.Layout.of(
        [nodes.thresholds(column, 64) for column in (x1, x2)], [60]
    )
    cells = layout.cells(columns)
    return layout, [
        (i, cells[i::num_shards], targets[i::num_shards], hashes[i::num_shards])
        for i in range(num_shards)
    ]


def test_finishing_deep_nodes_early_produces_same_tree(spark, monkeypatch):
    original_described = growing._described
    pass_counts = []

    def spy_described(*args):
        pass_counts[-1] += 1
        return original_described(*args)

    def grow_tree():
        pass_counts.append(0)
        return growing.grow_trees(
            spark.sparkContext.parallelize(shards, 2),
            20_000,
            nodes.TreeParams(layout, 10, 5),
            1,
        )[0]

    layout, shards = make_synthetic_shards(20_000, 2)
    monkeypatch.setattr(growing, "_described", spy_described)
    monkeypatch.setattr(growing, "_SMALL_ROWS_PER_SHARD", 0)
    monkeypatch.setattr(growing, "_LEAST_SMALL_ROWS", 0)
    early_finished_tree = grow_tree()
    monkeypatch.setattr(growing, "_MOST_SMALL_ROWS", 0)
    assert early_finished_tree.tolist() == grow_tree().tolist()
    assert pass_counts[0] <= 8 and pass_counts[1] == 10


def test_split_evaluations_are_reused_across_trees(monkeypatch):
    original_is_left = nodes._is_left
    evaluated_cells = []

    def spy_is_left(cells, row_indices, layout, cell):
        evaluated_cells.append(cell)
        return original_is_left(cells, row_indices, layout, cell)

    monkeypatch.setattr(nodes, "_is_left", spy_is_left)
    layout, ((_, cells, _, hashes),) = make_synthetic_shards(10_001, 1)
    router = nodes.RowRouter(cells, layout)
    market_cell = int(layout.starts[2]) + 7
    is_low = cells[:, 0] <= 3
    in_market = cells[:, 2] == market_cell
    for is_sampled in (hashes % 2 == 0, hashes % 3 > 0):
        actual = {
            node: row_indices.tolist()
            for node, row_indices in router.reached(
                is_sampled, {1: 3, 2: market_cell}, {3, 4, 5}
            )
        }
        node_masks = {3: ~is_low, 4: is_low & in_market, 5: is_low & ~in_market}
        assert actual == {
            node: np.flatnonzero(mask & is_sampled).tolist()
            for node, mask in node_masks.items()
        }
    assert evaluated_cells == [3, market_cell]
