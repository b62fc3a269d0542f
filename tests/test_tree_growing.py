"""Compare distributed tree training against a brute-force split search."""

import numpy as np
import pytest

from stallwatch.ml import growing, nodes, training, trees
from stallwatch.ml.split import TimeSplit
from stallwatch.schema import PREDICTED
from tests.test_models import to_pandas_by_line, make_synthetic_rows


def brute_force_tree_predictions(split_masks, targets, depth, min_leaf_rows):
    """Return per-row predictions from a tree that greedily picks the split with the lowest squared error."""
    predictions = np.full(len(targets), targets.mean())
    valid_splits = [
        left
        for left in split_masks
        if min_leaf_rows <= left.sum() <= len(targets) - min_leaf_rows
    ]
    if depth and valid_splits:
        left = min(
            valid_splits,
            key=lambda left: sum(
                targets[side].var() * side.sum() for side in (left, ~left)
            ),
        )
        for side in (left, ~left):
            predictions[side] = brute_force_tree_predictions(
                split_masks[:, side], targets[side], depth - 1, min_leaf_rows
            )
    return predictions


@pytest.mark.parametrize(("small", "slots"), [(0, 12), (200, 12), (200, 90_000)])
def test_tree_matches_brute_force_split_search(spark, monkeypatch, small, slots):
    monkeypatch.setattr(growing, "_MOST_SMALL_ROWS", small)
    rng = np.random.default_rng(3)
    x1, x2, market = columns = list(rng.integers(12, size=(3, 900)))
    targets = x1 * (market % 3) - x2 + rng.normal(size=900)
    layout = nodes.Layout.of(
        [nodes.thresholds(column, 32) for column in (x1, x2)], [slots]
    )
    cells = layout.cells(columns)
    shard_rdd = spark.sparkContext.parallelize(
        [(i, cells[i::3], targets[i::3], None) for i in range(3)], 3
    )
    (tree,) = growing.grow_trees(
        shard_rdd, 900, nodes.TreeParams(layout, max_depth=5, least_leaf_rows=10), 1
    )

    split_masks = np.array(
        [
            left
            for value in range(12)
            for left in (x1 <= value, x2 <= value, market == value)
        ]
    )
    expected = brute_force_tree_predictions(split_masks, targets, 5, 10)
    np.testing.assert_allclose(nodes.Paths.of(tree, layout).predict(cells), expected)
    _, squared_errors = nodes.compute_residuals(
        nodes.Shard(0, cells, targets, None), layout, [(tree, 0.5)]
    )
    assert squared_errors == [pytest.approx(((targets - expected / 2) ** 2).sum())]


def test_shards_and_small_nodes_store_features_in_column_major_order(spark):
    params = nodes.TreeParams(
        nodes.Layout.of([np.array([4.5]), np.array([1.5])], []),
        max_depth=1,
        least_leaf_rows=1,
    )
    df = make_synthetic_rows(
        spark, 10, price="double(id)", month="double(id % 3)", next_month_price="1D"
    ).coalesce(1)
    (shard,) = (
        nodes.Shard(*fields)
        for fields in growing.to_shard_rdd(df, ["price", "month"], params).collect()
    )
    ((_, node_rows),) = nodes.compute_partials(shard, params, 0, {}, {nodes.ROOT: True})
    for cells in (shard.cells, node_rows.cells):
        assert cells.flags.f_contiguous
        assert cells.tolist() == [[i // 5, 2 + i % 3 // 2] for i in range(10)]


def test_trees_handle_market_cardinality_too_high_for_dense_encoding(spark):
    is_rare = "id % 500 = 7"
    df = make_synthetic_rows(
        spark,
        100_000,
        market=f"if({is_rare}, 'Summit', 'stall ' || id % 40000)",
        next_month_price=f"if({is_rare}, 90D, 1D)",
    )
    forest = trees.fit_forest(df, trees.ForestSettings(trees=2, inputs_per_split="all"))
    settings = trees.BoostingSettings(stopping=training.EarlyStopping(1))
    boosted, _ = trees.fit_boosted_trees(
        df, TimeSplit.of(df), settings, forest.encoding
    )
    for model in (forest, boosted):
        assert to_pandas_by_line(model.predict(df.where("line_no IN (7, 8)")))[
            PREDICTED
        ].tolist() == [90, 1]
