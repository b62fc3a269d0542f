"""Correlated features are aggregated as one bundle without changing the resulting sums."""

import numpy as np

from stallwatch.ml import growing, nodes
from tests.test_models import make_synthetic_rows


def test_market_is_bundled_with_region_despite_mismatched_rows():
    rng = np.random.default_rng(2)
    price, market = rng.integers(200, size=(2, 30_000))
    region = np.where(np.arange(30_000) % 997 == 0, 10, market // 20)
    layout = nodes.Layout.of(
        [nodes.thresholds(column, 200) for column in (price, market // 2)], [11, 200]
    )
    cells = layout.cells([price, market // 2, region, market])
    unbundled = nodes.Shard(
        0,
        cells,
        1.0 * price * region,
        rng.integers(2**64, size=30_000, dtype=np.uint64),
    )
    bundles = nodes.bundle_features(cells, layout)
    assert [sorted(members) for members, _, _ in bundles] == [[1, 2, 3]]

    price_only = cells * np.array([1, 0, 0, 0], cells.dtype)
    params = nodes.TreeParams(layout, 1, 1, input_share=0.5, resample=True)
    for tree_id in range(8):
        expected, actual = (
            list(
                nodes.compute_partials(shard, params, tree_id, {}, {nodes.ROOT: False})
            )
            for shard in (
                unbundled,
                unbundled._replace(cells=price_only, bundles=bundles),
            )
        )
        np.testing.assert_equal(actual, expected)


def test_shards_include_feature_bundles(spark):
    params = nodes.TreeParams(
        nodes.Layout.of([np.arange(11) + 0.5, np.arange(3) + 0.5], []),
        max_depth=1,
        least_leaf_rows=1,
    )
    df = make_synthetic_rows(
        spark, 5_000, month="id % 12", quarter="id % 12 div 3", next_month_price="1D"
    ).coalesce(1)
    (shard,) = (
        nodes.Shard(*fields)
        for fields in growing.to_shard_rdd(df, ["month", "quarter"], params).collect()
    )
    ((members, codes, combinations),) = shard.bundles
    assert combinations.shape == (2, 12)
    np.testing.assert_equal(combinations[:, codes], shard.cells.T[members])
