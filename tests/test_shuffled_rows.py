"""Shuffled rows of small tree nodes use one byte for most features, regardless of market cardinality."""

import pickle

import numpy as np
import pytest

from stallwatch.ml import nodes


@pytest.mark.parametrize(("markets", "market_bytes"), [(255, 1), (256, 2), (70_000, 4)])
def test_node_row_serialization_is_compact_and_lossless(markets, market_bytes):
    rng = np.random.default_rng(4)
    layout = nodes.Layout.of([np.arange(199) + 0.5] * 11, [markets])
    cells = layout.cells(
        [*rng.integers(200, size=(11, 5_000)), rng.integers(markets + 1, size=5_000)]
    )
    rows = nodes.NodeRows(cells, rng.normal(size=5_000), np.ones(5_000, np.uint8))
    serialized = nodes.serialize_partial(0, rows, layout)
    assert len(pickle.dumps(serialized)) // 5_000 == 11 + market_bytes + 8 + 1
    np.testing.assert_equal(nodes.deserialize_partials([serialized], layout), [rows])
