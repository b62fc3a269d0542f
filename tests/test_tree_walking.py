"""Tree traversal advances several levels at a time; rows that reach a leaf early remain in that leaf."""

import numpy as np
import pytest

from stallwatch.ml import nodes


@pytest.mark.parametrize("slots", [12, 300, 70_000])
def test_traversal_stops_at_leaves_of_any_depth(slots):
    layout = nodes.Layout.of([np.array([0.5])], [slots])
    # The root splits on the numeric feature. Each node along the right branch splits off one of markets 2 to 10.
    splits = [
        (1, 0, 0, 0),
        *((2**market - 1, 2 + market, 0, 0) for market in range(2, 11)),
    ]
    leaves = [
        (2, -1),
        *((2 ** (market + 1) - 2, market) for market in range(2, 11)),
        (2**11 - 1, 99),
    ]
    tree = np.array(
        sorted([*splits, *((node, nodes.LEAF, value, 0) for node, value in leaves)]),
        nodes.NODE_DTYPE,
    )
    paths = nodes.Paths.of(tree, layout)
    cells = layout.cells([np.repeat([0, 1], 13), np.tile([*range(12), slots], 2)])
    assert paths.predict(cells).tolist() == [-1] * 13 + [99, 99, *range(2, 11), 99, 99]
    assert (paths.lefts == np.arange(len(tree))).tolist() == (
        tree["cell"] == nodes.LEAF
    ).tolist()

    single_leaf = nodes.Paths.of(
        np.array([(nodes.ROOT, nodes.LEAF, 7, 0)], nodes.NODE_DTYPE), layout
    )
    assert (
        single_leaf.predict(cells).tolist() == [7] * 26
        and single_leaf.predict(cells[:0]).tolist() == []
    )


@pytest.mark.parametrize("order", ["C", "F"])
def test_top_levels_are_traversed_column_wise(order):
    layout = nodes.Layout.of([np.array([0.5])] * 9, [])
    # Each level splits on the next bit of an integer, and each leaf predicts the integer encoded by its path.
    splits = [
        (node, layout.starts[node.bit_length() - 1], 0, 0) for node in range(1, 512)
    ]
    tree = np.array(
        [*splits, *((512 + number, nodes.LEAF, number, 0) for number in range(512))],
        nodes.NODE_DTYPE,
    )
    paths = nodes.Paths.of(tree, layout)
    numbers = np.arange(512)
    cells = np.asarray(
        layout.cells([numbers >> bit & 1 for bit in reversed(range(9))]), order=order
    )
    for levels in range(1, 8):
        assert (
            paths.descended(cells, levels).tolist()
            == (((512 + numbers) >> (9 - levels)) - 1).tolist()
        )
    assert paths.predict(cells).tolist() == numbers.tolist()
