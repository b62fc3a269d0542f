"""Task-level operations for tree models: building histograms, splitting nodes and routing rows to leaves.

Each of a row's 17 features is encoded as a *cell*: a numeric bin or a categorical one-hot slot. Inactive slots are
never stored or scanned, so the cost per row is independent of the number of markets. Node 1 is the root, and
node n has children 2n and 2n + 1. During training, cells are stored in column-major order so each step reads only
the features it needs. The only dependency is NumPy, because this module is pickled by value.
"""

import functools
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

ROOT, LEAF = 1, -1
# `gain` is the reduction in the sum of squared errors from splitting the node on `cell`.
NODE_DTYPE = np.dtype([("node", "i4"), ("cell", "i4"), ("value", "f8"), ("gain", "f8")])

# Inverse CDF of Poisson(1), mapping each 16-bit value to a bootstrap sample count.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
# Aggregate rows in batches small enough to stay in the CPU cache.
_ROWS_PER_BATCH = 8192
# Up to this row count, per-feature call overhead dominates, so all features are aggregated in one call.
_SMALL_ROW_COUNT = 1024
# A feature joins a bundle if the number of cell combinations at most doubles or stays within this limit.
_SMALL_COMBINATION_COUNT = 1024
# Minimum rows per combination that a node needs for bundling to save time.
_ROWS_PER_COMBINATION = 4
# Per-task size limit for cached split results.
_MAX_CACHE_BYTES = 64_000_000
# Number of traversal steps before filtering out rows that have reached a leaf.
_STEPS_PER_BATCH = 4
# The top levels have so few splits that evaluating each on a whole column is faster than per-row lookups.
_TOP_LEVELS = 4
_GOLDEN_GAMMA = np.array(0x9E3779B97F4A7C15, np.uint64)
_SHIFTS_AND_FACTORS = [
    [np.array(value, np.uint64) for value in step]
    for step in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
]


class Layout(NamedTuple):
    """Bin thresholds for numeric features, and each feature's starting cell offset followed by the total cell count.

    The last cell of each categorical feature represents values unseen in training.
    """

    thresholds: Sequence[np.ndarray]
    starts: np.ndarray

    @classmethod
    def of(
        cls, thresholds: Sequence[np.ndarray], slot_counts: Sequence[int]
    ) -> "Layout":
        return cls(
            thresholds,
            np.cumsum(
                [0, *(size + 1 for size in (*map(len, thresholds), *slot_counts))]
            ),
        )

    def cells(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Encode scaled numeric values and category indices as a cell matrix of shape (rows, features)."""
        indices = [
            *map(np.searchsorted, self.thresholds, columns),
            *columns[len(self.thresholds) :],
        ]
        return (np.column_stack(indices) + self.starts[:-1]).astype(
            np.min_scalar_type(self.starts[-1])
        )

    def packed(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack cells for a shuffle: the low byte for features with at most 256 cells, and full values for the rest."""
        is_narrow = self._is_narrow()
        return cells.T[is_narrow].astype(np.uint8), cells.T[~is_narrow]

    def unpacked(self, narrow: np.ndarray, wide: np.ndarray) -> np.ndarray:
        is_narrow = self._is_narrow()
        cells = np.empty((len(is_narrow), wide.shape[1]), wide.dtype)
        offsets = self.starts[:-1][is_narrow, None]
        cells[is_narrow], cells[~is_narrow] = (
            narrow - offsets.astype(np.uint8) + offsets.astype(wide.dtype),
            wide,
        )
        return cells.T

    def _is_narrow(self) -> np.ndarray:
        return self.starts[1:] - self.starts[:-1] <= 2**8

    def tested(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each split cell's feature index and the start of the cell range routed to the left child."""
        features = self.starts.searchsorted(cells, "right") - 1
        return features, np.where(
            features < len(self.thresholds), self.starts[features], cells
        )

    def inputs(self, cells: np.ndarray) -> np.ndarray:
        """Map cells to model input indices, with numeric features first and categorical slots after."""
        num_numeric, (features, _) = len(self.thresholds), self.tested(cells)
        return np.where(
            features < num_numeric,
            features,
            num_numeric + cells - self.starts[num_numeric] - (features - num_numeric),
        )


class TreeParams(NamedTuple):
    """Tree hyperparameters. Each split samples `input_share` of the inputs and must reduce variance by `least_gain`."""

    layout: Layout
    max_depth: int
    least_leaf_rows: int
    least_gain: float = 0.0
    input_share: float = 1.0
    resample: bool = False
    seed: int = 0


# (feature indices, combination code per row, cell matrix of features by combinations)
FeatureBundle = tuple[list[int], np.ndarray, np.ndarray]


class Shard(NamedTuple):
    number: int
    cells: np.ndarray
    targets: np.ndarray
    hashes: np.ndarray | None
    bundles: Sequence[FeatureBundle] = ()


class NodeRows(NamedTuple):
    cells: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


class Sums(NamedTuple):
    """A node's histogram: sums of weights and weighted targets, overall and per non-empty candidate cell."""

    weight: float
    total: float
    cells: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    def without(self, part: "Sums") -> "Sums":
        """Subtract `part` from this histogram. Both must have been built without feature subsampling."""
        weights = self.weights.copy()
        totals = self.totals.copy()
        indices = self.cells.searchsorted(part.cells)
        weights[indices] -= part.weights
        totals[indices] -= part.totals
        has_rows = weights > 0
        return Sums(
            self.weight - part.weight,
            self.total - part.total,
            self.cells[has_rows],
            weights[has_rows],
            totals[has_rows],
        )


class RowRouter:
    """Routes a shard's rows to tree nodes, using bitsets so a split processes 64 rows per operation.

    Split results are cached by cell, because trees repeatedly split on the same cells.
    """

    def __init__(self, cells: np.ndarray, layout: Layout):
        @functools.lru_cache(8 * _MAX_CACHE_BYTES // max(len(cells), 8192))
        def get_left_bitset(cell: int) -> np.ndarray:
            return _to_bitset(_is_left(cells, None, layout, cell))

        self._lefts = get_left_bitset

    def main_leaf(self, splits: Mapping[int, int]) -> int:
        """Estimate which leaf has the most rows by routing one row from the middle of the shard."""
        node = ROOT
        while node in splits:
            bits = self._lefts(splits[node])
            node = 2 * node + 1 - int(bits[len(bits) // 2]) % 2
        return node

    def reached(
        self,
        is_sampled: np.ndarray,
        splits: Mapping[int, int],
        target_nodes: Container[int],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each target node with its sampled row indices. `splits` maps ancestor nodes to their split cells."""
        stack = [(ROOT, _to_bitset(is_sampled))]
        while stack:
            node, row_bits = stack.pop()
            if node in splits:
                left_bits = row_bits & self._lefts(splits[node])
                stack += [(2 * node, left_bits), (2 * node + 1, row_bits ^ left_bits)]
            elif node in target_nodes:
                yield node, _bitset_indices(row_bits)


def thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values that define at most `bins` approximate quantile bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    nearest = (
        np.searchsorted(
            np.cumsum(counts) - counts / 2, np.arange(1, bins) * len(values) / bins
        )
        - 1
    )
    return midpoints[np.unique(nearest.clip(0, len(midpoints) - 1))]


def bundle_features(cells: np.ndarray, layout: Layout) -> list[FeatureBundle]:
    """Group features with low joint cardinality, such as a market with its region and coordinates.

    Rows can then be aggregated once per bundle instead of once per feature. Every observed combination is
    retained, so bundling affects only performance.
    """
    num_cells, groups = int(layout.starts[-1]), []
    cardinalities = [_count_distinct(column) for column in cells.T]
    for feature in sorted(
        range(len(cardinalities)), key=lambda feature: -cardinalities[feature]
    ):
        for i, (members, codes, cardinality) in enumerate(groups):
            joint_codes = codes.astype(np.int64) * num_cells + cells[:, feature]
            if (joint_cardinality := _count_distinct(joint_codes)) <= max(
                2 * cardinality, _SMALL_COMBINATION_COUNT
            ):
                groups[i] = (
                    [*members, feature],
                    np.unique(joint_codes, return_inverse=True)[1],
                    joint_cardinality,
                )
                break
        else:
            groups.append(([feature], cells[:, feature], cardinalities[feature]))
    bundles = []
    for members, codes, cardinality in groups:
        if len(members) > 1 and _is_worth_bundling(len(cells), cardinality):
            cell_lookup = np.empty((len(members), cardinality), cells.dtype)
            cell_lookup[:, codes] = cells.T[members]
            bundles.append(
                (members, codes.astype(np.min_scalar_type(cardinality)), cell_lookup)
            )
    return bundles


def compute_partials(
    shard: Shard,
    params: TreeParams,
    tree: int,
    ancestor_splits: Mapping[int, int],
    pending: Mapping[int, bool],
    router: RowRouter | None = None,
) -> Iterator[tuple[int, NodeRows | Sums]]:
    """Yield the shard's partial result for each pending node: its rows if flagged as small, otherwise a histogram.

    `ancestor_splits` maps the nodes' ancestors to their split cells. The shard's `router` can be shared across trees.
    """
    if params.resample:
        draws = shard.hashes * (_hash64(np.array([tree]), params.seed) | np.uint64(1))
        draws >>= np.uint64(48)
        weights = _POISSON_LOOKUP.take(draws.view(np.int64))
    else:
        weights = np.ones(len(shard.targets), np.uint8)
    rows = NodeRows(np.asfortranarray(shard.cells), shard.targets, weights)
    for node, row_indices in (router or RowRouter(rows.cells, params.layout)).reached(
        weights > 0, ancestor_splits, pending
    ):
        if node != ROOT and not len(row_indices):
            continue
        if pending[node]:
            yield node, NodeRows(
                *(array.T.take(row_indices, axis=-1).T for array in rows)
            )
        else:
            yield node, _sums(rows, row_indices, params, tree, node, shard.bundles)


def serialize_partial(shard: int, part: NodeRows | Sums, layout: Layout) -> tuple:
    """Serialize a partial result as a tuple of the shard ID, whether it holds raw rows, and its fields."""
    return (
        (shard, True, layout.packed(part.cells), *part[1:])
        if isinstance(part, NodeRows)
        else (shard, False, *part)
    )


def deserialize_partials(
    serialized: Iterable[tuple], layout: Layout
) -> list[NodeRows | Sums]:
    """Restore a node's partial results from `serialize_partial` output, sorted by shard ID."""
    return [
        NodeRows(layout.unpacked(*first), *rest) if is_rows else Sums(first, *rest)
        for _, is_rows, first, *rest in sorted(serialized, key=lambda part: part[0])
    ]


def merge_partials(
    partials: Sequence[NodeRows | Sums], params: TreeParams, tree: int, node: int
) -> Sums:
    """Merge all of a node's partial results into one histogram."""
    if isinstance(partials[0], NodeRows):
        partials = [
            _sums(rows, np.arange(len(rows.targets)), params, tree, node)
            for rows in partials
        ]
    weight, total, *by_cell = zip(*partials)
    cells, weights, totals = map(np.concatenate, by_cell)
    cells, indices = np.unique(cells, return_inverse=True)
    return Sums(
        sum(weight),
        sum(total),
        cells,
        np.bincount(indices, weights),
        np.bincount(indices, totals),
    )


def settle(
    partials: Sequence[NodeRows | Sums], params: TreeParams, tree: int, node: int
) -> tuple[np.ndarray, dict[int, float]]:
    """Finalize a node from all its partial results. Return the finalized nodes and the weights of pending children.

    Histograms determine a single split, whereas raw rows are used to build the entire subtree.
    """
    if isinstance(partials[0], Sums):
        finalized, pending = _split_node(
            merge_partials(partials, params, tree, node), params, node
        )
        return np.array(finalized, NODE_DTYPE), pending
    rows = NodeRows(
        *(np.asfortranarray(np.concatenate(arrays)) for arrays in zip(*partials))
    )
    subtree = []
    stack = [(node, np.arange(len(rows.targets)))]
    while stack:
        node, row_indices = stack.pop()
        finalized, pending = _split_node(
            _sums(rows, row_indices, params, tree, node), params, node
        )
        subtree += finalized
        if pending:
            children = _partition_rows(
                rows.cells, row_indices, params.layout, node, finalized[0][1]
            )
            stack += [child for child in children if child[0] in pending]
    return np.array(subtree, NODE_DTYPE), {}


def _count_distinct(values: np.ndarray) -> int:
    return 1 + np.count_nonzero(np.diff(np.sort(values.astype(np.int64))))


def _is_worth_bundling(num_rows: int, num_combinations: int) -> bool:
    return num_rows >= _ROWS_PER_COMBINATION * max(num_combinations, _SMALL_ROW_COUNT)


def _hash64(values: np.ndarray, *salts: int) -> np.ndarray:
    """Compute a deterministic 64-bit hash of each value using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(hash(salts) % 2**64)
    hashes *= _GOLDEN_GAMMA
    for shift, factor in _SHIFTS_AND_FACTORS:
        hashes ^= hashes >> shift
        hashes *= factor
    return hashes


def _to_bitset(mask: np.ndarray) -> np.ndarray:
    packed = np.packbits(mask, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view(
        np.uint64
    )


def _bitset_indices(bits: np.ndarray) -> np.ndarray:
    """Return the indices of set bits in ascending order. For sparse bitsets, only nonzero words are unpacked."""
    (word_indices,) = (bits != 0).nonzero()
    is_sparse = 8 * len(word_indices) < len(bits)
    words = bits.take(word_indices) if is_sparse else bits
    (bit_indices,) = (
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool).nonzero()
    )
    return (
        word_indices.take(bit_indices >> 6) << 6 | bit_indices & 63
        if is_sparse
        else bit_indices
    )


def _is_left(
    cells: np.ndarray, own: np.ndarray | None, layout: Layout, cell: int
) -> np.ndarray:
    feature = layout.starts.searchsorted(cell, "right") - 1
    values = cells[:, feature] if own is None else cells[:, feature].take(own)
    return values <= cell if feature < len(layout.thresholds) else values == cell


def _partition_rows(
    cells: np.ndarray, own: np.ndarray, layout: Layout, node: int, cell: int
) -> list[tuple[int, np.ndarray]]:
    is_left = _is_left(cells, own, layout, cell)
    return [(2 * node, own.compress(is_left)), (2 * node + 1, own.compress(~is_left))]


def _sums(
    rows: NodeRows,
    own: np.ndarray,
    params: TreeParams,
    tree: int,
    node: int,
    bundles: Sequence[FeatureBundle] = (),
) -> Sums:
    def is_candidate(cells: np.ndarray) -> np.ndarray:
        if params.input_share >= 1:
            return np.ones(len(cells), bool)
        return _hash64(cells, params.seed, tree, node) <= np.uint64(
            int(params.input_share * 2.0**64)
        )

    starts = params.layout.starts
    num_numeric = len(params.layout.thresholds)
    num_cells = int(params.layout.starts[-1])
    features = [
        *is_candidate(starts[:num_numeric]).nonzero()[0].tolist(),
        *range(num_numeric, len(starts) - 1),
    ]
    weights = rows.weights.take(own).astype(float)
    totals = weights * rows.targets.take(own)
    # Pack the weight and weighted target into a complex number to aggregate both in one pass.
    row_stats = np.empty(len(own), complex)
    row_stats.real, row_stats.imag = weights, totals
    if 16 * len(own) * len(features) < num_cells:
        cells, indices = np.unique(
            rows.cells.T.take(own, axis=1)[features].ravel(), return_inverse=True
        )
        sums = np.zeros(len(cells), complex)
        np.add.at(sums, indices, np.tile(row_stats, len(features)))
    else:
        batch_size = max(_ROWS_PER_BATCH, num_cells // 4)
        bundles = [
            bundle
            for bundle in bundles
            if _is_worth_bundling(len(own), bundle[2].shape[1])
        ]
        unbundled = sorted(
            set(features).difference(*(members for members, _, _ in bundles))
        )

        def aggregate_batch(offset: int) -> np.ndarray:
            batch_sums = np.zeros(num_cells, complex)
            batch_indices = own[offset : offset + batch_size]
            batch_stats = row_stats[offset : offset + batch_size]
            if len(batch_indices) <= _SMALL_ROW_COUNT:
                indices = (
                    rows.cells.T.take(batch_indices, axis=1)
                    .take(unbundled, axis=0)
                    .astype(np.intp)
                )
                np.add.at(
                    batch_sums,
                    indices.ravel(),
                    batch_stats[None].repeat(len(unbundled), axis=0).ravel(),
                )
            else:
                for feature in unbundled:
                    np.add.at(
                        batch_sums,
                        rows.cells[:, feature].take(batch_indices).astype(np.intp),
                        batch_stats,
                    )
            return batch_sums

        sums = sum(
            map(aggregate_batch, range(batch_size, len(own), batch_size)),
            aggregate_batch(0),
        )
        for members, codes, cell_lookup in bundles:
            if candidates := [
                feature_cells
                for feature, feature_cells in zip(members, cell_lookup)
                if feature in features
            ]:
                by_combination = np.zeros(cell_lookup.shape[1], complex)
                np.add.at(by_combination, codes.take(own).astype(np.intp), row_stats)
                for feature_cells in candidates:
                    np.add.at(sums, feature_cells.astype(np.intp), by_combination)
        (cells,) = (sums.real > 0).nonzero()
        sums = sums.take(cells)
    (candidate_indices,) = (
        (cells < starts[num_numeric]) | is_candidate(cells)
    ).nonzero()
    cells, sums = cells.take(candidate_indices).astype(rows.cells.dtype), sums.take(
        candidate_indices
    )
    return Sums(
        float(weights.sum()),
        float(totals.sum()),
        cells,
        sums.real.astype(np.int32),
        sums.imag.copy(),
    )


def _split_node(
    sums: Sums, params: TreeParams, node: int
) -> tuple[list[tuple], dict[int, float]]:
    """Find the best split. Return the node with any children that must be leaves, and the pending children's weights."""
    depth = node.bit_length() - 1
    value = sums.total / max(sums.weight, 1)
    layout = params.layout
    leaf_result = [(node, LEAF, value, 0.0)], {}
    if depth >= params.max_depth or not len(sums.cells):
        return leaf_result
    num_bins = sums.cells.searchsorted(layout.starts[len(layout.thresholds)])
    left_weights = sums.weights.astype(float)
    left_totals = sums.totals.copy()
    cumulative_weights = left_weights[:num_bins].cumsum()
    # Each numeric feature's bins cover every row once, so reset the cumulative sums at each multiple of the node weight.
    feature_positions = np.floor((cumulative_weights - 1) / sums.weight)
    left_weights[:num_bins] = cumulative_weights - feature_positions * sums.weight
    left_totals[:num_bins] = (
        left_totals[:num_bins].cumsum() - feature_positions * sums.total
    )
    right_weights = sums.weight - left_weights
    with np.errstate(all="ignore"):
        gains = (
            left_weights
            * right_weights
            / sums.weight
            * (left_totals / left_weights - (sums.total - left_totals) / right_weights)
            ** 2
        )
    gains[np.minimum(left_weights, right_weights) < params.least_leaf_rows] = 0
    best = gains.argmax()
    if not (gains[best] > 0 and gains[best] >= params.least_gain * sums.weight):
        return leaf_result
    cell = int(sums.cells[best])
    start = (
        feature_positions.searchsorted(feature_positions[best])
        if best < num_bins
        else best
    )
    left_total = sums.totals[start : best + 1].sum()
    finalized = [(node, cell, value, gains[best])]
    pending = {}
    for child, weight, total in (
        (2 * node, left_weights[best], left_total),
        (2 * node + 1, right_weights[best], sums.total - left_total),
    ):
        if depth + 1 < params.max_depth and weight >= 2 * params.least_leaf_rows:
            pending[child] = float(weight)
        else:
            finalized.append((child, LEAF, total / weight, 0.0))
    return finalized, pending


class Paths(NamedTuple):
    """An array-based tree for inference. A row goes left if its cell for `features` is in [firsts, firsts + spans].

    `lefts` holds the index of each node's left child. Leaves point to themselves.
    """

    features: np.ndarray
    firsts: np.ndarray
    spans: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, tree: np.ndarray, layout: Layout) -> "Paths":
        """Build the traversal arrays from a tree's nodes, which must be sorted by ID."""
        is_leaf = tree["cell"] == LEAF
        cell_dtype = np.min_scalar_type(layout.starts[-1])
        features, range_starts = layout.tested(np.where(is_leaf, 0, tree["cell"]))
        spans = np.where(is_leaf, layout.starts[-1], tree["cell"] - range_starts)
        left_children = np.searchsorted(
            tree["node"], np.where(is_leaf, 1, 2) * tree["node"].astype(np.int64)
        )
        downcast = (
            features.astype(np.int8),
            range_starts.astype(cell_dtype),
            spans.astype(cell_dtype),
            left_children.astype(np.int32),
        )
        return cls(*downcast, tree["value"].copy())

    def predict(self, cells: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. Fastest when `cells` is in column-major order."""
        offsets = self.features.astype(np.intp) * len(cells)
        left_children = self.lefts.astype(np.intp)
        leaves = np.empty(len(cells), np.intp)
        flat_cells = cells.ravel("F")
        row_indices = np.arange(len(cells))
        node_indices = self.descended(cells, _TOP_LEVELS).astype(np.intp)
        while len(row_indices):
            for _ in range(_STEPS_PER_BATCH):
                # Cells are unsigned, so values below the range start wrap around and exceed the span.
                relative_cells = flat_cells.take(
                    offsets.take(node_indices) + row_indices
                ) - self.firsts.take(node_indices)
                node_indices = left_children.take(node_indices) + (
                    relative_cells > self.spans.take(node_indices)
                )
            leaves[row_indices] = node_indices
            active = np.flatnonzero(left_children.take(node_indices) != node_indices)
            row_indices = row_indices.take(active)
            node_indices = node_indices.take(active)
        return self.values.take(leaves)

    def descended(
        self, cells: np.ndarray, levels: int, node_index: int = 0
    ) -> np.ndarray:
        """Return each row's node index `levels` below `node_index`. Indices are uint8, which fits seven levels."""
        left_child = self.lefts.item(node_index)
        if not levels or left_child == node_index:
            return np.array([node_index], np.uint8)
        left, right = (
            self.descended(cells, levels - 1, child)
            for child in (left_child, left_child + 1)
        )
        relative_cells = (
            cells[:, self.features.item(node_index)] - self.firsts[node_index]
        )
        return left + (relative_cells > self.spans[node_index]).view(np.uint8) * (
            right - left
        )


def compute_residuals(
    shard: Shard, layout: Layout, trees: Iterable[tuple[np.ndarray, float]]
) -> tuple[Shard, list[float]]:
    """Return the shard with the weighted trees' residuals as targets, and the sum of squared errors after each tree."""
    residuals = shard.targets.copy()
    errors = []
    router = RowRouter(shard.cells, layout)
    predictions = np.empty_like(residuals)
    for tree, weight in trees:
        splits = {node: cell for node, cell, _, _ in tree.tolist() if cell != LEAF}
        leaf_values = {
            node: weight * value
            for node, cell, value, _ in tree.tolist()
            if cell == LEAF
        }
        # One leaf often holds most rows, so use its value as the default to avoid materializing their indices.
        predictions.fill(leaf_values.pop(router.main_leaf(splits)))
        for node, row_indices in router.reached(
            np.ones(len(residuals), bool), splits, leaf_values
        ):
            predictions[row_indices] = leaf_values[node]
        residuals -= predictions
        errors.append(float(np.square(residuals, out=predictions).sum()))
    return shard._replace(targets=residuals), errors
