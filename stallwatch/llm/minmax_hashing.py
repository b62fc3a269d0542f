"""Shingling, min-max hash signatures (Ji et al., 2013), and exact Jaccard comparison within a task.

Under a random permutation, a set's maximum is as good a sample as its minimum, so each permutation yields two
signature values per hash evaluation. Each value matches between two sets with probability equal to their Jaccard
similarity. They cannot be the same element, so their mean has lower variance than that of two independent minima.
"""

import numpy as np
import pyarrow as pa

from stallwatch.llm import arrays

# Number of shingle columns per matrix multiplication when computing intersection sizes.
_MATMUL_BLOCK_COLUMNS = 8192


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text shorter than `width` yields one shingle, or none if it has no words.
    """
    shingle_sets = []
    for chunk in arrays.chunk_slices(texts):
        data, offsets = arrays.flatten_bytes(texts[chunk])
        words = arrays.split_words(
            np.frombuffer(data.tobytes().lower(), np.uint8),
            offsets,
            arrays.NON_WHITESPACE,
        )
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so shingles do not cross document boundaries.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            shingles = shingles * 0x9E3779B97F4A7C15 + padded[i : i + len(shingles)]
        shingles = arrays.mix64(shingles)
        starts = words.offsets[:-1] + width * np.arange(len(word_counts))
        for start, count in zip(
            starts.tolist(),
            np.maximum(word_counts - width + 1, word_counts > 0).tolist(),
        ):
            doc_shingles = np.sort(shingles[start : start + count])
            shingle_sets.append(doc_shingles[arrays.changes(doc_shingles)])
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], num_permutations: int, seed: int
) -> np.ndarray:
    """Return one signature row per set: its minima under each permutation, then its maxima. Sets must be non-empty."""
    starts = arrays.lengths_to_offsets([len(shingles) for shingles in shingle_sets])[
        :-1
    ]
    elements = np.concatenate([np.zeros(0, np.uint64), *shingle_sets]).astype(np.uint32)
    masks, factors = np.random.default_rng(seed).integers(
        1 << 32, size=(2, num_permutations), dtype=np.uint32
    )
    extrema = np.empty((2, num_permutations, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(elements)
    for i, (mask, factor) in enumerate(zip(masks, factors | 1)):
        np.multiply(np.bitwise_xor(elements, mask, out=permuted), factor, out=permuted)
        extrema[:, i] = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(
            permuted, starts
        )
    return extrema.reshape(2 * num_permutations, len(shingle_sets)).T


def compute_band_keys(
    signatures: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` consecutive signature values to a 64-bit key, seeded by band index."""
    keys = np.broadcast_to(
        arrays.mix64(np.arange(1, num_bands + 1, dtype=np.uint64)),
        (len(signatures), num_bands),
    )
    for row in range(rows_per_band):
        keys = arrays.mix64(
            keys + signatures[:, row : num_bands * rows_per_band : rows_per_band]
        )
    return keys.view(np.int64)


def meets_jaccard_threshold(
    intersection_sizes: np.ndarray, size_sums: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether each pair meets the Jaccard threshold, given its intersection size and summed set sizes."""
    return 100 * intersection_sizes >= threshold_pct * (size_sums - intersection_sizes)


def merge_similar_components(
    shingle_sets: list[np.ndarray], components: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge components that contain similar sets, and return the smallest component id connected to each set."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = meets_jaccard_threshold(
        _pairwise_intersection_sizes(shingle_sets, sizes),
        sizes + sizes[:, None],
        threshold_pct,
    )
    adjacency |= components == components[:, None]
    while True:
        min_components = np.where(adjacency, components, np.iinfo(np.int64).max).min(
            axis=1
        )
        if np.array_equal(min_components, components):
            return min_components
        components = min_components


def _pairwise_intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return the matrix of exact pairwise intersection sizes. Only off-diagonal entries are valid."""
    elements = np.concatenate(shingle_sets)
    order = np.argsort(elements)
    is_first = arrays.changes(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    cols = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    splits = np.flatnonzero(arrays.changes(cols // _MATMUL_BLOCK_COLUMNS))
    for block_rows, block_cols in zip(
        np.split(rows, splits)[1:], np.split(cols % _MATMUL_BLOCK_COLUMNS, splits)[1:]
    ):
        incidence = np.zeros((len(shingle_sets), block_cols[-1] + 1), np.float32)
        incidence[block_rows, block_cols] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
