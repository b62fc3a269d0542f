"""Per-task substring deduplication routines on flat byte arrays: anchors, suffix sorting and first occurrences."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stallwatch.llm import arrays

# Length of the q-grams used for the initial buckets: one machine word.
QGRAM_BYTES = 8
# Buckets are refined in chunks of about this many suffixes. Each chunk reuses the refinements of earlier ones.
_SLAB = 1 << 15
# Anchors are computed for this many start positions at a time, which fits the CPU cache and bounds the run length.
MAX_RUN_LENGTH = 1 << 15
_LOW_32_MASK = 0xFFFFFFFF
# Minimum number of occurrences in the sample for a substring to count as common.
_COMMON_COUNT_THRESHOLD = 3


class Runs(NamedTuple):
    """Runs of consecutive substring start positions with the same anchor. Only `periodic` runs can contain repeats."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array, exact to `depth` bytes, using bucket-pointer refinement (Schürmann and Stoye, 2007).

    Suffixes are first bucketed by their leading q-gram, and each has a pointer to its bucket's position in the array.
    Suffixes in a bucket share a prefix of `d` bytes, so they are sorted by the pointers of the suffixes `d` bytes
    later. Pointers are updated immediately, so later buckets sort by the refined values. A new bucket's common prefix
    length is the sum of those of its parent bucket and the bucket it pointed to, and it is then refined in turn.

    The input is treated as zero-padded at the end.
    """
    size = len(data)
    qgrams = _machine_words(
        np.concatenate([data, np.zeros(QGRAM_BYTES, np.uint8)]), ">"
    )[:size]
    suffix_array = np.argsort(qgrams)
    # The last entry is a sentinel for all positions past the end.
    pointers = np.zeros(size + 1, np.int64)
    prefix_lengths = np.full(size + 1, QGRAM_BYTES, np.int32)
    prefix_lengths[size] = depth

    def update_pointers(
        positions: np.ndarray, suffixes: np.ndarray, is_bucket_start: np.ndarray
    ) -> np.ndarray:
        """Point sorted suffixes to their new buckets, and return the positions that still need refinement."""
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start) + 1
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        return positions[~is_singleton & (prefix_lengths[suffixes] < depth)]

    def refine_buckets(positions: np.ndarray) -> np.ndarray:
        suffixes = suffix_array[positions]
        successors = np.minimum(suffixes + prefix_lengths[suffixes], size)
        keys = pointers[suffixes] << 32 | pointers[successors]
        prefix_lengths[suffixes] += prefix_lengths[successors]
        sort_order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[sort_order]
        return update_pointers(positions, suffixes, arrays.changes(keys[sort_order]))

    unresolved = update_pointers(
        np.arange(size), suffix_array, arrays.changes(qgrams[suffix_array])
    )
    while len(unresolved):
        bucket_starts = np.flatnonzero(
            arrays.changes(pointers[suffix_array[unresolved]])
        )
        chunks = np.split(
            unresolved, bucket_starts[arrays.changes(bucket_starts // _SLAB)][1:]
        )
        unresolved = np.concatenate([refine_buckets(chunk) for chunk in chunks])
    return suffix_array


def mark_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of where each distinct substring of `length` bytes first starts. Substrings never cross texts."""
    is_start = np.zeros(len(data), bool)
    is_start[
        arrays.concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    if not is_start.any():
        return is_start
    suffix_array = sort_suffixes(data, length)
    suffix_array = suffix_array[is_start[suffix_array]]
    substrings = sliding_window_view(data, length).view(f"S{length}")[:, 0]
    is_group_start = np.ones(len(suffix_array), bool)
    for chunk_start in range(0, len(suffix_array), _SLAB):
        chunk = substrings[suffix_array[chunk_start : chunk_start + _SLAB + 1]]
        is_group_start[chunk_start + 1 : chunk_start + len(chunk)] = (
            chunk[1:] != chunk[:-1]
        )
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))] = True
    return is_first


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> Runs:
    """Group the start positions of all substrings of `length` bytes into runs with the same anchor.

    A substring's anchor is its minimizer: the `anchor_length`-byte n-gram with the lowest hash (Roberts et al., 2004).
    Equal substrings therefore have equal anchors regardless of position, and adjacent substrings usually do.
    """
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([offsets, start_limits]))
    run_chunks = [Runs(*np.zeros((4, 0), np.int64), np.zeros(0, bool))]
    for chunk_start in range(0, len(data) - length + 1, MAX_RUN_LENGTH):
        hashes = _ngram_hashes(
            data[chunk_start : chunk_start + MAX_RUN_LENGTH + length - 1], anchor_length
        )
        packed_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = (
            _sliding_minimum(packed_keys, length - anchor_length + 1) & _LOW_32_MASK
        ).view(np.int64)
        anchors = hashes[anchor_positions].view(np.int64)
        is_run_start = arrays.changes(anchors)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(is_run_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(is_run_start))
        text_indices = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        periodic = (
            anchor_positions[run_starts] != anchor_positions[run_starts + counts - 1]
        )
        runs = Runs(
            text_indices,
            chunk_start + run_starts - offsets[text_indices],
            counts,
            anchors[run_starts],
            periodic,
        )
        run_chunks.append(
            Runs(
                *(
                    column[chunk_start + run_starts < start_limits[text_indices]]
                    for column in runs
                )
            )
        )
    return Runs(*map(np.concatenate, zip(*run_chunks)))


def find_divergence_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
    sample: np.ndarray,
) -> Runs:
    """Find runs like `find_anchor_runs`, for texts too similar to be distinguished by their minimizers.

    A substring's anchor is the n-gram at its first transition between common and rare n-grams, as counted in `sample`.
    A substring with no transition is its own anchor. Equal substrings get equal anchors given the same sample.
    """

    def compute_padded_hashes(content: np.ndarray, size: int) -> np.ndarray:
        return _ngram_hashes(np.pad(content, (0, size + 1)), size).view(np.int64)

    sample_hashes, sample_counts = np.unique(
        compute_padded_hashes(sample, anchor_length), return_counts=True
    )
    hashes = compute_padded_hashes(data, anchor_length)
    is_common = np.isin(hashes, sample_hashes[sample_counts >= _COMMON_COUNT_THRESHOLD])
    transitions = np.append(np.flatnonzero(np.diff(is_common)), len(data))

    counts = np.diff(offsets) - length + 1
    starts = arrays.concat_ranges(offsets[:-1], counts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    next_transition = transitions[np.searchsorted(transitions, starts)]
    diverges = next_transition < starts + length - anchor_length
    anchors = np.where(
        diverges,
        hashes[next_transition + is_common[next_transition]],
        compute_padded_hashes(data, length)[starts],
    )
    run_starts = np.flatnonzero(
        arrays.changes(np.where(diverges, next_transition, ~starts))
    )
    counts = np.diff(run_starts, append=len(starts))
    periodic = np.zeros(len(run_starts), bool)
    return Runs(
        text_indices[run_starts],
        (starts - offsets[text_indices])[run_starts],
        counts,
        anchors[run_starts],
        periodic,
    )


def _machine_words(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the `QGRAM_BYTES` bytes starting at each offset as one unsigned integer."""
    return (
        sliding_window_view(data, QGRAM_BYTES)
        .view(f"{byte_order}u{QGRAM_BYTES}")[:, 0]
        .astype(np.uint64)
    )


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each offset, using prefix doubling."""
    hashes = arrays.mix64(_machine_words(data, "<"))
    window_size = QGRAM_BYTES
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = arrays.mix64(3 * hashes[:-step] + hashes[step:])
        window_size = window_size + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values
