"""Helpers for processing the text in an Arrow batch as flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks of about this size.
CHUNK_BYTES = 1 << 21


def byte_class(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE = ~byte_class(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix using the SplitMix64 shifts and multipliers (Steele, Lea and Flood, 2014)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `chunk_bytes` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    chunk_starts = np.flatnonzero(
        changes(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Rows with the same key must already be adjacent."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.flatnonzero(changes(keys))[-1])
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hashes(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


class Words(NamedTuple):
    """Dictionary-encoded words of several texts, in order. Text `i` spans words `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        return hashes(self.distinct)[self.codes]


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    """Split each flattened text into words: maximal runs of bytes flagged in the `is_word_byte` lookup table."""
    in_word = is_word_byte[data]
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    word_starts = np.flatnonzero(is_word_start)
    word_bytes = data[in_word]
    encoded = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return Words(
        np.searchsorted(word_starts, offsets),
        word_starts,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
