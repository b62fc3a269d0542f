"""Word vectors trained by random indexing (Kanerva, Kristoferson and Holst, 2000), with document-level pooling.

Each word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours' index vectors
over the corpus, rotated to distinguish left from right neighbours (Sahlgren, Holst and Kanerva, 2008). Words are
embedded by both spelling and word shape, so out-of-vocabulary words still get a meaningful vector. Both are hashed
into a fixed number of rows, which limits the embedding table to a few megabytes regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.llm import arrays

DIMENSIONS = 32
_NON_ZEROS = 4
_SPELLING_ROWS = 1 << 14

# A word's shape is its length and the set of these byte classes it contains. All other bytes form one extra class.
_CHAR_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    range(128, 256),
    b".!?",
    b",;:",
)
_MAX_SHAPE_LENGTH = 15
_CHAR_CLASS_BITS = sum(
    arrays.byte_class(chars) << bit for bit, chars in enumerate(_CHAR_CLASSES)
).astype(np.uint8)
_CHAR_CLASS_BITS[_CHAR_CLASS_BITS == 0] = 1 << len(_CHAR_CLASSES)
_EMBEDDING_ROWS = _SPELLING_ROWS + (2 << len(_CHAR_CLASSES)) * (_MAX_SHAPE_LENGTH + 1)

# Vectors are scaled to this norm and rounded to integers, so their sums are exact in any order.
_QUANTIZATION_SCALE = 127
_BLOCK_WORDS = 2048
POOLED_WIDTH = 2 * (DIMENSIONS + 2) + 1


@dataclass(frozen=True)
class WordVectors:
    rows: np.ndarray

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return `POOLED_WIDTH` pooled features per text, or zeros for a text with no words.

        For both spelling and shape, the features are the mean word vector, its norm (which grows as words repeat)
        and the mean similarity of adjacent words. The last feature is `log1p` of the word count.
        """
        offsets, views = _views(texts)
        counts = np.diff(offsets)
        columns = []
        for row_indices in views:
            sums, similarities = self._sums(row_indices, offsets)
            means = sums / (_QUANTIZATION_SCALE * np.maximum(counts, 1))[:, None]
            columns += [
                means,
                np.linalg.norm(means, axis=1),
                similarities / (_QUANTIZATION_SCALE**2 * np.maximum(counts - 1, 1)),
            ]
        return np.column_stack([*columns, np.log1p(counts)])

    def _sums(
        self, row_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the word vectors and the dot products of adjacent vectors for each text, processing words in blocks."""
        doc_idx = arrays.parent_indices(offsets)
        sums = np.zeros((len(offsets) - 1, DIMENSIONS))
        dot_products = np.zeros(len(row_indices))
        for start in range(0, len(row_indices), _BLOCK_WORDS):
            vectors = self.rows.take(
                row_indices[start : start + _BLOCK_WORDS + 1], axis=0
            )
            dot_products[start + 1 : start + len(vectors)] = np.einsum(
                "ij,ij->i", vectors[:-1], vectors[1:]
            )
            block_docs = doc_idx[start : start + _BLOCK_WORDS]
            unique_docs = block_docs[arrays.changes(block_docs)]
            sums[unique_docs] += (block_docs == unique_docs[:, None]).astype(
                np.float32
            ) @ vectors[: len(block_docs)]
        return sums, np.bincount(
            doc_idx, dot_products * ~arrays.changes(doc_idx), len(sums)
        )


def train_word_vectors(texts: DataFrame, seed: int) -> WordVectors:
    """Train word vectors on the entire `text` column. Each task computes partial sums, which Spark then aggregates."""
    rng = np.random.default_rng(seed)
    nonzero_dims = (
        rng.random((_EMBEDDING_ROWS, DIMENSIONS))
        .argsort(axis=1)[:, :_NON_ZEROS]
        .T.astype(np.uint8)
    )
    signs = np.resize([1, -1], _NON_ZEROS)
    names = [f"sum{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_EMBEDDING_ROWS, DIMENSIONS), np.int64)
        for batch in arrays.split_batches(batches):
            offsets, views = _views(batch["text"])
            right_idx = np.flatnonzero(~arrays.changes(arrays.parent_indices(offsets)))
            left, right = (
                np.concatenate([view[idx] for view in views])
                for idx in (right_idx - 1, right_idx)
            )
            for word, neighbour, shift in ((left, right, 1), (right, left, -1)):
                row_offsets = word * DIMENSIONS
                counts = (
                    np.bincount(row_offsets + dims[neighbour], minlength=sums.size)
                    for dims in nonzero_dims
                )
                neighbour_sums = sum(sign * count for sign, count in zip(signs, counts))
                sums += np.roll(neighbour_sums.reshape(sums.shape), shift, axis=1)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([nonzero_rows, *sums[nonzero_rows].T], ["row", *names])

    partial = texts.select("text").mapInArrow(
        sum_contexts, ", ".join(f"{name} bigint" for name in ["row", *names])
    )
    total = (
        partial.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    context, index = np.zeros((2, _EMBEDDING_ROWS, DIMENSIONS))
    context[total["row"].to_numpy()] = np.column_stack(
        [total[name].to_numpy() for name in names]
    )
    np.put_along_axis(index, nonzero_dims.T, signs, axis=1)
    # Add each word's own index vector to distinguish words that have the same contexts.
    return WordVectors(
        np.rint(
            _QUANTIZATION_SCALE
            * _l2_normalize(_l2_normalize(context) + _l2_normalize(index))
        ).astype("f4")
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _views(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's word offsets, and each word's embedding row index by spelling and by shape."""
    words = arrays.split_words(*arrays.flatten_bytes(texts), arrays.NON_WHITESPACE)
    word_bytes, offsets = arrays.flatten_bytes(words.distinct)
    class_bits = np.bitwise_or.reduceat(
        _CHAR_CLASS_BITS[word_bytes], offsets[:-1]
    ).astype(np.int64)
    shape_rows = (
        _SPELLING_ROWS
        + class_bits * (_MAX_SHAPE_LENGTH + 1)
        + np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH)
    )
    spelling_rows = (arrays.hashes(words.distinct) % _SPELLING_ROWS).astype(np.int64)
    return words.offsets, [spelling_rows[words.codes], shape_rows[words.codes]]
