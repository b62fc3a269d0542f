"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence gets a logistic score `p` from its words, and the document score is the noisy-OR `1 - product(1 - p)`
(Maron and Lozano-Pérez, 1998). Only documents are labelled; sentence scores are learned by maximising the likelihood
of those labels. The product is computed as a sum of hazards, `-log(1 - p)`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallwatch.llm import arrays
from stallwatch.llm.documents import prepare_texts, corpus_scratch_scope
from stallwatch.llm.learning import (
    Arrays,
    sample_labelled_texts,
    minimise_with_adam,
    sigmoid,
    softplus,
)
from stallwatch.sources.scratch import stage

# A word's features are the word itself and its stems (prefixes), each hashed into one of this many weight slots.
_NUM_HASH_SLOTS = 1 << 22
_STEM_BYTES = (4, 6)
_FEATURES_PER_WORD = 1 + len(_STEM_BYTES)
_WORD_CHARS = arrays.byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)
_SENTENCE_TERMINATORS = arrays.byte_class(b".!?\n")
# Fixed intercept of the sentence logit.
_BIAS = -9.0

_OFFENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64(), "text": pa.string()}
)
_SCORE_SCHEMA = "doc_id bigint, score double, offences array<struct<start bigint, end bigint, score double, text string>>"
_EXAMPLE_SCHEMA = (
    "draw bigint, label int, sentence_words array<int>, features array<int>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    # Maximum documents and total words in the training sample collected to the driver. Documents are not truncated.
    most_documents: int = 20_000
    most_words: int = 6_000_000
    # A feature must be this many times as frequent in toxic documents as in others, and occur in at least two of them.
    least_lift: float = 3.0
    sparsity: float = 0.5
    steps: int = 300


class _Sentences(NamedTuple):
    """Text `i` spans sentences `offsets[i]:offsets[i + 1]`; `word_offsets` likewise maps sentences to words."""

    offsets: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the hashed features in `slots`, and the noisy-OR leak (the hazard not due to any sentence)."""

    slots: np.ndarray
    weights: np.ndarray
    leak: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return the toxicity `score` and `offences` (sentences scoring at or above the threshold) for each `doc_id`.

    Each offence has a `start` and exclusive `end` in code points, a `score` and its `text`.

    A null or empty text has no sentences and gets only the small leak score. Long texts are not truncated. Rows
    with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are
    ignored. Empty input produces no rows.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(_NUM_HASH_SLOTS, np.float32)
        weights[model.slots] = model.weights
        for batch in arrays.split_batches(batches):
            data, offsets = arrays.flatten_bytes(batch["text"])
            sentences = _split_sentences(data, offsets)
            weight_sums = _sums(
                weights[sentences.features].ravel(),
                _FEATURES_PER_WORD * sentences.word_offsets,
            )
            # Sentences with no weighted features score zero, so length alone cannot make a document toxic.
            logits = np.where(weight_sums > 0, _BIAS + weight_sums, -np.inf)
            scores = -np.expm1(-model.leak - _sums(softplus(logits), sentences.offsets))
            offences = _extract_offences(
                data, offsets, sentences, sigmoid(logits), sentence_threshold
            )
            yield pa.record_batch(
                [batch["doc_id"], scores, offences], ["doc_id", "score", "offences"]
            )

    return prepare_texts(docs).mapInArrow(score_partition, _SCORE_SCHEMA)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the sentence scorer from document labels (`doc_id`, `label`), on a sample capped by `settings`.

    If the sample is empty or has no toxic examples, the model classifies nothing as toxic.
    """
    with corpus_scratch_scope(docs.sparkSession):
        sample = sample_labelled_texts(
            prepare_texts(docs), labels, settings.most_documents
        )
        examples = stage(
            sample.mapInArrow(_featurize_examples, _EXAMPLE_SCHEMA), "examples"
        )
        word_count = F.size("features") / _FEATURES_PER_WORD
        sizes = (
            examples.select("draw", word_count.alias("words")).toArrow().sort_by("draw")
        )
        sizes = sizes.filter(pc.field("words") <= settings.most_words)
        draws = sizes["draw"].filter(
            pc.less_equal(pc.cumulative_sum(sizes["words"]), settings.most_words)
        )
        within_budget = (col("draw") <= lit(pc.max(draws).as_py())) & (
            word_count <= settings.most_words
        )
        train_table = examples.filter(within_budget).toArrow().sort_by("draw")
    return _fit(train_table, settings)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by `offsets`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def _split_sentences(data: np.ndarray, offsets: np.ndarray) -> _Sentences:
    """Split texts into featurized sentences at line breaks and at `.`, `?` or `!` followed by whitespace."""
    words = arrays.split_words(data, offsets, _WORD_CHARS)
    lower = pc.utf8_lower(words.distinct.cast(pa.string())).cast(pa.binary())
    stem_hashes = [
        arrays.mix64(arrays.hashes(pc.binary_slice(lower, 0, size)) + size)
        for size in _STEM_BYTES
    ]
    slots = np.stack([arrays.hashes(lower), *stem_hashes], axis=1) % _NUM_HASH_SLOTS

    terminators = np.flatnonzero(_SENTENCE_TERMINATORS[data[:-1]])
    terminators = terminators[
        (data[terminators] == ord("\n")) | ~arrays.NON_WHITESPACE[data[terminators + 1]]
    ]
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[np.searchsorted(words.starts, terminators)] = is_boundary[
        words.offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    features = slots.astype(np.int32).take(words.codes, axis=0)
    return _Sentences(
        np.searchsorted(boundaries, words.offsets),
        boundaries,
        words.starts[boundaries[:-1]],
        features,
    )


def _extract_offences(
    data: np.ndarray,
    offsets: np.ndarray,
    sentences: _Sentences,
    scores: np.ndarray,
    threshold: float,
) -> pa.Array:
    flagged = np.flatnonzero(scores >= threshold)
    doc_idx = np.searchsorted(sentences.offsets, flagged, "right") - 1
    starts = sentences.starts[flagged]
    ends = np.minimum(
        np.append(sentences.starts, len(data))[flagged + 1], offsets[doc_idx + 1]
    )
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    span_pos, doc_pos = (
        pos - np.searchsorted(continuations, pos) for pos in (starts, offsets[doc_idx])
    )
    texts = [
        data[start:end].tobytes().decode().rstrip() for start, end in zip(starts, ends)
    ]
    spans = [
        (pos, pos + len(text), score, text)
        for pos, score, text in zip(span_pos - doc_pos, scores[flagged], texts)
    ]
    return arrays.to_list_array(
        np.searchsorted(flagged, sentences.offsets), pa.array(spans, _OFFENCE_TYPE)
    )


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        sentences = _split_sentences(*arrays.flatten_bytes(batch["text"]))
        lengths = arrays.to_list_array(
            sentences.offsets, np.diff(sentences.word_offsets).astype(np.int32)
        )
        features = arrays.to_list_array(
            _FEATURES_PER_WORD * sentences.word_offsets[sentences.offsets],
            sentences.features.ravel(),
        )
        columns = [batch["draw"], batch["label"], lengths, features]
        yield pa.record_batch(columns, ["draw", "label", "sentence_words", "features"])


def _select_features_by_lift(
    examples: pa.Table, min_lift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are overrepresented in toxic documents, and the smoothed precision of each."""
    doc_counts = np.zeros((2, _NUM_HASH_SLOTS), np.int32)
    for label, features in zip(examples["label"].to_pylist(), examples["features"]):
        # NumPy increments a repeated index only once, so this counts document frequency.
        doc_counts[label, features.values.to_numpy()] += 1
    totals = doc_counts.sum(axis=1) + 1
    slots = np.flatnonzero(doc_counts[1] >= 2)
    clean_counts, toxic_counts = doc_counts[:, slots]
    is_selected = toxic_counts / totals[1] >= min_lift * (clean_counts + 1) / totals[0]
    return (
        slots[is_selected],
        (toxic_counts / (toxic_counts + clean_counts + 10))[is_selected],
    )


def _fit(examples: pa.Table, settings: ToxicitySettings) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the labels, with non-negative, L1-regularised weights."""
    slots, precisions = _select_features_by_lift(examples, settings.least_lift)
    is_toxic = examples["label"].to_numpy() == 1
    sentence_counts = pc.list_value_length(examples["sentence_words"]).to_numpy()
    feature_offsets = _FEATURES_PER_WORD * arrays.lengths_to_offsets(
        pc.list_flatten(examples["sentence_words"]).to_numpy()
    )

    # Train only on sentences that contain a selected feature.
    slot_to_index = np.full(_NUM_HASH_SLOTS, -1, np.int32)
    slot_to_index[slots] = np.arange(len(slots))
    features = slot_to_index[pc.list_flatten(examples["features"]).to_numpy()]
    positions = np.flatnonzero(features >= 0)
    feature_idx = features[positions]
    active, sentence_idx = np.unique(
        np.searchsorted(feature_offsets, positions, "right") - 1, return_inverse=True
    )
    doc_idx = (
        np.searchsorted(arrays.lengths_to_offsets(sentence_counts), active, "right") - 1
    )

    def compute_gradients(params: Arrays) -> Arrays:
        weights, log_leak = params
        np.maximum(weights, 0, out=weights)
        logits = _BIAS + np.bincount(sentence_idx, weights[feature_idx], len(active))
        hazards = np.exp(log_leak) + np.bincount(
            doc_idx, softplus(logits), len(is_toxic)
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        logit_grad = hazard_grad[doc_idx] * sigmoid(logits)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(slots))
            + settings.sparsity
        )
        return [weight_grad, hazard_grad.sum() * np.exp(log_leak)]

    initial_params = [np.log(precisions / (1 - precisions)) - _BIAS, np.log(0.01)]
    weights, log_leak = minimise_with_adam(
        initial_params, compute_gradients, settings.steps, rate=0.3
    )
    return ToxicityModel(
        slots[weights > 0], weights[weights > 0], float(np.exp(log_leak))
    )
