"""Quality classifier using pooled random-indexing word vectors, a two-layer network, and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from stallwatch.llm import arrays
from stallwatch.llm.documents import prepare_texts, sanitized_text
from stallwatch.llm.learning import (
    Arrays,
    sample_labelled_texts,
    minimise_with_adam,
    sigmoid,
    softplus,
)
from stallwatch.llm.word_vectors import POOLED_WIDTH, WordVectors, train_word_vectors


@dataclass(frozen=True)
class QualitySettings:
    # Maximum number of labelled documents used to train the network. Word vectors are trained on all documents.
    most_documents: int = 20_000
    hidden_units: int = 32
    steps: int = 1500
    batch_size: int = 256
    # L2 penalty strength. It is divided by the number of examples, so it matters less for larger training sets.
    weight_decay: float = 2.0
    calibration_folds: int = 3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    centre: np.ndarray
    spread: np.ndarray
    layers: Arrays
    temperature: float

    def probability(self) -> Column:
        """Return a column with the predicted probability that `text` is high quality."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            features = (
                _pool_embeddings(self.vectors, texts) - self.centre
            ) / self.spread
            return pa.array(
                sigmoid(_forward(self.layers, features)[1] / self.temperature)
            )

        return predict_quality(sanitized_text())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column, replacing any existing one.

        Scores depend only on the text, so null ids and duplicate rows are preserved. Null text is treated as empty
        and pools to the zero vector. Texts are pooled without truncation. Empty input returns no rows.
        """
        return docs.withColumn("score", self.probability())

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        return docs.filter(self.probability() >= threshold)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train word vectors on all documents, and the network on a sample of the labelled ones (`doc_id`, `label`).

    The temperature is fitted on out-of-fold predictions. Rows with a null id are excluded from training, and
    duplicate ids resolve to the maximum text. Without labels, every score is 0.5.
    """
    texts = prepare_texts(docs)
    vectors = train_word_vectors(texts, settings.seed)

    @arrow_udf("array<double>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            np.arange(len(texts) + 1) * POOLED_WIDTH,
            _pool_embeddings(vectors, texts).ravel(),
        )

    sample = sample_labelled_texts(texts, labels, settings.most_documents)
    examples = (
        sample.select("draw", "label", embed_texts("text").alias("inputs"))
        .toArrow()
        .sort_by("draw")
    )
    features = pc.list_flatten(examples["inputs"]).to_numpy().reshape(-1, POOLED_WIDTH)
    targets = examples["label"].to_numpy()

    mean = features.sum(axis=0) / max(len(features), 1)
    std = np.sqrt(np.square(features - mean).sum(axis=0) / max(len(features), 1)) + 1e-3
    features = (features - mean) / std
    oof_logits = np.zeros(len(features))
    for fold in range(settings.calibration_folds):
        in_fold = np.arange(len(features)) % settings.calibration_folds == fold
        oof_logits[in_fold] = _forward(
            _fit_network(features[~in_fold], targets[~in_fold], settings),
            features[in_fold],
        )[1]
    layers = _fit_network(features, targets, settings)
    return QualityModel(
        vectors, mean, std, layers, fit_temperature(oof_logits, targets)
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss (Guo et al., 2017).

    Targets are smoothed as in Platt (1999) to avoid overconfidence on a small, separable sample.
    """
    num_pos = targets.sum()
    num_neg = len(targets) - targets.sum()
    smoothed = np.where(targets == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    candidates = np.geomspace(1 / 16, 16, 321)
    return float(
        min(
            candidates,
            key=lambda t: (softplus(logits / t) - smoothed * logits / t).sum(),
        )
    )


def _pool_embeddings(vectors: WordVectors, texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.zeros((0, POOLED_WIDTH)),
            *(vectors.pooled(texts[chunk]) for chunk in arrays.chunk_slices(texts)),
        ]
    )


def _forward(layers: Arrays, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward pass and return the hidden activations and logits."""
    hidden = np.maximum(features @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _fit_network(
    features: np.ndarray, targets: np.ndarray, settings: QualitySettings
) -> Arrays:
    rng = np.random.default_rng(settings.seed)
    units = settings.hidden_units
    initial_params = [
        rng.normal(0, POOLED_WIDTH**-0.5, (POOLED_WIDTH, units)),
        np.zeros(units),
        np.zeros(units),
        np.zeros(1),
    ]
    if len(features) == 0:
        return initial_params
    decay = settings.weight_decay / len(features)

    def compute_gradients(layers: Arrays) -> Arrays:
        batch_idx = rng.integers(len(features), size=settings.batch_size)
        hidden, logits = _forward(layers, features[batch_idx])
        grad_logits = (sigmoid(logits) - targets[batch_idx]) / len(batch_idx)
        grad_hidden = np.outer(grad_logits, layers[2]) * (hidden > 0)
        return [
            features[batch_idx].T @ grad_hidden + decay * layers[0],
            grad_hidden.sum(axis=0),
            grad_logits @ hidden + decay * layers[2],
            grad_logits.sum(),
        ]

    return minimise_with_adam(
        initial_params, compute_gradients, settings.steps, rate=0.01
    )
