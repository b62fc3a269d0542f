"""Training utilities shared by the two classifiers: labelled data sampling and the optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

Arrays = list[np.ndarray]


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for the rows that are not held out."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` texts with their binary `label`, taking those with the lowest id hash (`draw`).

    Null labels are ignored. A document with multiple labels is positive if any of them is.
    """
    non_null = labels.select(
        col("doc_id").cast("bigint"), (col("label").cast("int") > 0).alias("label")
    ).dropna()
    matched = (
        non_null.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled = (
        matched.withColumn("draw", xxhash64("doc_id")).orderBy("draw").limit(max_rows)
    )
    return texts.join(broadcast(sampled), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def minimise_with_adam(
    initial_params: Arrays, grad_fn: Callable[[Arrays], Arrays], steps: int, rate: float
) -> Arrays:
    """Run Adam (Kingma and Ba, 2015) with the default betas and a learning rate that decays linearly to zero."""
    params = [np.array(param, float) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grad_fn(params)
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return params
