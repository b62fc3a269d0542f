"""Forward pass, backpropagation and Adam updates for one mini-batch, run inside Spark tasks.

A batch consists of `numeric_inputs` (rows by numeric features) and `slots` (rows by categorical features). Slots index
rows of the first weight matrix, whose last row (index -1) is all zeros and represents categories unseen in training.
Weights are a list of alternating matrices and bias vectors. The only dependency is NumPy, because this module is
pickled by value.
"""

import itertools
from collections.abc import Sequence

import numpy as np

# Adam decay rates and numerical stability constant recommended by Kingma and Ba (2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

Arrays = list[np.ndarray]


def init_weights(
    num_numeric: int, slots: int, units: Sequence[int], seed: int
) -> Arrays:
    """Initialize Glorot-uniform weights. Slot weights start at zero so rare categories add no initialization noise."""
    rng, weights = np.random.default_rng(seed), []
    for fan_in, fan_out in itertools.pairwise([num_numeric, *units, 1]):
        bound = np.sqrt(6 / (fan_in + fan_out))
        weights += [rng.uniform(-bound, bound, (fan_in, fan_out)), np.zeros(fan_out)]
    weights[0] = np.vstack([weights[0], np.zeros((slots + 1, units[0]))])
    return [array.astype(np.float32) for array in weights]


def forward(
    weights: Arrays, numeric_inputs: np.ndarray, slots: np.ndarray, masks: Arrays = ()
) -> Arrays:
    """Return each layer's activations, with the predictions last. `masks` apply dropout to the first layers."""
    embedding_sum = (
        weights[0].take(slots.T, axis=0).sum(axis=0, dtype=numeric_inputs.dtype)
    )
    x = (
        numeric_inputs @ weights[0][: numeric_inputs.shape[1]]
        + embedding_sum
        + weights[1]
    )
    activations = []
    for layer, (matrix, bias) in enumerate(zip(weights[2::2], weights[3::2])):
        x = np.maximum(x, 0)
        activations.append(x * masks[layer] if layer < len(masks) else x)
        x = activations[-1] @ matrix + bias
    return [*activations, x[:, 0]]


def compute_gradients(
    weights: Arrays,
    numeric_inputs: np.ndarray,
    slots: np.ndarray,
    targets: np.ndarray,
    masks: Arrays,
) -> tuple[float, np.ndarray, Arrays]:
    """Return the sum of squared errors, the active row indices of the first matrix, and the MSE gradients.

    The first gradient is sparse and covers only the active rows, so the cost of a step is independent of input width.
    """
    *hidden, predictions = forward(weights, numeric_inputs, slots, masks)
    errors = predictions - targets
    delta = (2 / len(targets)) * errors[:, None]
    gradients = []
    for layer in reversed(range(len(hidden))):
        gradients[:0] = [hidden[layer].T @ delta, delta.sum(axis=0)]
        delta = (delta @ weights[2 * layer + 2].T) * (hidden[layer] > 0)
        if layer < len(masks):
            delta *= masks[layer]
    sorted_slots = np.sort(np.append(slots, -1))
    active_slots = sorted_slots[1:][sorted_slots[1:] != sorted_slots[:-1]]
    # Unseen categories map to column 0, which is dropped.
    flat_indices = (
        active_slots.searchsorted(slots, "right")
        + (len(active_slots) + 1) * np.arange(len(slots))[:, None]
    )
    one_hot = np.bincount(
        flat_indices.ravel(), minlength=(len(active_slots) + 1) * len(slots)
    ).reshape(len(slots), -1)[:, 1:]
    first_gradient = (
        np.concatenate([numeric_inputs, one_hot], axis=1, dtype=numeric_inputs.dtype).T
        @ delta
    )
    active_rows = np.concatenate([np.arange(numeric_inputs.shape[1]), active_slots])
    return (
        float(errors @ errors),
        active_rows,
        [first_gradient, delta.sum(axis=0), *gradients],
    )


def adam_step(
    weights: Arrays,
    means: Arrays,
    squares: Arrays,
    active_rows: np.ndarray,
    gradients: Arrays,
    step: int,
    rate: float,
) -> None:
    """Update the weights and both Adam moments in place. In the first matrix, only `active_rows` are updated."""
    step_size = rate * (1 - BETA_2**step) ** 0.5 / (1 - BETA_1**step)

    def compute_update(
        mean: np.ndarray, square: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        # A tiny offset keeps the moments of inactive units out of the subnormal range, where arithmetic is very slow.
        gradient = gradient + 1e-15
        mean += (1 - BETA_1) * (gradient - mean)
        square += (1 - BETA_2) * (gradient * gradient - square)
        return step_size * mean / (np.sqrt(square) + EPSILON)

    active_weights, active_means, active_squares = (
        arrays[0].take(active_rows, axis=0) for arrays in (weights, means, squares)
    )
    active_weights -= compute_update(active_means, active_squares, gradients[0])
    weights[0][active_rows], means[0][active_rows], squares[0][active_rows] = (
        active_weights,
        active_means,
        active_squares,
    )
    for array, *update_args in zip(weights[1:], means[1:], squares[1:], gradients[1:]):
        array -= compute_update(*update_args)
