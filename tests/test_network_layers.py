import numpy as np
import pytest

from stallwatch.ml import layers
from stallwatch.ml.training import EarlyStopping


@pytest.fixture
def batch():
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(size=array.shape)
        for array in layers.init_weights(2, 4, (5, 4, 3), seed=0)
    ]
    weights[0][-1] = 0
    slots = np.array([[2, 4], [2, -1], [4, 4], [-1, -1], [2, 5], [5, 4]])
    dropout_masks = [(rng.random((6, units)) > 0.2) / 0.8 for units in (5, 4)]
    return weights, rng.normal(size=(6, 2)), slots, rng.normal(size=6), dropout_masks


def test_gradients_match_finite_differences(batch):
    weights, numeric_features, slots, targets, dropout_masks = batch

    def compute_loss():
        return np.mean(
            (
                layers.forward(weights, numeric_features, slots, dropout_masks)[-1]
                - targets
            )
            ** 2
        )

    squared_error, active_slots, gradients = layers.compute_gradients(*batch)
    assert squared_error == pytest.approx(
        compute_loss() * len(targets)
    ) and active_slots.tolist() == [0, 1, 2, 4, 5]
    for i, gradient in enumerate(gradients):
        for grad_index in np.ndindex(gradient.shape):
            weight_index = (
                (active_slots[grad_index[0]], *grad_index[1:]) if i == 0 else grad_index
            )
            base_loss = compute_loss()
            weights[i][weight_index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[grad_index], rel=1e-3, abs=1e-4
            )
            weights[i][weight_index] -= 1e-7


def test_first_adam_step_moves_active_weights_by_learning_rate(batch):
    weights = batch[0]
    initial_weights = [array.copy() for array in batch[0]]
    _, active_slots, gradients = layers.compute_gradients(*batch)
    layers.adam_step(
        weights,
        *([np.zeros_like(array) for array in weights] for _ in range(2)),
        active_slots,
        gradients,
        1,
        0.01
    )
    np.testing.assert_allclose(
        (initial_weights[0] - weights[0])[active_slots],
        0.01 * np.sign(gradients[0]),
        atol=1e-5,
    )
    np.testing.assert_allclose(
        initial_weights[2] - weights[2], 0.01 * np.sign(gradients[2]), atol=1e-5
    )
    np.testing.assert_array_equal(initial_weights[0][[3, -1]], weights[0][[3, -1]])


@pytest.mark.parametrize(
    ("losses", "best", "last"),
    [
        ([], 0, 2),
        ([5, 4], 2, 4),
        ([5, 5, 5], 1, 3),
        ([5, 6, 4], 3, 5),
        ([5, 6, 6, 1], 1, 3),
        ([6, 5, 4, 3, 2, 1, 0], 6, 6),
    ],
)
def test_early_stopping(losses, best, last):
    stopping = EarlyStopping(most_steps=6, patience=2)
    assert (stopping.best_step(losses), stopping.last_step(losses)) == (best, last)
