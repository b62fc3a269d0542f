"""Task-level operations for one network epoch: training on a shard and merging shard results.

Rows are streamed one Arrow batch at a time, so memory usage is independent of shard size.
"""

import functools
import io
import operator
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from stallwatch.ml import layers

RESULT_SCHEMA = "shard bigint, sums binary"


class EpochConfig(NamedTuple):
    dropouts: Sequence[float]
    batch_size: int
    learning_rate: float
    decay_steps: int
    seed: Sequence[int]


class State(NamedTuple):
    """Model weights and Adam optimizer state: the step count and the first and second moment estimates."""

    steps: float
    weights: layers.Arrays
    means: layers.Arrays
    squares: layers.Arrays

    @classmethod
    def starting_from(cls, weights: layers.Arrays) -> "State":
        return cls(
            0,
            weights,
            list(map(np.zeros_like, weights)),
            list(map(np.zeros_like, weights)),
        )


class Result(NamedTuple):
    """Epoch results summed across shards. `steps` and `changes` are weighted by fit row count for parameter averaging.

    `changes` stacks the deltas of the weights, means and squares. For the first matrix, it covers only `touched` rows.
    """

    fit_rows: float
    fit_error: float
    validation_error: float
    steps: float
    touched: np.ndarray
    changes: layers.Arrays

    def applied_to(self, start: State) -> State:
        stacks = [np.stack(arrays) for arrays in zip(*start[1:])]
        stacks[0][:, self.touched] += self.changes[0] / self.fit_rows
        for stack, delta in zip(stacks[1:], self.changes[1:]):
            stack += delta / self.fit_rows
        weights, means, squares = map(list, zip(*stacks))
        return State(
            self.steps / self.fit_rows,
            weights,
            means,
            [np.maximum(array, 0) for array in squares],
        )


def to_matrix(list_column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return (
        list_column.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_column), -1)
    )


def train(
    batches: Iterable[pa.RecordBatch], start: State, config: EpochConfig
) -> Iterator[pa.RecordBatch]:
    """Evaluate `start` on the shard's validation rows and train a copy of it on the shard's fit rows."""
    shard_id = TaskContext.get().partitionId()
    rng = np.random.default_rng([*config.seed, shard_id])
    steps = start.steps
    (weights, means, squares), buffers = zip(*map(_copy_to_flat_buffers, start[1:]))
    fit_rows, fit_error, validation_error = 0, 0.0, 0.0
    is_touched = np.zeros(len(weights[0]), bool)
    for batch in batches:
        numeric_inputs = to_matrix(batch["_numbers"])
        slots = to_matrix(batch["_slots"])
        targets, is_fit = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("target", "is_fit")
        )
        errors = (
            layers.forward(start.weights, numeric_inputs[~is_fit], slots[~is_fit])[-1]
            - targets[~is_fit]
        )
        validation_error += float(errors @ errors)

        numeric_inputs = numeric_inputs.astype(np.float32)
        targets = targets.astype(np.float32)
        shuffled_indices = rng.permutation(np.flatnonzero(is_fit))
        for offset in range(0, len(shuffled_indices), config.batch_size):
            indices = shuffled_indices[offset : offset + config.batch_size]
            masks = [
                (rng.random((len(indices), len(bias)), np.float32) >= dropout)
                * np.float32(1 / (1 - dropout))
                for dropout, bias in zip(config.dropouts, weights[1::2])
            ]
            error, active_rows, gradients = layers.compute_gradients(
                weights,
                numeric_inputs[indices],
                slots[indices],
                targets[indices],
                masks,
            )
            is_touched[active_rows] = True
            steps = steps + 1
            fit_rows = fit_rows + len(indices)
            fit_error = fit_error + error
            learning_rate = config.learning_rate / (1 + steps / config.decay_steps)
            layers.adam_step(
                *buffers,
                active_rows,
                [gradients[0], np.concatenate(gradients[1:], axis=None)],
                steps,
                learning_rate
            )
    metrics = np.array([fit_rows, fit_error, validation_error, steps * fit_rows])
    touched_rows = np.flatnonzero(is_touched)
    before, after = (
        _stack_state(state, touched_rows)
        for state in (start, State(steps, weights, means, squares))
    )
    yield _serialize_result(
        shard_id,
        [
            touched_rows,
            *((new - old) * fit_rows for old, new in zip(before, after)),
            metrics,
        ],
    )


def _copy_to_flat_buffers(arrays: layers.Arrays) -> tuple[layers.Arrays, layers.Arrays]:
    """Return copies of the arrays and their two backing buffers: the first matrix and a flat vector of the rest.

    The arrays are so small that Adam's runtime is dominated by per-array overhead rather than array size.
    """
    first_matrix = arrays[0].copy()
    flat_buffer = np.concatenate(arrays[1:], axis=None)
    views = np.split(flat_buffer, np.cumsum([array.size for array in arrays[1:-1]]))
    return [
        first_matrix,
        *(view.reshape(array.shape) for view, array in zip(views, arrays[1:])),
    ], [first_matrix, flat_buffer]


def _stack_state(state: State, touched_rows: np.ndarray) -> layers.Arrays:
    first_matrices, *rest = zip(*state[1:])
    return [
        np.stack([array[touched_rows] for array in first_matrices]),
        *map(np.stack, rest),
    ]


def merge_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the results of several shards into one."""
    sums = _sums(batches)
    if sums:
        yield _serialize_result(TaskContext.get().partitionId(), sums)


def total(batches: Iterable[pa.RecordBatch]) -> Result:
    touched_rows, *deltas, metrics = _sums(batches)
    return Result(*metrics.tolist(), touched_rows, deltas)


def _serialize_result(shard: int, arrays: layers.Arrays) -> pa.RecordBatch:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return pa.record_batch({"shard": [shard], "sums": [buffer.getvalue()]})


def _sums(batches: Iterable[pa.RecordBatch]) -> layers.Arrays:
    partials = (
        list(np.load(io.BytesIO(payload.as_py())).values())
        for batch in batches
        for payload in batch["sums"]
    )
    return functools.reduce(_add_results, partials, next(partials, []))


def _add_results(one: layers.Arrays, other: layers.Arrays) -> layers.Arrays:
    """Sum two partial results, aligning their sparse first-matrix deltas by row index."""
    touched_rows = np.union1d(one[0], other[0])
    merged_deltas = np.zeros_like(
        one[1], shape=(len(one[1]), len(touched_rows), one[1].shape[2])
    )
    for row_indices, deltas, *_ in (one, other):
        merged_deltas[:, np.searchsorted(touched_rows, row_indices)] += deltas
    return [touched_rows, merged_deltas, *map(operator.add, one[2:], other[2:])]
