"""Feed-forward network trained by parameter averaging, since Spark ML has no neural network regressor.

Each epoch is one Spark job. Every shard starts from the same broadcast state and runs mini-batch Adam on
its own fit rows. The updates are averaged by tree aggregation, weighted by row count (McDonald, Hall and
Mann, 2010). Each category slot has its own weights, and a shard returns updates only for the slots it used.
The same job evaluates the epoch's initial state on the validation rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64

from stallwatch.ml import layers, shards
from stallwatch.ml.encoding import FIRST_CATEGORY_SLOT, Encoding
from stallwatch.ml.split import TimeSplit
from stallwatch.ml.training import (
    EarlyStopping,
    LossCurve,
    prepare_training_encoding,
    repartition_by_market,
    require_rows,
    shard_count,
)
from stallwatch.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    PREDICTED,
    TARGET,
)

# Pickle by value so executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(layers)
cloudpickle.register_pickle_by_value(shards)

# Number of results merged per task during tree aggregation. The driver receives only the final sum.
_FAN_IN = 8


@dataclass(frozen=True)
class NetworkSettings:
    units: Sequence[int] = (128, 64, 32)
    dropouts: Sequence[float] = (0.2, 0.2)
    batch_size: int = 32
    learning_rate: float = 0.001
    # Steps until the learning rate has halved. Without decay, later layers learn to rely on dropout noise,
    # and on large datasets predictions made without dropout drift within the first epoch.
    decay_steps: int = 250
    # Clip scaled inputs to this many standard deviations so extreme user-entered prices yield finite predictions.
    input_limit: float = 1e8
    seed: int = 42
    stopping: EarlyStopping = EarlyStopping()


@dataclass(frozen=True)
class NetworkModel:
    encoding: Encoding
    weights: layers.Arrays
    input_limit: float

    def predict(self, rows: DataFrame) -> DataFrame:
        broadcast_weights = rows.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def predict_scaled(numeric_inputs: pa.Array, slots: pa.Array) -> pa.Array:
            return pa.array(
                layers.forward(
                    broadcast_weights.value,
                    shards.to_matrix(numeric_inputs),
                    shards.to_matrix(slots),
                )[-1]
            )

        price = self.encoding.scaler.unscaled(
            TARGET, predict_scaled("_numbers", "_slots")
        )
        return _with_inputs(rows, self.encoding, self.input_limit).select(
            *rows.columns, price.alias(PREDICTED)
        )


def fit_network(
    rows: DataFrame,
    split: TimeSplit,
    settings: NetworkSettings = NetworkSettings(),
    encoding: Encoding | None = None,
) -> tuple[NetworkModel, LossCurve]:
    """Train the weights on fit rows only. Return the model from the best validation epoch and the loss curve."""
    require_rows(split.fit_rows, "learn from")
    train_df = rows.filter(split.is_train()).select(
        "line_no", *FEATURES, TARGET, split.is_fit().alias("is_fit")
    )
    encoding = prepare_training_encoding(encoding or Encoding.learn(train_df))
    num_shards = shard_count(split.fit_rows)
    target = expr(encoding.scaler.filled_sql(TARGET)).alias("target")
    examples_df = _with_inputs(train_df, encoding, settings.input_limit)
    examples_df = examples_df.select(
        "line_no", "market", "_numbers", "_slots", target, "is_fit"
    )
    examples_df = repartition_by_market(
        examples_df, num_shards, xxhash64(lit(settings.seed), "line_no"), encoding
    )
    examples_df = examples_df.drop("line_no", "market").persist()

    num_slots = encoding.width - FIRST_CATEGORY_SLOT
    state = shards.State.starting_from(
        layers.init_weights(
            FIRST_CATEGORY_SLOT, num_slots, settings.units, settings.seed
        )
    )
    stopping = settings.stopping
    train_losses = []
    val_losses = []
    try:
        result = _run_epoch(examples_df, num_shards, state, settings, 1)
        while len(val_losses) < stopping.last_step(val_losses):
            state = result.applied_to(state)
            train_losses.append(result.fit_error / split.fit_rows)
            result = _run_epoch(
                examples_df, num_shards, state, settings, len(train_losses) + 1
            )
            val_losses.append(
                result.validation_error / (split.train_rows - split.fit_rows)
            )
            if stopping.best_step(val_losses) == len(val_losses):
                best_weights = state.weights
    finally:
        examples_df.unpersist()
    curve = LossCurve(train_losses, val_losses, stopping.best_step(val_losses))
    return NetworkModel(encoding, best_weights, settings.input_limit), curve


def _with_inputs(rows: DataFrame, encoding: Encoding, limit: float) -> DataFrame:
    """Add the `_numbers` and `_slots` array columns in the format `layers` expects."""
    numeric_exprs = (
        f"greatest(-{limit}D, least({limit}D, {encoding.scaler.filled_sql(name)}))"
        for name in NUMERIC_FEATURES
    )
    slot_exprs = (
        f"coalesce(get(one_slots, {i}), -1)" for i in range(len(CATEGORICAL_FEATURES))
    )
    input_exprs = (
        f"array({', '.join(numeric_exprs)}) AS _numbers",
        f"array({', '.join(slot_exprs)}) AS _slots",
    )
    return encoding.with_one_slots(rows).selectExpr("*", *input_exprs)


def _run_epoch(
    examples_df: DataFrame,
    num_partitions: int,
    state: shards.State,
    settings: NetworkSettings,
    epoch: int,
) -> shards.Result:
    """Run one epoch on all shards and aggregate their results."""
    broadcast_state = examples_df.sparkSession.sparkContext.broadcast(tuple(state))
    config = shards.EpochConfig(
        settings.dropouts,
        settings.batch_size,
        settings.learning_rate,
        settings.decay_steps,
        (settings.seed, epoch),
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shards.train(batches, shards.State(*broadcast_state.value), config)

    try:
        results_df = examples_df.mapInArrow(train_partition, shards.RESULT_SCHEMA)
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            repartitioned_df = results_df.repartitionById(
                num_partitions, expr(f"int(shard div {_FAN_IN})")
            )
            results_df = repartitioned_df.sortWithinPartitions("shard").mapInArrow(
                shards.merge_results, shards.RESULT_SCHEMA
            )
        return shards.total(results_df.toArrow().to_batches())
    finally:
        broadcast_state.destroy()
