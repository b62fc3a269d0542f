"""Training utilities shared by all models: data partitioning and early stopping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from stallwatch.errors import NotEnoughRowsError, StallwatchError
from stallwatch.ml.encoding import Encoding, fill_missing_category

# Every task holds a full model, whose size grows with the feature slots: the network needs 1.5 kB per slot in training.
MAX_SLOTS_CONF_KEY = "spark.stallwatch.mostSlots"
DEFAULT_MAX_SLOTS = 500_000

_DEFAULT_NUM_SHARDS = 8
_MIN_ROWS_PER_SHARD = 2_000
_MAX_ROWS_PER_SHARD = 500_000
_PIECES_PER_SHARD = 64


def require_rows(num_rows: int, purpose: str) -> None:
    if num_rows == 0:
        raise NotEnoughRowsError(f"there are no model-ready rows to {purpose}")


def prepare_training_encoding(encoding: Encoding) -> Encoding:
    """Return a deterministic encoding. Raise if it is empty or too wide; slots are never dropped or shared."""
    require_rows(encoding.train_rows, "learn from")
    max_slots = int(
        encoding.vocabulary.sparkSession.conf.get(
            MAX_SLOTS_CONF_KEY, str(DEFAULT_MAX_SLOTS)
        )
    )
    if encoding.width > max_slots:
        raise StallwatchError(
            f"the model would have {encoding.width} inputs, but {MAX_SLOTS_CONF_KEY} is {max_slots}"
        )
    return encoding.repeatable()


def shard_count(num_rows: int) -> int:
    """Return the shard count: eight, adjusted to avoid tiny or oversized shards. Independent of cluster size."""
    preferred_shards = min(_DEFAULT_NUM_SHARDS, num_rows // _MIN_ROWS_PER_SHARD)
    return max(1, preferred_shards, math.ceil(num_rows / _MAX_ROWS_PER_SHARD))


def repartition_into_shards(
    df: DataFrame, num_shards: int, sort_key: Column
) -> DataFrame:
    """Hash-partition rows evenly by `line_no` and sort within each shard.

    Training draws random numbers by shard and row position, so this layout gives task retries and
    reruns the same values regardless of storage order.
    """
    return df.repartition(num_shards, "line_no").sortWithinPartitions(
        sort_key, "line_no"
    )


def repartition_by_market(
    df: DataFrame, num_shards: int, sort_key: Column, encoding: Encoding
) -> DataFrame:
    """Like `repartition_into_shards`, but above the default shard count, partition by market, salted by market size.

    For models whose shards emit results for every slot they see: markets and shards both grow with the table, and
    partitioning by line would cost markets x shards. Salt buckets are small enough that each shard gets many.
    """
    if num_shards <= _DEFAULT_NUM_SHARDS:
        return repartition_into_shards(df, num_shards, sort_key)
    num_buckets = ceil(
        col("train_rows") * num_shards * _PIECES_PER_SHARD / encoding.train_rows
    ).alias("_pieces")
    markets_df = encoding.vocabulary.filter("feature = 'market'").select(
        col("value").alias("_market"), num_buckets
    )
    keyed_df = df.withColumn("_market", fill_missing_category("market"))
    keyed_df = keyed_df.join(
        broadcast(markets_df.filter("_pieces > 1")), "_market", "left"
    )
    partitioned_df = keyed_df.repartition(
        num_shards, "_market", pmod(xxhash64("line_no"), "_pieces")
    )
    return partitioned_df.sortWithinPartitions(sort_key, "line_no").select(*df.columns)


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after `most_steps`, or after `patience` consecutive steps with no improvement in validation loss."""

    most_steps: int = 100
    patience: int = 10

    def best_step(self, validation_losses: Sequence[float]) -> int:
        """Return the earliest step (1-based) with the lowest loss up to the stopping point, or 0 if there are none."""
        best = 0
        for step, loss in enumerate(validation_losses[: self.most_steps], 1):
            if step > best + self.patience:
                break
            if best == 0 or loss < validation_losses[best - 1]:
                best = step
        return best

    def last_step(self, validation_losses: Sequence[float]) -> int:
        """Return the step at which training stops unless the loss improves first."""
        return min(self.most_steps, self.best_step(validation_losses) + self.patience)


@dataclass(frozen=True)
class LossCurve:
    """Training and validation loss after each step up to the stopping point."""

    training: Sequence[float]
    validation: Sequence[float]
    best_step: int

    def table(self, spark: SparkSession, step_col: str) -> DataFrame:
        training_loss = lit(list(self.training)).alias("training_loss")
        validation_loss = lit(list(self.validation)).alias("validation_loss")
        steps_df = spark.range(1, numPartitions=1).select(
            posexplode(arrays_zip(training_loss, validation_loss))
        )
        return steps_df.selectExpr(
            f"pos + 1 AS {step_col}", "col.*", f"pos + 1 = {self.best_step} AS is_best"
        )
