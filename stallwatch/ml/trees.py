"""Random forest and gradient-boosted tree models, trained on the full training set.

Every encoding slot is an input feature, and the minimum leaf size is independent of table size, so more data
yields finer trees. Spark ML's estimators store a bin per row and feature, which costs rows x markets.
These trees are instead built from the active slots only, by `stallwatch.ml.growing`.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stallwatch.ml import growing, nodes
from stallwatch.ml.encoding import FIRST_CATEGORY_SLOT, MISSING_CATEGORY, Encoding
from stallwatch.ml.split import TimeSplit
from stallwatch.ml.training import (
    EarlyStopping,
    LossCurve,
    prepare_training_encoding,
    repartition_into_shards,
    require_rows,
    shard_count,
)
from stallwatch.operators.ordered import with_row_number
from stallwatch.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PREDICTED, TARGET

_NUMERIC_INPUT_COLUMNS = tuple(f"_{name}" for name in NUMERIC_FEATURES)
_CATEGORY_INDEX_COLUMNS = tuple(f"_{name}_index" for name in CATEGORICAL_FEATURES)
_INPUT_COLUMNS = (*_NUMERIC_INPUT_COLUMNS, *_CATEGORY_INDEX_COLUMNS)
# As in Spark ML, numeric split thresholds come from a sample of this many rows, or bins squared if that is larger.
_MIN_THRESHOLD_ROWS = 10_000
# Maximum number of boosting rounds before persisting the residuals and checking the validation loss.
_ROUNDS_PER_BATCH = 5


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    max_depth: int = 20
    seed: int = 42
    least_leaf_rows: int = 50
    # A split must shift predictions by at least this fraction of the mean absolute change between consecutive prices.
    least_shift: float = 0.25
    bins: int = 200
    inputs_per_split: str = "onethird"
    # Minimum rows for Poisson bootstrap sampling. With fewer, a tree could get an empty sample and predict 0.
    least_rows_to_resample: int = 30


@dataclass(frozen=True)
class BoostingSettings:
    max_depth: int = 4
    step_size: float = 0.2
    seed: int = 42
    least_leaf_rows: int = 50
    bins: int = 128
    stopping: EarlyStopping = EarlyStopping()


class Ensemble(Transformer):
    """Final stage of a tree model: the weighted sum of tree predictions, divided by `divisor` and clipped to `bounds`.

    Exposes `trees`, `treeWeights` and `featureImportances`, like Spark ML's ensemble models.
    """

    def __init__(
        self,
        layout: nodes.Layout,
        trees: Sequence[np.ndarray],
        weights: Sequence[float],
        divisor: int = 1,
        bounds: Sequence[float] | None = None,
    ):
        super().__init__()
        self.layout = layout
        self.trees = list(trees)
        self.treeWeights = list(weights)
        self.divisor, self.bounds = divisor, bounds
        self._shared_paths = None

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        thresholds: Sequence,
        starts: Sequence[int],
        **notes: object,
    ) -> "Ensemble":
        """Deserialize an ensemble from the saved output of `table` and `notes`."""
        serialized_trees = table.toArrow().sort_by("tree")["nodes"]
        trees = [
            np.frombuffer(tree.as_py(), nodes.NODE_DTYPE) for tree in serialized_trees
        ]
        return cls(
            nodes.Layout(list(map(np.array, thresholds)), np.array(starts)),
            trees,
            **notes,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        batches = (
            pa.record_batch({"tree": [i], "nodes": [tree.tobytes()]})
            for i, tree in enumerate(self.trees)
        )
        return spark.createDataFrame(pa.Table.from_batches(batches))

    def notes(self) -> dict[str, object]:
        """Return everything except the trees as JSON-serializable metadata."""
        layout = {
            "thresholds": [edges.tolist() for edges in self.layout.thresholds],
            "starts": self.layout.starts.tolist(),
        }
        return {
            **layout,
            "weights": self.treeWeights,
            "divisor": self.divisor,
            "bounds": self.bounds,
        }

    @property
    def featureImportances(self) -> DenseVector:
        """Normalized gain per feature. Averaged trees are weighted equally; boosted trees by their total gain."""
        importances = np.zeros(self.layout.inputs(self.layout.starts[-1] - 1))
        for tree in self.trees:
            splits = tree[tree["cell"] != nodes.LEAF]
            normalizer = splits["gain"].sum() if self.divisor > 1 else 1
            np.add.at(
                importances,
                self.layout.inputs(splits["cell"]),
                splits["gain"] / normalizer,
            )
        return DenseVector(importances / (importances.sum() or 1))

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PREDICTED, self.prediction(rows.sparkSession))

    def prediction(self, spark: SparkSession) -> Column:
        """Return the predicted price column for rows transformed by the preceding pipeline stages."""
        layout = self.layout
        weights = self.treeWeights
        divisor = self.divisor
        bounds = self.bounds
        if self._shared_paths is None:
            paths = [tuple(nodes.Paths.of(tree, layout)) for tree in self.trees]
            self._shared_paths = spark.sparkContext.broadcast(paths)
        broadcast_paths = self._shared_paths

        @arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            bin_indices = np.asfortranarray(
                layout.cells([np.array(column) for column in features.flatten()])
            )
            total = sum(
                weight * nodes.Paths(*tree).predict(bin_indices)
                for tree, weight in zip(broadcast_paths.value, weights)
            )
            return pa.array(
                np.clip(total / divisor, *bounds) if bounds else total / divisor
            )

        return predict_batch(struct(*_INPUT_COLUMNS))


@dataclass(frozen=True)
class TreeModel:
    """A Spark ML pipeline that predicts from the 17 features, with the encoding slot of each model input."""

    encoding: Encoding
    slots: Sequence[int]
    pipeline: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(rows).select(*rows.columns, PREDICTED)

    def followed_by(self, stage: Transformer) -> "TreeModel":
        return TreeModel(
            self.encoding, self.slots, PipelineModel([*self.pipeline.stages, stage])
        )

    def importances(self) -> DataFrame:
        """Return every encoded feature by name, ranked by its share of the reduction in squared error."""
        names_df = self.encoding.slot_names()
        scores = self.pipeline.stages[-1].featureImportances.toArray()
        scores_df = names_df.sparkSession.createDataFrame(
            pa.table({"slot": list(self.slots), "importance": scores})
        )
        importances_df = names_df.join(scores_df, "slot").select(
            "feature", "importance"
        )
        ranked_df = with_row_number(
            importances_df, [], [desc("importance"), "feature"], "rank"
        )
        return ranked_df.withColumn("rank", col("rank").cast("int"))


def fit_forests(
    train_df: DataFrame,
    candidates: Sequence[ForestSettings],
    encoding: Encoding | None = None,
) -> list[TreeModel]:
    """Fit one forest per candidate configuration. If `encoding` is omitted, it is fitted on `train_df`.

    A forest with fewer or shallower trees is an exact truncation of a larger one, so such forests are trained together.
    """
    encoder = _fit_encoder(train_df, encoding)
    num_rows = encoder.encoding.train_rows
    abs_change = F.abs(col(TARGET) - col("price"))
    mean_abs_change, *bounds = train_df.agg(
        avg(abs_change), F.min(TARGET), F.max(TARGET)
    ).first()

    def get_group_key(settings: ForestSettings) -> ForestSettings:
        return replace(settings, trees=0, max_depth=0)

    @functools.cache
    def fit_largest_forest(
        settings: ForestSettings,
    ) -> tuple[nodes.Layout, list[np.ndarray]]:
        group = [
            candidate
            for candidate in candidates
            if get_group_key(candidate) == settings
        ]
        params = nodes.TreeParams(
            layout=_layout(train_df, encoder, num_rows, settings.bins, settings.seed),
            max_depth=max(candidate.max_depth for candidate in group),
            least_leaf_rows=settings.least_leaf_rows,
            least_gain=settings.least_shift**2 * mean_abs_change * mean_abs_change,
            input_share=_resolve_feature_fraction(
                settings.inputs_per_split, encoder.encoding.width
            ),
            resample=num_rows >= settings.least_rows_to_resample,
            seed=settings.seed,
        )
        shards = _build_shards(train_df, encoder, num_rows, params).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            return params.layout, growing.grow_trees(
                shards, num_rows, params, max(candidate.trees for candidate in group)
            )
        finally:
            shards.unpersist()

    def build_model(settings: ForestSettings) -> TreeModel:
        layout, full_trees = fit_largest_forest(get_group_key(settings))
        trees = [
            _truncate_tree(tree, settings.max_depth)
            for tree in full_trees[: settings.trees]
        ]
        return encoder.followed_by(
            Ensemble(layout, trees, [1.0] * len(trees), len(trees), bounds)
        )

    return list(map(build_model, candidates))


def predict_forests(
    forests: Sequence[TreeModel], rows: DataFrame, output_col: str
) -> DataFrame:
    """Add an array column of predictions from the forests of a single `fit_forests` call, encoding the rows once."""
    encoded_df = PipelineModel(forests[0].pipeline.stages[:-1]).transform(rows)
    predictions = (
        forest.pipeline.stages[-1].prediction(rows.sparkSession) for forest in forests
    )
    return encoded_df.select(*rows.columns, array(*predictions).alias(output_col))


def fit_forest(
    train_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    encoding: Encoding | None = None,
) -> TreeModel:
    """Fit a random forest that predicts the next price, along with its scaling and encoding, on `train_df` only."""
    return fit_forests(train_df, [settings], encoding)[0]


def fit_boosted_trees(
    rows: DataFrame,
    split: TimeSplit,
    settings: BoostingSettings = BoostingSettings(),
    encoding: Encoding | None = None,
) -> tuple[TreeModel, LossCurve]:
    """Train gradient-boosted trees on the fit set and truncate to the round with the lowest validation loss.

    The first tree fits the target, and each later tree fits the negative gradient of the squared error, which is
    twice the residual. The validation set is only used for early stopping.
    """
    stopping = settings.stopping
    sizes = (split.fit_rows, split.train_rows - split.fit_rows)
    require_rows(split.fit_rows, "learn from")
    encoder = _fit_encoder(rows.filter(split.is_train()), encoding)
    subsets = rows.filter(split.is_fit()), rows.filter(split.is_validation())
    layout = _layout(subsets[0], encoder, split.fit_rows, settings.bins, settings.seed)
    params = nodes.TreeParams(layout, settings.max_depth, settings.least_leaf_rows)
    fit, validation = (
        _Residuals(_build_shards(df, encoder, size, params), size, layout)
        for df, size in zip(subsets, sizes)
    )
    weighted_trees = []
    try:
        fit.advance([])
        while num_rounds := min(
            _ROUNDS_PER_BATCH,
            stopping.last_step(validation.losses) - len(weighted_trees),
        ):
            new_trees = []
            for _ in range(num_rounds):
                (tree,) = growing.grow_trees(
                    fit.after(new_trees), split.fit_rows, params, 1
                )
                if weighted_trees or new_trees:
                    tree["value"] *= 2
                    tree["gain"] *= 4
                new_trees.append(
                    (tree, settings.step_size if weighted_trees or new_trees else 1.0)
                )
            fit.advance(new_trees)
            validation.advance(new_trees)
            weighted_trees += new_trees
    finally:
        fit.release()
        validation.release()
    best_round = stopping.best_step(validation.losses)
    return encoder.followed_by(
        Ensemble(layout, *zip(*weighted_trees[:best_round]))
    ), LossCurve(fit.losses, validation.losses, best_round)


class _Residuals:
    """Cached shards holding the current residuals, and the loss after each tree applied so far."""

    def __init__(self, shards: RDD, num_rows: int, layout: nodes.Layout):
        self._stored = shards.map(lambda shard: (shard, []))
        self._count = num_rows
        self._layout = layout
        self.losses: list[float] = []

    def after(self, trees: Sequence[tuple[np.ndarray, float]]) -> RDD:
        """Return the shards with residuals updated for additional weighted trees, leaving the cache unchanged."""
        return self._moved(trees).keys()

    def advance(self, trees: Sequence[tuple[np.ndarray, float]]) -> None:
        updated_rdd = self._moved(trees).persist(StorageLevel.MEMORY_AND_DISK)
        self.losses += [
            sum(errors) / self._count for errors in zip(*updated_rdd.values().collect())
        ]
        self.release()
        self._stored = updated_rdd

    def release(self) -> None:
        self._stored.unpersist()

    def _moved(self, trees: Sequence[tuple[np.ndarray, float]]) -> RDD:
        layout, trees = self._layout, list(trees)

        def update_residuals(record: tuple) -> tuple:
            shard, errors = nodes.compute_residuals(
                nodes.Shard(*record[0]), layout, trees
            )
            return tuple(shard), errors

        return self._stored.map(update_residuals)


def _fit_encoder(train_df: DataFrame, encoding: Encoding | None) -> TreeModel:
    """Fit the pipeline that maps the 17 features to scaled numeric values and category indices."""
    encoding = prepare_training_encoding(encoding or Encoding.learn(train_df))
    numeric_exprs = {
        f"_{name}": encoding.scaler.filled_sql(name) for name in NUMERIC_FEATURES
    }
    category_exprs = {
        f"_{name}": f"coalesce({name}, '{MISSING_CATEGORY}')"
        for name in CATEGORICAL_FEATURES
    }
    select_list = ", ".join(
        f"{sql} AS {name}" for name, sql in (numeric_exprs | category_exprs).items()
    )
    vocabulary_exprs = (
        f"if(feature = '{name}', value, NULL) AS _{name}"
        for name in CATEGORICAL_FEATURES
    )
    # Unseen values get the last index, which has no slot.
    indexer = StringIndexer(
        inputCols=list(category_exprs),
        outputCols=list(_CATEGORY_INDEX_COLUMNS),
        handleInvalid="keep",
    )
    indexer = indexer.setStringOrderType("alphabetAsc").fit(
        encoding.vocabulary.selectExpr(*vocabulary_exprs)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        indexer,
    ]
    slot_lookup = {
        (entry.feature, entry.value): entry.slot
        for entry in encoding.vocabulary.collect()
    }
    slots = [
        slot_lookup[name, value]
        for name, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray)
        for value in labels
    ]
    return TreeModel(
        encoding,
        [*range(FIRST_CATEGORY_SLOT), *slots],
        Pipeline(stages=stages).fit(train_df),
    )


def _layout(
    rows: DataFrame, encoder: TreeModel, num_rows: int, max_bins: int, seed: int
) -> nodes.Layout:
    """Build the bin layout: up to `max_bins` per numeric feature, and one bin per category slot, however rare."""
    is_sampled = pmod(xxhash64(lit(seed), "line_no"), lit(num_rows)) < max(
        max_bins * max_bins, _MIN_THRESHOLD_ROWS
    )
    sample = (
        encoder.pipeline.transform(rows.filter(is_sampled))
        .select(*_NUMERIC_INPUT_COLUMNS)
        .toArrow()
    )
    thresholds = [
        nodes.thresholds(column.to_numpy(), max_bins) for column in sample.columns
    ]
    slot_counts = dict(encoder.encoding.vocabulary.groupBy("feature").count().collect())
    return nodes.Layout.of(
        thresholds, [slot_counts[name] for name in CATEGORICAL_FEATURES]
    )


def _build_shards(
    rows: DataFrame, encoder: TreeModel, num_rows: int, params: nodes.TreeParams
) -> RDD:
    """Shard the features and target deterministically, so that lost partitions can be recomputed.

    Sorting by price sends consecutive rows to the same tree nodes, which keeps their sums in the CPU cache.
    """
    indices = (col(name).cast("int") for name in _CATEGORY_INDEX_COLUMNS)
    encoded_df = encoder.pipeline.transform(rows).select(
        "line_no", *_NUMERIC_INPUT_COLUMNS, *indices, TARGET
    )
    return growing.to_shard_rdd(
        repartition_into_shards(encoded_df, shard_count(num_rows), col("_price")),
        _INPUT_COLUMNS,
        params,
    )


def _resolve_feature_fraction(strategy: str, num_features: int) -> float:
    """Convert a strategy name, feature count or fraction to a fraction, as in Spark ML's `featureSubsetStrategy`."""
    subset_sizes = {
        "all": num_features,
        "auto": num_features / 3,
        "onethird": num_features / 3,
        "sqrt": num_features**0.5,
        "log2": math.log2(num_features),
    }
    if strategy.lower() in subset_sizes:
        return math.ceil(subset_sizes[strategy.lower()]) / num_features
    return float(strategy) / (num_features if strategy.isdigit() else 1)


def _truncate_tree(tree: np.ndarray, max_depth: int) -> np.ndarray:
    depths = np.frexp(tree["node"])[1] - 1
    truncated = tree[depths <= max_depth]
    truncated["cell"][depths[depths <= max_depth] == max_depth] = nodes.LEAF
    return truncated
