"""Model persistence. Each version stores the model, its scaling and encoding, and its holdout results."""

import functools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stallwatch.errors import MissingInputError
from stallwatch.ml.encoding import Encoding
from stallwatch.ml.network import NetworkModel
from stallwatch.ml.trees import Ensemble, TreeModel
from stallwatch.sources import published

PriceModel = TreeModel | NetworkModel


def save_model(
    model: PriceModel, path: str, tables: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Publish the model and tables, replacing any previous model, and return DataFrames that read the saved tables."""
    encoding = model.encoding
    spark = encoding.vocabulary.sparkSession
    output_tables = {"vocabulary": encoding.vocabulary, **(tables or {})}
    with published.publish_version(spark, path, **encoding.notes()) as staged_version:
        if isinstance(model, TreeModel):
            staged_version.notes.update(kind="trees", slots=list(model.slots))
            stages = list(model.pipeline.stages)
            if isinstance(stages[-1], Ensemble):
                ensemble = stages.pop()
                staged_version.notes["ensemble"], output_tables["trees"] = (
                    ensemble.notes(),
                    ensemble.table(spark),
                )
            PipelineModel(stages).save(f"{staged_version.folder}/pipeline")
        else:
            shapes = [array.shape for array in model.weights]
            staged_version.notes.update(
                kind="network", shapes=shapes, input_limit=model.input_limit
            )
            flat_weights = {
                "part": range(len(model.weights)),
                "weights": [array.ravel() for array in model.weights],
            }
            output_tables["weights"] = spark.createDataFrame(pa.table(flat_weights))
        return published.write_to_version(spark, output_tables, staged_version)


def load_model(spark: SparkSession, path: str) -> PriceModel:
    """Load the latest model published at `path`. Versions are immutable, so reads are cached."""
    version = published.get_latest_version(spark, path)
    if version is None or "kind" not in version.notes:
        raise MissingInputError("saved model", path)
    return _read_model(spark, version)


@functools.lru_cache(maxsize=4)
def _read_model(spark: SparkSession, version: published.Version) -> PriceModel:
    metadata = version.notes
    encoding = Encoding.saved_in(spark, version)
    if metadata["kind"] == "trees":
        model = TreeModel(
            encoding,
            metadata["slots"],
            PipelineModel.load(f"{version.folder}/pipeline"),
        )
        # Trees trained by Spark ML are already a stage of the saved pipeline.
        if "ensemble" not in metadata:
            return model
        trees_df = spark.read.parquet(f"{version.folder}/trees")
        return model.followed_by(Ensemble.from_table(trees_df, **metadata["ensemble"]))
    flat_weights = (
        spark.read.parquet(f"{version.folder}/weights")
        .toArrow()
        .sort_by("part")["weights"]
    )
    weights = [
        np.reshape(array.values, shape)
        for array, shape in zip(flat_weights, metadata["shapes"])
    ]
    return NetworkModel(encoding, weights, metadata["input_limit"])
