"""Helpers for accessing the stored tables shared by all queries in a session."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stallwatch.plans.serving import Serving
from stallwatch.plans.workspace import Workspace
from stallwatch.sources import scratch, tables


def get_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Return this session's workspace for the input tables in `data_dir`."""
    path_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:16]
    return Workspace(
        spark, str(data_dir), f"{scratch.session_folder(spark)}/workspace-{path_hash}"
    )


def source(spark: SparkSession, data_dir: str, table: str = "raw_prices") -> str:
    return get_workspace(spark, data_dir).source(table)


def read_input_table(
    spark: SparkSession, data_dir: str, table: str = "raw_prices"
) -> DataFrame:
    return tables.read_input(spark, source(spark, data_dir, table), table)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_price_history(
        spark, get_workspace(spark, data_dir).price_history()
    )


def read_ml_ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_model_ready(
        spark, get_workspace(spark, data_dir).price_history()
    )


def read_reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_reference(spark, get_workspace(spark, data_dir).price_history())


def load_serving(
    spark: SparkSession, data_dir: str, with_stored_scores: bool = False
) -> Serving:
    workspace = get_workspace(spark, data_dir)
    scored_path = workspace.scored_reference() if with_stored_scores else None
    return Serving.load(
        spark, workspace.price_history(), workspace.forest(), scored_path
    )


def new_output_paths(spark: SparkSession, *labels: str) -> list[str]:
    """Return an unused output path for each label."""
    return [scratch.new_folder(spark, label) for label in labels]
