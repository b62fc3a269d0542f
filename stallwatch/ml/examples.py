"""The model-ready dataset with its time-based split and encoding, which can be saved once and shared by all models."""

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwatch.errors import StallwatchError
from stallwatch.ml.encoding import Encoding
from stallwatch.ml.split import TimeSplit
from stallwatch.sources import published, scratch, tables


@dataclass(frozen=True)
class Examples:
    """Rows of `table_path` at fingerprint `table_state`. `saved` is the version that stores their split, if any."""

    table_path: str
    table_state: str
    rows: DataFrame
    split: TimeSplit
    saved: published.Version | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Examples":
        """Load examples from a model-ready table or its saved split or encoding, computing only what is not saved.

        Raises `StallwatchError` if the table has changed since its split was saved.
        """
        version = published.get_latest_version(spark, path)
        has_saved_split = version is not None and "split" in version.notes
        table_path = version.notes["table_path"] if has_saved_split else path
        fingerprint = published.get_fingerprint(spark, table_path, "model-ready table")
        if has_saved_split and fingerprint != version.notes["table_state"]:
            raise StallwatchError(
                f"{table_path} has changed since {path} was made from it; split it again"
            )
        df = tables.read_model_ready(spark, table_path)
        if has_saved_split:
            return cls(
                table_path,
                fingerprint,
                df,
                TimeSplit.from_notes(version.notes["split"]),
                version,
            )
        with scratch.scope(spark):
            return cls(table_path, fingerprint, df, TimeSplit.of(df))

    @functools.cached_property
    def encoding(self) -> Encoding:
        if self.saved and "scaler" in self.saved.notes:
            return Encoding.saved_in(self.rows.sparkSession, self.saved)
        return Encoding.learn(self.rows.filter(self.split.is_train()))

    def notes(self) -> dict[str, object]:
        return {
            "table_path": self.table_path,
            "table_state": self.table_state,
            "split": self.split.notes(),
        }


def publish_split(spark: SparkSession, ml_ready_path: str, path: str) -> None:
    """Publish the time-based split of a model-ready table. Training jobs accept the output in place of the table."""
    with scratch.scope(spark), published.publish_version(spark, path) as draft:
        draft.notes.update(Examples.at(spark, ml_ready_path).notes())


def publish_encoding(spark: SparkSession, ml_ready_path: str, path: str) -> None:
    """Publish the split with its training-set scaler and vocabulary. Training jobs accept it in place of the table."""
    with scratch.scope(spark):
        examples = Examples.at(spark, ml_ready_path)
        encoding = examples.encoding
        published.write_tables(
            spark,
            {"vocabulary": encoding.vocabulary},
            path,
            **examples.notes(),
            **encoding.notes(),
        )
