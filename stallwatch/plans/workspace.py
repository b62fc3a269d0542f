"""A folder of outputs, built lazily from a folder of input tables and reused until the inputs change."""

import collections
import functools
import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stallwatch.errors import MissingInputError
from stallwatch.ml import examples
from stallwatch.plans import modelling, preparation, serving
from stallwatch.session import run_concurrently
from stallwatch.sources import published, scratch, tables

log = logging.getLogger(__name__)

RUN_OUTPUTS = (
    "ml_ready",
    "app_reference",
    "test_predictions",
    "scored_reference",
    "dashboard_kpis",
    "request_answers",
)

# One lock per step, so that concurrent threads do not build the same output twice.
_step_locks: dict[str, threading.Lock] = collections.defaultdict(threading.Lock)


class Workspace:
    """An incremental pipeline. Each step builds its dependencies, then its own output, and returns the output path.

    A step's completion marker records its input fingerprints and is written only after the output is published.
    A restart therefore skips only completed steps, and a changed input reruns all downstream steps. If an input
    is missing, the existing outputs built from it are reused.
    """

    def __init__(self, spark: SparkSession, source_folder: str, output_folder: str):
        self.spark = spark
        self.source_folder = source_folder
        self.output_folder = output_folder

    def source(self, table: str) -> str:
        return f"{self.source_folder}/{table}.parquet"

    def output(self, name: str) -> str:
        return f"{self.output_folder}/{name}"

    def price_history(self) -> str:
        return self._step(
            preparation.publish_history, [self.source("raw_prices")], "price_history"
        )

    def ml_ready(self) -> str:
        """Export the model-ready table as CSV, along with `app_reference`."""
        return self._step(
            preparation.export_history,
            [self.price_history()],
            "ml_ready",
            "app_reference",
        )

    def app_reference(self) -> str:
        self.ml_ready()
        return self.output("app_reference")

    def time_split(self) -> str:
        return self._step(examples.publish_split, [self.price_history()], "time_split")

    def encoding(self) -> str:
        return self._step(examples.publish_encoding, [self.time_split()], "encoding")

    def forest(self) -> str:
        """Train and save the random forest. Also writes `test_predictions`."""
        return self._step(
            modelling.train_forest, [self.encoding()], "forest", "test_predictions"
        )

    def network(self) -> str:
        return self._step(modelling.train_network, [self.encoding()], "network")

    def boosted_trees(self) -> str:
        return self._step(
            modelling.train_boosted_trees, [self.encoding()], "boosted_trees"
        )

    def scored_reference(self) -> str:
        return self._step(
            serving.publish_scored_reference,
            [self.price_history(), self.forest()],
            "scored_reference",
        )

    def panel_totals(self) -> str:
        return self._step(
            serving.publish_panel_totals,
            [self.price_history(), self.forest()],
            "panel_totals",
        )

    def dashboard_kpis(self) -> str:
        inputs = [self.source("dashboard_filters"), self.price_history()]
        return self._step(serving.publish_kpis, inputs, "dashboard_kpis")

    def request_answers(self) -> str:
        inputs = [
            self.source("prediction_requests"),
            self.price_history(),
            self.forest(),
        ]
        return self._step(serving.publish_answers, inputs, "request_answers")

    def together(self, *steps: Callable[[], str]) -> list[str]:
        """Run steps concurrently to use otherwise idle cores. Shared dependencies are built once."""
        return run_concurrently(self.spark, lambda step: step(), steps)

    def run_all(self) -> DataFrame:
        """Prepare, train, score and publish, then read each output back and return its row count."""
        for step in (self.ml_ready, self.forest, self.scored_reference):
            step()
        self.together(self.dashboard_kpis, self.request_answers)

        def count_rows(name: str) -> DataFrame:
            output_df = tables.read_stored(self.spark, self.output(name))
            return output_df.agg(
                lit(name).alias("output"), count("*").alias("row_count")
            )

        return functools.reduce(DataFrame.unionByName, map(count_rows, RUN_OUTPUTS))

    def _step(
        self, job: Callable[..., object], inputs: Sequence[str], *outputs: str
    ) -> str:
        """Run `job(spark, *inputs, *output_paths)` unless its outputs exist and are up to date with the inputs."""
        output_paths = list(map(self.output, outputs))
        marker_path = self.output(f"_steps/{outputs[0]}")
        with _step_locks[marker_path]:
            marker = published.get_latest_version(self.spark, marker_path)
            is_built = marker is not None and all(
                published.get_latest_version(self.spark, path) for path in output_paths
            )
            try:
                fingerprints = [
                    published.get_fingerprint(self.spark, path) for path in inputs
                ]
            except MissingInputError as exc:
                if not is_built:
                    raise
                log.warning("%s; going on with the stored %s", exc, outputs[0])
                return output_paths[0]
            if not (is_built and marker.notes["inputs"] == fingerprints):
                log.info("making %s", " and ".join(outputs))
                with published.publish_version(
                    self.spark, marker_path, inputs=fingerprints
                ), scratch.scope(self.spark):
                    job(self.spark, *inputs, *output_paths)
        return output_paths[0]
