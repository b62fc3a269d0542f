"""Serving jobs. They load a saved model and a stored table, and raise an error naming whichever is missing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallwatch.errors import StallwatchError
from stallwatch.ml.store import PriceModel, load_model
from stallwatch.operators import dashboard, scoring
from stallwatch.plans import preparation
from stallwatch.schema import REQUEST_PRICE_COLUMNS, INPUT_TABLES
from stallwatch.sources import published, scratch, tables


@dataclass(frozen=True)
class Serving:
    """A snapshot of the model and the reference table, unaffected by versions published later."""

    model: PriceModel
    reference: DataFrame
    versions: list[str] | None = None
    stored_scores: DataFrame | None = None
    stored_totals: list[DataFrame] | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        reference_path: str,
        model_path: str,
        scored_path: str | None = None,
        totals_path: str | None = None,
    ) -> "Serving":
        """Load the model and reference table, reusing stored scores and panel totals built from the same versions."""

        def get_fingerprints() -> list[str]:
            paths = {"saved model": model_path, "reference table": reference_path}
            return [
                published.get_fingerprint(spark, path, label)
                for label, path in paths.items()
            ]

        versions = get_fingerprints()
        model = load_model(spark, model_path)
        reference = tables.read_reference(spark, reference_path)
        if get_fingerprints() != versions:
            return cls(model, reference)

        def get_folder_if_fresh(path: str | None) -> str | None:
            latest = published.get_latest_version(spark, path) if path else None
            return (
                latest.folder
                if latest and latest.notes.get("made_from") == versions
                else None
            )

        scores, totals = get_folder_if_fresh(scored_path), get_folder_if_fresh(
            totals_path
        )
        totals = totals and [
            spark.read.parquet(f"{totals}/{name}") for name in ("yearly", "monthly")
        ]
        return cls(
            model, reference, versions, scores and spark.read.parquet(scores), totals
        )

    def opening_figures(self) -> DataFrame:
        """Return the metrics for the initial dashboard view and the form's default values."""
        return dashboard.opening_figures(self.reference)

    def panels(self, filters: DataFrame) -> DataFrame:
        """Compute all five dashboard panels for each filter."""
        if self.stored_totals:
            return dashboard.Dashboard(filters).panels_from(*self.stored_totals)
        return dashboard.Dashboard(filters).panels(self.panel_rows())

    def panel_rows(self) -> DataFrame:
        """Return materialised panel inputs for all reference rows. The prediction is null if a feature is missing."""
        incomplete = self.reference.filter(~scoring.has_all_features())
        rows = (
            self.scored_reference()
            .unionByName(incomplete, allowMissingColumns=True)
            .select(*dashboard.PANEL_INPUTS)
        )
        return scratch.stage(rows, "scored") if self.stored_scores is None else rows

    def panels_of(self, view_filter: dashboard.DashboardFilter) -> dict[str, DataFrame]:
        """Return the five panels for one filter as separate DataFrames, reading only the matching rows."""
        rows = view_filter.rows(self.reference)
        scored = scoring.score_complete_rows(rows, self.model)
        view = dashboard.Dashboard(
            self._one_row("dashboard_filters", **vars(view_filter))
        )
        panels = {
            "kpis": view.kpis(rows),
            "top_commodities": view.top_commodities(rows).orderBy("rank"),
            "monthly_trend": view.monthly_trend(rows).orderBy("month_end"),
            "category_prices": view.category_prices(rows).orderBy("rank"),
            "current_vs_predicted": view.current_against_predicted(scored).orderBy(
                "month_end"
            ),
        }
        return {name: panel.drop("filter_id") for name, panel in panels.items()}

    def scored_reference(self) -> DataFrame:
        """Return the complete reference rows with their predictions."""
        if self.stored_scores is not None:
            return self.stored_scores
        return scoring.score_complete_rows(self.reference, self.model)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, with its status and, if it can be scored, its prediction."""
        return scoring.score_requests(
            match_requests(requests, self.reference), self.model
        )

    def answer_one(self, commodity: str, market: str, *prices: float) -> str:
        """Return the response text for one request, given the current, previous, 3- and 6-month average prices."""
        price_inputs = dict(zip(REQUEST_PRICE_COLUMNS, prices, strict=True))
        request = self._one_row(
            "prediction_requests", commodity=commodity, market=market, **price_inputs
        )
        series_df = self.reference.filter(
            (col("commodity") == commodity) & (col("market") == market)
        )
        answer = scoring.format_answers(
            scoring.score_requests(match_requests(request, series_df), self.model)
        ).first()
        if answer.result_text is None:
            raise StallwatchError("all four prices must be finite numbers")
        return answer.result_text

    def _one_row(self, table: str, **values: object) -> DataFrame:
        columns = (
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in INPUT_TABLES[table].items()
        )
        return self.reference.sparkSession.range(1, numPartitions=1).select(*columns)


def start_up(
    spark: SparkSession,
    source: str,
    ml_ready_path: str,
    reference_path: str,
    model_path: str,
    multi_line: bool = False,
) -> Serving:
    """Refresh the prepared tables if the source exists, then load and validate the model and reference table."""
    preparation.prepare(
        spark, source, ml_ready_path, reference_path, multi_line=multi_line
    )
    return Serving.load(spark, reference_path, model_path)


def match_requests(requests: DataFrame, reference: DataFrame) -> DataFrame:
    """Look up the latest reference record for each request."""
    return scoring.match_requests(
        requests, scratch.stage(scoring.get_latest_records(reference), "latest")
    )


def publish_answers(
    spark: SparkSession,
    requests_path: str,
    reference_path: str,
    model_path: str,
    path: str,
) -> DataFrame:
    """Score a stored batch of prediction requests and publish the results."""
    requests = tables.read_input(spark, requests_path, "prediction_requests")
    with scratch.scope(spark):
        answers = Serving.load(spark, reference_path, model_path).answers(requests)
        return published.write_table(answers.select(*scoring.ANSWER_COLUMNS), path)


def publish_scored_reference(
    spark: SparkSession, reference_path: str, model_path: str, path: str
) -> DataFrame:
    """Precompute predictions for all complete reference rows so that dashboard views can skip scoring."""
    serving = Serving.load(spark, reference_path, model_path)
    return published.write_table(
        serving.scored_reference(), path, made_from=serving.versions
    )


def publish_panel_totals(
    spark: SparkSession, reference_path: str, model_path: str, path: str
) -> None:
    """Pre-aggregate the scored rows for this data and model version so that a refresh reads only the totals."""
    with scratch.scope(spark):
        serving = Serving.load(spark, reference_path, model_path)
        published.write_tables(
            spark,
            dashboard.compute_panel_totals(serving.panel_rows()),
            path,
            made_from=serving.versions,
        )


def publish_forecasts(
    spark: SparkSession, history_path: str, model_path: str, path: str
) -> DataFrame:
    """Forecast the next price of every series from its latest quote."""
    model = load_model(spark, model_path)
    return published.write_table(
        scoring.forecast_series(tables.read_price_history(spark, history_path), model),
        path,
    )


def publish_panels(
    spark: SparkSession,
    filters_path: str,
    reference_path: str,
    model_path: str,
    path: str,
    scored_path: str | None = None,
    totals_path: str | None = None,
) -> DataFrame:
    """Refresh all panels for each stored filter."""
    filters = tables.read_input(spark, filters_path, "dashboard_filters")
    with scratch.scope(spark):
        serving = Serving.load(
            spark, reference_path, model_path, scored_path, totals_path
        )
        return published.write_table(serving.panels(filters), path)


def publish_kpis(
    spark: SparkSession, filters_path: str, reference_path: str, path: str
) -> DataFrame:
    """Refresh the KPIs for each stored filter. Does not require a model."""
    filters = tables.read_input(spark, filters_path, "dashboard_filters")
    return published.write_table(
        dashboard.Dashboard(filters).kpis(tables.read_reference(spark, reference_path)),
        path,
    )


def publish_rollup(spark: SparkSession, reference_path: str, path: str) -> DataFrame:
    """Precompute yearly aggregates for each category, commodity and market combination. Does not require a model."""
    return published.write_table(
        dashboard.rollup(tables.read_reference(spark, reference_path)), path
    )
