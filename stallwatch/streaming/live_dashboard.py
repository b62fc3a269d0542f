"""The default dashboard view, updated incrementally so that cost scales with each batch's changes, not table size.

Every panel is derived from running totals per market, commodity, category and month. Each batch adds the rows
inserted into the model-ready table and subtracts those deleted from it, so only changed rows are scored.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, last_day, lit, log10, when
from pyspark.sql.streaming import StreamingQuery

from stallwatch.functions.numbers import all_not_null
from stallwatch.ml.store import load_model
from stallwatch.operators import history, scoring
from stallwatch.operators.dashboard import TOP_COMMODITIES, item, explode_panel_items
from stallwatch.plans.updates import StoredHistory
from stallwatch.schema import PREDICTED
from stallwatch.sources import published
from stallwatch.sources.keyed_table import TOMBSTONE_COLUMN
from stallwatch.streaming.arrivals import Feed


class LiveDashboard:
    """Maintains the unfiltered dashboard panels, including current vs. predicted prices if a model is given."""

    def __init__(self, spark: SparkSession, path: str, model_path: str | None = None):
        self.spark = spark
        self.path = path
        self.history = StoredHistory(spark, f"{path}/history")
        self.model = load_model(spark, model_path) if model_path else None
        self._model_version = (
            published.resolve_path(spark, model_path) if model_path else None
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start a query that refreshes the dashboard after each micro-batch of price lines."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.history.apply_typed(batch_df)
            self.refresh()

        return feed.start(
            history.parse_series_lines(feed.read(self.spark, "raw_prices")),
            self.path,
            process_batch,
        )

    def panels(self) -> DataFrame:
        """Return the panels from the latest refresh as (panel, item, value, predicted)."""
        return published.read_table(self.spark, self.path, "panels")

    def refresh(self) -> None:
        """Atomically publish totals and panels for the current history, unless they are already up to date."""
        latest_version = published.get_latest_version(self.spark, self.path)
        input_versions = {
            "history": self.history.table.version().number,
            "model": self._model_version,
        }
        if latest_version and latest_version.notes == input_versions:
            return
        if latest_version and latest_version.notes == {
            **input_versions,
            "history": input_versions["history"] - 1,
        }:
            previous_totals_df = published.read_table(self.spark, self.path, "totals")
            partials_df = previous_totals_df.unionByName(
                self._contributions(self.history.table.last_changes())
            )
        else:
            partials_df = self._contributions(
                self.history.table.read().withColumn(TOMBSTONE_COLUMN, lit(False))
            )
        with published.publish_version(
            self.spark, self.path, **input_versions
        ) as pending:
            totals_df = _sum_partial_totals(partials_df, "magnitude").filter(
                col("records") > 0
            )
            totals_df = published.write_to_version(
                self.spark, {"totals": totals_df}, pending
            )["totals"]
            published.write_to_version(
                self.spark, {"panels": _panels(_sum_partial_totals(totals_df))}, pending
            )

    def _contributions(self, changes_df: DataFrame) -> DataFrame:
        """Return each row's signed contribution to every total it belongs to.

        Prices of very different magnitudes are summed separately. Otherwise, subtracting a huge price would
        leave the sum of the ordinary ones with a loss of floating-point precision.
        """
        df = changes_df.filter(history.MODEL_READY_FLAG)
        if self.model:
            df = scoring.score_where_complete(df, self.model)
        else:
            df = df.withColumn(PREDICTED, lit(None).cast("double"))
        sign = when(col(TOMBSTONE_COLUMN), -1).otherwise(1).cast("bigint")
        month_end = last_day("date").cast("string")
        measures = [
            floor(log10("price") / 6).alias("magnitude"),
            sign.alias("records"),
            (sign * col("price")).alias("price_sum"),
            (sign * col(PREDICTED)).alias("predicted_sum"),
        ]
        month_keys = [
            month_end.alias("month_end"),
            when(all_not_null(PREDICTED), month_end).alias("scored_month_end"),
        ]
        partials_df = df.unpivot(
            measures, ["market", "commodity", "category", *month_keys], "kind", "name"
        )
        return partials_df.filter(all_not_null("name"))


def _sum_partial_totals(partials_df: DataFrame, *extra_keys: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("records", "price_sum", "predicted_sum")
    )
    return partials_df.groupBy("kind", "name", *extra_keys).agg(*sums)


def _panels(totals_df: DataFrame) -> DataFrame:
    def get_totals(kind: str) -> DataFrame:
        return totals_df.filter(col("kind") == kind)

    name, records = col("name"), col("records")
    mean_price = col("price_sum") / records
    mean_prediction = col("predicted_sum") / records
    kpis_df = totals_df.selectExpr(
        "coalesce(sum(if(kind = 'month_end', records, 0)), 0) AS records",
        "count_if(kind = 'market') AS markets",
        "count_if(kind = 'commodity') AS commodities",
    )
    top_commodities_df = (
        get_totals("commodity").orderBy(desc("records"), "name").limit(TOP_COMMODITIES)
    )
    panel_dfs = [
        explode_panel_items(
            kpis_df,
            *(item("kpis", lit(kpi), col(kpi)) for kpi in kpis_df.columns),
            keys=(),
        ),
        explode_panel_items(
            top_commodities_df, item("top_commodities", name, records), keys=()
        ),
        explode_panel_items(
            get_totals("month_end"), item("monthly_trend", name, mean_price), keys=()
        ),
        explode_panel_items(
            get_totals("category"), item("category_prices", name, mean_price), keys=()
        ),
        explode_panel_items(
            get_totals("scored_month_end"),
            item("current_vs_predicted", name, mean_price, mean_prediction),
            keys=(),
        ),
    ]
    return functools.reduce(DataFrame.unionByName, panel_dfs)
