"""Exploration report: builds all chart data from the model-ready table and publishes it as one version."""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stallwatch.operators import exploration, statistics
from stallwatch.schema import PRICE_COLUMNS
from stallwatch.session import run_concurrently
from stallwatch.sources import published, scratch, tables

_GROUPINGS = (["category"], ["commodity"], ["market"], ["date"], ["date", "category"])

# One entry per line or bar series: the chart name, then SQL expressions for its item, series and value.
_CHART_SPECS = (
    ("price_histogram", "bin", "''", "records"),
    ("top_commodities_by_records", "commodity", "''", "records"),
    ("top_markets_by_records", "market", "''", "records"),
    ("top_commodities_by_price", "commodity", "''", "mean_price"),
    ("price_trend_by_date", "date", "''", "mean_price"),
    ("price_trend_by_category", "date", "category", "mean_price"),
    ("category_price_summary", "category", "'records'", "records"),
    ("category_price_summary", "category", "'mean_price'", "mean_price"),
    ("price_correlation_matrix", "column_a", "column_b", "correlation"),
)


def publish_report(
    spark: SparkSession, ml_ready_path: str, report_path: str
) -> dict[str, DataFrame]:
    """Write one table per chart and summary, replacing the previous report, and return DataFrames that read them."""
    with scratch.scope(spark), published.publish_version(spark, report_path) as draft:
        builders = _table_builders(tables.read_model_ready(spark, ml_ready_path))

        def write_report_table(name: str) -> DataFrame:
            return published.write_to_version(spark, {name: builders[name]()}, draft)[
                name
            ]

        return dict(
            zip(builders, run_concurrently(spark, write_report_table, builders))
        )


def _table_builders(df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per report table. Six tables share one grouping sets scan, and three share one extents scan."""
    shared_scans = [
        lambda: scratch.stage(
            exploration.compute_price_totals(df, _GROUPINGS), "totals"
        ),
        lambda: statistics.column_extents(df, PRICE_COLUMNS),
    ]
    totals_df, extents = run_concurrently(
        df.sparkSession, lambda scan: scan(), shared_scans
    )
    return {
        "summary_statistics": lambda: exploration.summary_statistics(df),
        "price_correlation_matrix": lambda: statistics.correlation_matrix(
            df, PRICE_COLUMNS, extents
        ),
        "price_histogram": lambda: statistics.histogram(df, "price", extents=extents),
        "price_vs_next_density": lambda: exploration.price_vs_next_grid(
            df, extents=extents
        ),
        "category_price_summary": lambda: exploration.category_summary(totals_df),
        "top_commodities_by_records": lambda: exploration.get_top_values(
            totals_df, "commodity", "records"
        ),
        "top_markets_by_records": lambda: exploration.get_top_values(
            totals_df, "market", "records"
        ),
        "top_commodities_by_price": lambda: exploration.get_top_values(
            totals_df, "commodity", "mean_price"
        ),
        "price_trend_by_date": lambda: exploration.records_and_mean_price(
            totals_df, "date"
        ),
        "price_trend_by_category": lambda: exploration.records_and_mean_price(
            totals_df, "date", "category"
        ),
        "column_overview": lambda: exploration.profile_columns(df),
    }


def chart_points(report: Mapping[str, DataFrame]) -> DataFrame:
    """Union a report's chart data into one long-format table of (chart, item, series, value) for plotting tools."""
    chart_dfs = (
        report[chart].selectExpr(
            f"'{chart}' AS chart",
            f"string({item}) AS item",
            f"{series} AS series",
            f"double({value}) AS value",
        )
        for chart, item, series, value in _CHART_SPECS
    )
    return functools.reduce(DataFrame.unionByName, chart_dfs)
