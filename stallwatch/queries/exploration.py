"""Summaries, rankings, trends and distributions of the model-ready table."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.operators import exploration, statistics
from stallwatch.plans import report
from stallwatch.queries.shared import (
    read_ml_ready_rows,
    new_output_paths,
    get_workspace,
)
from stallwatch.schema import PRICE_COLUMNS


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables for all exploration charts and return their data points in long format."""
    history_path = get_workspace(spark, data_dir).price_history()
    return report.chart_points(
        report.publish_report(spark, history_path, *new_output_paths(spark, "report"))
    )


def ml_ready_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its counts of present and missing values."""
    return exploration.profile_columns(read_ml_ready_rows(spark, data_dir))


def ml_ready_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return exploration.summary_statistics(read_ml_ready_rows(spark, data_dir))


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the price columns in one pass, with a relative rank error of at most 0.05%."""
    return exploration.approximate_quartiles(read_ml_ready_rows(spark, data_dir))


def ml_ready_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows in series order to preview their features."""
    return exploration.preview(read_ml_ready_rows(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of retail prices with 50 equal-width bins."""
    return statistics.histogram(read_ml_ready_rows(spark, data_dir), "price")


def top_commodities_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten commodity names by record count."""
    return exploration.get_top_values(
        read_ml_ready_rows(spark, data_dir), "commodity", "records"
    )


def top_markets_by_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten market names by record count."""
    return exploration.get_top_values(
        read_ml_ready_rows(spark, data_dir), "market", "records"
    )


def top_commodities_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten commodity names by mean price."""
    return exploration.get_top_values(
        read_ml_ready_rows(spark, data_dir), "commodity", "mean_price"
    )


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and mean price per food category, with a rank for each metric."""
    return exploration.category_summary(read_ml_ready_rows(spark, data_dir))


def price_trend_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per quote date."""
    return exploration.records_and_mean_price(
        read_ml_ready_rows(spark, data_dir), "date"
    )


def price_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per quote date and food category."""
    return exploration.records_and_mean_price(
        read_ml_ready_rows(spark, data_dir), "date", "category"
    )


def price_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the price features and the target."""
    return statistics.correlation_matrix(
        read_ml_ready_rows(spark, data_dir), PRICE_COLUMNS
    )


def price_vs_next_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram (50 x 50 bins) of current vs. next price over all records."""
    return exploration.price_vs_next_grid(read_ml_ready_rows(spark, data_dir))


def price_scatter_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of 1,000 records for a scatter plot of current vs. next price."""
    return exploration.scatter_sample(read_ml_ready_rows(spark, data_dir), seed=seed)


def high_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices above the upper outlier fence for their commodity, unit and year."""
    return exploration.high_price_outliers(read_ml_ready_rows(spark, data_dir))
