"""Evaluate next-price predictions. Every model is compared with a naive baseline that predicts no change."""

import functools
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from stallwatch.ml.encoding import fill_missing_category
from stallwatch.operators.history import MOVING_AVERAGE_WINDOWS
from stallwatch.operators.ordered import top_n_rows
from stallwatch.operators.statistics import density_grid
from stallwatch.schema import ACTUAL, FEATURES, PREDICTED, TARGET

log = logging.getLogger(__name__)

BASELINE = "Baseline"
FOREST = "Random Forest"
NETWORK = "Neural Network"
BOOSTED = "Boosted Trees"
SMOOTHING = "Exponential Smoothing"


class Baseline:
    """Predicts that the next price equals the current one."""

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTED, col("price"))


def with_errors(predictions: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build a result table from scored model-ready rows: features, actual and predicted price, and errors."""
    error = col(TARGET) - col(PREDICTED)
    error_cols = error.alias("prediction_error"), F.abs(error).alias("absolute_error")
    return predictions.select(
        "line_no",
        *FEATURES,
        col(TARGET).alias(ACTUAL),
        PREDICTED,
        *error_cols,
        *extra_cols,
    )


def error_metrics(count_alias: str = "test_rows") -> list[Column]:
    """Return aggregates for a result table: row count, `mae`, `rmse` and `r2` (null for a constant target)."""
    error = col(ACTUAL) - col(PREDICTED)
    mse = avg(error * error)
    r2 = when(F.min(ACTUAL) < F.max(ACTUAL), 1 - try_divide(mse, var_pop(ACTUAL)))
    return [
        count("*").alias(count_alias),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]


def compare_models(results: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one row of error metrics per model from its result table."""
    metric_dfs = (
        df.agg(lit(name).alias("model"), *error_metrics())
        for name, df in results.items()
    )
    return functools.reduce(DataFrame.unionByName, metric_dfs)


def mark_best(candidates: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the top `n` candidates with an `is_best` flag that is true for the top-ranked one."""
    return (
        top_n_rows(candidates, order_by, n, "_place")
        .withColumn("is_best", col("_place") == 1)
        .drop("_place")
    )


def stack_with_baseline(results: DataFrame, model_name: str) -> DataFrame:
    """Expand each row into two: one with the model's prediction and one with the baseline's (the current price)."""
    stack_expr = (
        f"stack(2, '{BASELINE}', price, '{model_name}', _own) AS (model, {PREDICTED})"
    )
    return (
        results.withColumnRenamed(PREDICTED, "_own")
        .selectExpr("*", stack_expr)
        .drop("_own")
    )


def compare_to_baseline(results: DataFrame, model_name: str) -> DataFrame:
    """Compute metrics for the model and the baseline, and flag whether the model has both lower MAE and lower RMSE."""
    metrics = (
        stack_with_baseline(results, model_name).groupBy("model").agg(*error_metrics())
    )
    baseline = (
        metrics.filter(col("model") == BASELINE).select(struct("mae", "rmse")).scalar()
    )
    has_lower_errors = (col("mae") < baseline["mae"]) & (col("rmse") < baseline["rmse"])
    return metrics.withColumn(
        "beats_baseline", (col("model") != BASELINE) & has_lower_errors
    )


def log_metrics(metrics: DataFrame) -> DataFrame:
    """Log the two rows produced by `compare_to_baseline` and return them unchanged."""
    for row in metrics.select("model", "test_rows", "mae", "rmse", "r2").collect():
        log.info("%s on %d rows: mae %.2f, rmse %.2f, r2 %s", *row)
    return metrics


def error_extremes(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` best and `n` worst predictions by absolute error, with each group ranked from 1."""
    report_df = results.select(
        "line_no",
        "year",
        "month",
        "market",
        "commodity",
        "price",
        ACTUAL,
        PREDICTED,
        "absolute_error",
    )
    best, worst = (
        top_n_rows(report_df, [order_by, "line_no"], n).select(
            lit(side).alias("side"), "*"
        )
        for side, order_by in (
            ("best", asc("absolute_error")),
            ("worst", desc("absolute_error")),
        )
    )
    return best.unionByName(worst)


def bin_actual_vs_predicted(results: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted prices. Accurate predictions lie on the diagonal."""
    grid = density_grid(results, ACTUAL, PREDICTED, bins)
    return grid.toDF(
        "actual_bin", "predicted_bin", "records", "mean_actual", "mean_predicted"
    )


def errors_by_segment(
    results: DataFrame,
    prefix: str,
    dimensions: Sequence[str] = ("category", "commodity", "market"),
) -> DataFrame:
    """Compute the model's MAE and bias (mean signed error) and the baseline's MAE for each dimension value."""
    error_cols = [
        F.abs(col(ACTUAL) - col("price")).alias("baseline_error"),
        "absolute_error",
        "prediction_error",
    ]
    segments = results.unpivot(
        error_cols, list(map(fill_missing_category, dimensions)), "dimension", "value"
    )
    return segments.groupBy("dimension", "value").agg(
        count("*").alias("test_rows"),
        avg("baseline_error").alias("baseline_mae"),
        avg("absolute_error").alias(f"{prefix}_mae"),
        avg("prediction_error").alias(f"{prefix}_bias"),
    )


def naive_backtest(df: DataFrame) -> DataFrame:
    """Backtest the current price and each moving average as next-price forecasts, per commodity and year."""
    forecasts = df.withColumnRenamed(TARGET, ACTUAL).unpivot(
        ["commodity_id", "year", ACTUAL],
        ["price", *MOVING_AVERAGE_WINDOWS],
        "predictor",
        PREDICTED,
    )
    return (
        forecasts.groupBy("commodity_id", "year", "predictor")
        .agg(*error_metrics("records"))
        .drop("r2")
    )
