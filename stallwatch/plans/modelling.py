"""Jobs that train, compare and evaluate next-price models on a stored model-ready table.

Jobs that split the table by time also accept a saved split or encoding of it; see `stallwatch.ml.examples`.
"""

import dataclasses
import functools
import itertools
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, when

from stallwatch.errors import StallwatchError
from stallwatch.ml import evaluation, smoothing
from stallwatch.ml.examples import Examples
from stallwatch.ml.network import NetworkSettings, fit_network
from stallwatch.ml.split import TimeSplit
from stallwatch.ml.store import PriceModel, load_model, save_model
from stallwatch.ml.training import LossCurve
from stallwatch.ml.trees import (
    BoostingSettings,
    ForestSettings,
    TreeModel,
    fit_boosted_trees,
    fit_forest,
    fit_forests,
    predict_forests,
)
from stallwatch.operators import statistics
from stallwatch.schema import ACTUAL, PREDICTED, TARGET
from stallwatch.session import limit_task_size, run_concurrently
from stallwatch.sources import csv_files, published, scratch, tables

log = logging.getLogger(__name__)

# Number of top features included in each part of the feature importance report.
REPORTED_IMPORTANCES = {"table": 20, "chart": 15}


def load_time_split(
    spark: SparkSession, ml_ready_path: str
) -> tuple[DataFrame, TimeSplit]:
    """Load the model-ready table and its time-based split."""
    examples = Examples.at(spark, ml_ready_path)
    return examples.rows, examples.split


def train_forest(
    spark: SparkSession,
    ml_ready_path: str,
    model_path: str,
    predictions_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest on the training set, save it, and publish its test predictions as CSV.

    Returns test metrics for the model and the baseline.
    """
    with scratch.scope(spark):
        examples = Examples.at(spark, ml_ready_path)
        df, split = examples.rows, examples.split
        model = fit_forest(df.filter(split.is_train()), settings, examples.encoding)
        save_model(
            model,
            model_path,
            {"predictions": _score_held_out(model, df.filter(split.is_test()), split)},
        )
    csv_files.write_csv(read_test_results(spark, model_path), predictions_path)
    return _compare_with_baseline(spark, model_path, evaluation.FOREST)


def train_network(
    spark: SparkSession,
    ml_ready_path: str,
    model_path: str,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train a neural network, save it with its held-out predictions and loss curve, and return test metrics."""
    fit_fn = functools.partial(fit_network, settings=settings)
    _train_with_validation(spark, ml_ready_path, model_path, fit_fn, "epoch")
    return _compare_with_baseline(spark, model_path, evaluation.NETWORK)


def train_boosted_trees(
    spark: SparkSession,
    ml_ready_path: str,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees, save them with their held-out predictions and loss curve, and return test metrics."""
    fit_fn = functools.partial(fit_boosted_trees, settings=settings)
    _train_with_validation(spark, ml_ready_path, model_path, fit_fn, "round_no")
    return _compare_with_baseline(spark, model_path, evaluation.BOOSTED)


def train_smoothing(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    split_path: str | None = None,
) -> DataFrame:
    """Fit exponential smoothing to every series and return test metrics for the model and the baseline.

    Saves the `series` table (alpha and final level per series) together with the test `predictions`.
    """
    _, split = load_time_split(spark, split_path or history_path)
    history_df = tables.read_price_history(spark, history_path)
    with scratch.scope(spark), limit_task_size(history_df):
        series_df, predictions_df = smoothing.fit_series(history_df, split)
        saved_tables = published.write_tables(
            spark, {"series": series_df, "predictions": predictions_df}, model_path
        )
    return evaluation.log_metrics(
        evaluation.compare_to_baseline(
            saved_tables["predictions"], evaluation.SMOOTHING
        )
    )


def read_held_out_results(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the predictions saved with a model. The `split` column is 'validation' or 'test'."""
    return published.read_table(spark, model_path, "predictions")


def read_test_results(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved model's test set predictions and errors."""
    return (
        read_held_out_results(spark, model_path)
        .filter(col("split") == "test")
        .drop("split")
    )


def read_loss_curve(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the loss curve saved with a neural network or boosted trees model."""
    return published.read_table(spark, model_path, "losses")


def select_model(
    spark: SparkSession,
    model_paths: Mapping[str, str],
    report_path: str,
    best_model_path: str,
) -> DataFrame:
    """Compare the baseline with named models that were trained on the same table, and publish the best one.

    The report contains the `comparison` and the best model's `predictions`, `error_histogram` and
    `actual_vs_predicted` grid. The predictions are also written to `<report_path>/final_predictions/csv`.
    The baseline may rank first, but only the best trained model is saved.
    """
    results = {
        name: read_test_results(spark, path) for name, path in model_paths.items()
    }
    test_df = next(iter(results.values())).withColumnRenamed(ACTUAL, TARGET)
    results = {
        evaluation.BASELINE: evaluation.with_errors(
            evaluation.Baseline().predict(test_df)
        ),
        **results,
    }
    sort_columns = ["rmse", "mae", "model"]
    with published.publish_version(spark, report_path) as draft:
        metrics_df = evaluation.mark_best(
            evaluation.compare_models(results), sort_columns, len(results)
        )
        comparison_df = published.write_to_version(
            spark, {"comparison": metrics_df}, draft
        )["comparison"]
        ranking, test_row_counts = zip(
            *comparison_df.orderBy(*sort_columns)
            .select("model", "test_rows")
            .take(len(results))
        )
        if len(set(test_row_counts)) > 1:
            raise StallwatchError(
                "the models were judged on different test rows; train them on the same table"
            )
        best_predictions_df = results[ranking[0]]
        charts = {
            "error_histogram": statistics.histogram(
                best_predictions_df, "prediction_error"
            ),
            "actual_vs_predicted": evaluation.bin_actual_vs_predicted(
                best_predictions_df
            ),
        }
        published.write_to_version(
            spark, {"predictions": best_predictions_df, **charts}, draft
        )
        csv_files.write_csv(
            best_predictions_df.drop("line_no"), f"{report_path}/final_predictions"
        )
        draft.notes["winner"] = ranking[0]
        best_trained_name = next(name for name in ranking if name in model_paths)
        save_model(load_model(spark, model_paths[best_trained_name]), best_model_path)
    return comparison_df


def final_predictions(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the test predictions of the model chosen by `select_model`, adding its name as a column."""
    report = published.require_version(spark, report_path, "model comparison")
    results_df = spark.read.parquet(f"{report.folder}/predictions")
    return results_df.select(
        "line_no", lit(report.notes["winner"]).alias("model"), *results_df.columns[1:]
    )


def publish_importances(
    spark: SparkSession, model_path: str, report_path: str
) -> DataFrame:
    """Rank a saved tree model's features by importance, and publish the top ones as `table` and `chart` data."""
    model = load_model(spark, model_path)
    if not isinstance(model, TreeModel):
        raise StallwatchError(
            f"only tree models have importances, and {model_path} holds a network"
        )
    importances_df = model.importances()
    top_features = {
        name: importances_df.filter(col("rank") <= top_n)
        for name, top_n in REPORTED_IMPORTANCES.items()
    }
    published.write_tables(spark, top_features, report_path)
    return importances_df


def backtest_forest(
    spark: SparkSession,
    ml_ready_path: str,
    report_path: str,
    years: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> dict[str, DataFrame]:
    """Score each recent year with a forest trained only on earlier years; publish `predictions` and `measures`."""
    df = tables.read_model_ready(spark, ml_ready_path)
    latest_years = [
        row.year
        for row in df.select("year").distinct().orderBy(desc("year")).take(years + 1)
    ]

    def select_output_columns(scored_df: DataFrame, train_row_count: int) -> DataFrame:
        train_rows_column = lit(train_row_count).cast("bigint").alias("train_rows")
        return scored_df.select(
            "line_no",
            "year",
            train_rows_column,
            "price",
            col(TARGET).alias(ACTUAL),
            PREDICTED,
        )

    def backtest_year(year: int) -> DataFrame:
        model = fit_forest(df.filter(col("year") < year), settings)
        return select_output_columns(
            model.predict(df.filter(col("year") == year)), model.encoding.train_rows
        )

    with scratch.scope(spark), published.publish_version(spark, report_path) as draft:
        # Skip the earliest year: it is either outside the requested range or has no earlier data to train on.
        yearly_dfs = run_concurrently(spark, backtest_year, latest_years[:-1])
        empty_df = select_output_columns(
            evaluation.Baseline().predict(df.filter(lit(False))), 0
        )
        predictions_df = functools.reduce(DataFrame.unionByName, yearly_dfs, empty_df)
        report = published.write_to_version(
            spark, {"predictions": predictions_df}, draft
        )
        with_baseline_df = evaluation.stack_with_baseline(
            report["predictions"], evaluation.FOREST
        )
        metrics_df = with_baseline_df.groupBy("year", "model").agg(
            *evaluation.error_metrics()
        )
        return report | published.write_to_version(
            spark, {"measures": metrics_df}, draft
        )


def tune_forest(
    spark: SparkSession,
    ml_ready_path: str,
    report_path: str,
    tree_counts: Sequence[int] = (25, 100),
    depths: Sequence[int] = (5, 10, 20),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid search tree count and depth: train on the fit set, evaluate on the validation set, save the best settings."""
    df, split = load_time_split(spark, ml_ready_path)
    param_grid = sorted(itertools.product(tree_counts, depths), reverse=True)
    candidates = [
        dataclasses.replace(settings, trees=num_trees, max_depth=depth)
        for num_trees, depth in param_grid
    ]

    def evaluate_candidate(index: int, candidate: ForestSettings) -> DataFrame:
        count, mae, rmse, _ = evaluation.error_metrics("validation_rows")
        return predictions_df.withColumn(PREDICTED, col("by_candidate")[index]).agg(
            lit(candidate.trees).alias("trees"),
            lit(candidate.max_depth).alias("max_depth"),
            lit(split.fit_rows).cast("bigint").alias("fit_rows"),
            count,
            avg(F.abs(col(ACTUAL) - col("price"))).alias("baseline_mae"),
            mae,
            rmse,
        )

    with scratch.scope(spark), published.publish_version(spark, report_path) as draft:
        models = fit_forests(df.filter(split.is_fit()), candidates)
        predictions_df = predict_forests(
            models, df.filter(split.is_validation()), "by_candidate"
        )
        predictions_df = scratch.stage(
            predictions_df.select("price", col(TARGET).alias(ACTUAL), "by_candidate"),
            "predicted",
        )
        metrics_df = functools.reduce(
            DataFrame.unionByName,
            itertools.starmap(evaluate_candidate, enumerate(candidates)),
        )
        flagged_df = evaluation.mark_best(
            metrics_df, ["rmse", "trees", "max_depth"], len(param_grid)
        )
        saved_df = published.write_to_version(spark, {"candidates": flagged_df}, draft)[
            "candidates"
        ]
        best_row = saved_df.filter("is_best").first()
        draft.notes["chosen"] = dataclasses.asdict(
            candidates[param_grid.index((best_row.trees, best_row.max_depth))]
        )
    return saved_df


def read_tuned_settings(spark: SparkSession, report_path: str) -> ForestSettings:
    """Read the hyperparameters selected by `tune_forest`."""
    best_params = published.require_version(spark, report_path, "tuning report").notes[
        "chosen"
    ]
    return ForestSettings(
        **{
            name: value
            for name, value in best_params.items()
            if hasattr(ForestSettings, name)
        }
    )


def _train_with_validation(
    spark: SparkSession,
    ml_ready_path: str,
    model_path: str,
    fit_fn: Callable[..., tuple[PriceModel, LossCurve]],
    step_column: str,
) -> None:
    with scratch.scope(spark):
        examples = Examples.at(spark, ml_ready_path)
        df, split = examples.rows, examples.split
        model, loss_curve = fit_fn(df, split, encoding=examples.encoding)
        predictions_df = _score_held_out(model, df.filter(~split.is_fit()), split)
        save_model(
            model,
            model_path,
            {
                "predictions": predictions_df,
                "losses": loss_curve.table(spark, step_column),
            },
        )


def _score_held_out(
    model: PriceModel, held_out_df: DataFrame, split: TimeSplit
) -> DataFrame:
    split_label = when(split.is_test(), "test").otherwise("validation").alias("split")
    return evaluation.with_errors(model.predict(held_out_df), split_label)


def _compare_with_baseline(
    spark: SparkSession, model_path: str, model_name: str
) -> DataFrame:
    results_df = read_test_results(spark, model_path)
    log.info(
        "%s on %d test rows: mae %.2f, rmse %.2f, r2 %s",
        model_name,
        *results_df.agg(*evaluation.error_metrics()).first(),
    )
    return evaluation.compare_to_baseline(results_df, model_name)
