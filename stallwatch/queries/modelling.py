"""Queries for train/test splitting, feature encoding, model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallwatch.ml import encoding, evaluation
from stallwatch.ml.examples import Examples
from stallwatch.ml.split import TimeSplit
from stallwatch.operators import statistics
from stallwatch.plans import modelling
from stallwatch.queries.shared import (
    read_ml_ready_rows,
    new_output_paths,
    get_workspace,
)
from stallwatch.schema import ACTUAL, PREDICTED, TARGET
from stallwatch.sources import published


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows chronologically into 80% train and 20% test, flagging the last fifth of train as validation."""
    rows, split = _load_time_split(spark, data_dir)
    return rows.select(
        "line_no", "date", split.side(), split.is_validation().alias("is_validation")
    )


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and encoded feature count of the train, test, fit and validation sets."""
    rows, split = _load_time_split(spark, data_dir)
    num_features = encoding.encoded_width(rows.filter(split.is_train()))
    return split.summary(rows).withColumn("encoded_columns", lit(num_features))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the scaler statistics of each numeric feature and the target from the training set."""
    rows, split = _load_time_split(spark, data_dir)
    return published.write_table(
        encoding.scaler_statistics(rows.filter(split.is_train())),
        *new_output_paths(spark, "scaler")
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features and the target of all rows using the training set statistics."""
    examples = Examples.at(spark, get_workspace(spark, data_dir).encoding())
    scaled_columns = map(examples.encoding.scaler.scaled, encoding.SCALED_COLUMNS)
    return examples.rows.select("line_no", examples.split.side(), *scaled_columns)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the one-hot index of each categorical value in the training set."""
    rows, split = _load_time_split(spark, data_dir)
    vocabulary = encoding.category_vocabulary(rows.filter(split.is_train()))
    return published.write_table(vocabulary, *new_output_paths(spark, "vocabulary"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all rows as model inputs: scaled numeric values and active one-hot indices."""
    examples = Examples.at(spark, get_workspace(spark, data_dir).encoding())
    encoded = examples.encoding.with_vectors(examples.rows)
    return encoded.select(
        "line_no",
        examples.split.side(),
        "vector_size",
        "numeric_values",
        "one_slots",
        TARGET,
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets, commodities and other categorical values found in the test set but not the training set."""
    rows, split = _load_time_split(spark, data_dir)
    return encoding.find_unseen_categories(rows, split.is_train())


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error metrics of the naive baseline, which predicts no price change."""
    rows, split = _load_time_split(spark, data_dir)
    results = evaluation.with_errors(
        evaluation.Baseline().predict(rows.filter(split.is_test()))
    )
    return results.agg(*evaluation.error_metrics())


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the current price and both moving averages as forecasts, returning errors per commodity and year."""
    return evaluation.naive_backtest(read_ml_ready_rows(spark, data_dir))


def train_price_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, and return the test rows with its predictions and errors."""
    return modelling.read_test_results(spark, get_workspace(spark, data_dir).forest())


def forest_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of the forest and the baseline."""
    return evaluation.compare_to_baseline(
        train_price_forest(spark, data_dir), evaluation.FOREST
    )


def forest_error_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's ten best and ten worst test predictions."""
    return evaluation.error_extremes(train_price_forest(spark, data_dir))


def forest_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the forest's signed test errors with 50 equal-width bins."""
    return statistics.histogram(train_price_forest(spark, data_dir), "prediction_error")


def forest_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram (50 x 50 bins) of actual vs. predicted price for the forest on the test set."""
    return evaluation.bin_actual_vs_predicted(train_price_forest(spark, data_dir))


def forest_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's error and bias and the baseline's error for each category, commodity and market."""
    return evaluation.errors_by_segment(train_price_forest(spark, data_dir), "forest")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of the forest's features with readable names, ranked by importance."""
    return modelling.publish_importances(
        spark,
        get_workspace(spark, data_dir).forest(),
        *new_output_paths(spark, "importances")
    )


def forest_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for each of the last three years from a forest trained only on earlier years."""
    history_path = get_workspace(spark, data_dir).price_history()
    return modelling.backtest_forest(
        spark, history_path, *new_output_paths(spark, "backtest")
    )["predictions"]


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six combinations of tree count and depth on the validation set, then flag and save the best."""
    return modelling.tune_forest(
        spark,
        get_workspace(spark, data_dir).time_split(),
        *new_output_paths(spark, "tuning")
    )


def train_price_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the feed-forward network, and return its predictions for the validation and test rows."""
    return _read_held_out_predictions(spark, get_workspace(spark, data_dir).network())


def network_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's per-epoch losses on the scaled target, with the selected epoch flagged."""
    return modelling.read_loss_curve(spark, get_workspace(spark, data_dir).network())


def network_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram (50 x 50 bins) of actual vs. predicted price for the network on the test set."""
    results = modelling.read_test_results(
        spark, get_workspace(spark, data_dir).network()
    )
    return evaluation.bin_actual_vs_predicted(results)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with early stopping, and return their predictions for the validation and test rows."""
    return _read_held_out_predictions(
        spark, get_workspace(spark, data_dir).boosted_trees()
    )


def boosted_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the losses after each boosting iteration, with the last retained iteration flagged."""
    return modelling.read_loss_curve(
        spark, get_workspace(spark, data_dir).boosted_trees()
    )


def boosted_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of the boosted trees and the baseline."""
    results = modelling.read_test_results(
        spark, get_workspace(spark, data_dir).boosted_trees()
    )
    return evaluation.compare_to_baseline(results, evaluation.BOOSTED)


def compare_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline, forest and network on the same test set and publish the best model's predictions."""
    return modelling.select_model(
        spark,
        _candidate_model_paths(spark, data_dir),
        *new_output_paths(spark, "comparison", "best_model")
    )


def publish_final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model, publish its test predictions as the final CSV, and return them with the model name."""
    report_path, best_model_path = new_output_paths(spark, "comparison", "best_model")
    modelling.select_model(
        spark, _candidate_model_paths(spark, data_dir), report_path, best_model_path
    )
    return modelling.final_predictions(spark, report_path)


def train_series_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save exponential smoothing for every series, and return its forecasts for the test rows."""
    (path,) = new_output_paths(spark, "smoothing")
    workspace = get_workspace(spark, data_dir)
    modelling.train_smoothing(
        spark, workspace.price_history(), path, workspace.time_split()
    )
    return published.read_table(spark, path, "predictions")


def _candidate_model_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    workspace = get_workspace(spark, data_dir)
    forest_path, network_path = workspace.together(workspace.forest, workspace.network)
    return {evaluation.FOREST: forest_path, evaluation.NETWORK: network_path}


def _load_time_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TimeSplit]:
    return modelling.load_time_split(spark, get_workspace(spark, data_dir).time_split())


def _read_held_out_predictions(spark: SparkSession, model_path: str) -> DataFrame:
    return modelling.read_held_out_results(spark, model_path).select(
        "line_no", "split", ACTUAL, PREDICTED
    )
