"""Evaluate the models on held-out rows and check their reports against results recomputed with pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from stallwatch.errors import NotEnoughRowsError, StallwatchError
from stallwatch.ml import evaluation, network, training, trees
from stallwatch.ml.encoding import FIRST_CATEGORY_SLOT
from stallwatch.ml.split import TimeSplit
from stallwatch.ml.store import load_model
from stallwatch.plans import modelling as jobs
from stallwatch.queries import modelling, shared
from stallwatch.schema import (
    ACTUAL,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    PREDICTED,
    TARGET,
)
from stallwatch.session import override_conf
from stallwatch.sources import published, tables
from tests.comparing import assert_same_rows

SMALL_FOREST = trees.ForestSettings(trees=6, max_depth=5)


@pytest.fixture(scope="module")
def forest_results(spark, medium_dir, trained):
    return to_pandas_by_line(modelling.train_price_forest(spark, medium_dir))


def to_pandas_by_line(df):
    return df.toArrow().to_pandas().set_index("line_no").sort_index()


def expected_metrics(actual, predicted):
    mse = ((actual - predicted) ** 2).mean()
    return pytest.approx(
        (
            len(actual),
            (actual - predicted).abs().mean(),
            mse**0.5,
            1 - mse / actual.var(ddof=0),
        )
    )


def assert_mae_within_baseline_factor(
    predicted, test_pdf, train_pdf, max_baseline_factor
):
    mae = (test_pdf[TARGET] - predicted).abs().mean(skipna=False)
    assert mae < (test_pdf[TARGET] - train_pdf[TARGET].mean()).abs().mean()
    assert mae <= max_baseline_factor * (test_pdf[TARGET] - test_pdf.price).abs().mean()


def assert_grid(cells_df, results):
    pairs = results[[ACTUAL, PREDICTED]].to_numpy()
    grid = np.histogram2d(*pairs.T, bins=50, range=[(pairs.min(), pairs.max())] * 2)[0]
    assert {cell[:3] for cell in cells_df.collect()} == {
        (x + 1, y + 1, grid[x, y]) for x, y in np.argwhere(grid)
    }


def make_synthetic_rows(spark, num_rows, **column_exprs):
    """Build model-ready rows whose features are constant unless overridden by SQL expressions over `id`."""
    defaults = dict.fromkeys(NUMERIC_FEATURES, "1D") | dict.fromkeys(
        CATEGORICAL_FEATURES, "string(NULL)"
    )
    column_exprs = {
        "line_no": "id",
        "date": "date'2020-01-15'",
        **defaults,
        **column_exprs,
    }
    return spark.range(num_rows).selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )


def test_saved_forest_reproduces_predictions_and_results_are_exported(
    spark, medium_dir, forest_results
):
    workspace = shared.get_workspace(spark, medium_dir)
    features_df = shared.read_ml_ready_rows(spark, medium_dir).select(
        "line_no", *FEATURES
    )
    reloaded_results = to_pandas_by_line(
        load_model(spark, workspace.forest()).predict(features_df)
    )
    assert reloaded_results[PREDICTED][forest_results.index].equals(
        forest_results[PREDICTED]
    )
    exported_df = tables.read_stored(
        spark, f"{workspace.output_folder}/test_predictions"
    )
    exported_results = to_pandas_by_line(
        exported_df.selectExpr("bigint(line_no)", f"double({PREDICTED})")
    )
    assert exported_results[PREDICTED].equals(forest_results[PREDICTED])


def test_forest_against_baseline(spark, medium_dir, forest_results):
    baseline, forest = (
        modelling.forest_vs_baseline(spark, medium_dir).orderBy("model").collect()
    )
    assert baseline[1:5] == expected_metrics(
        forest_results[ACTUAL], forest_results.price
    )
    assert forest[1:5] == expected_metrics(
        forest_results[ACTUAL], forest_results[PREDICTED]
    )
    assert (baseline.beats_baseline, forest.beats_baseline) == (False, True)


def test_error_reports(spark, medium_dir, forest_results):
    errors = forest_results.absolute_error
    extremes = (
        modelling.forest_error_extremes(spark, medium_dir)
        .orderBy("side", "rank")
        .collect()
    )
    assert [row.line_no for row in extremes] == [
        *errors.nsmallest(10).index,
        *errors.nlargest(10).index,
    ]

    bins = modelling.forest_error_histogram(spark, medium_dir).orderBy("bin").collect()
    assert [row.records for row in bins] == np.histogram(
        forest_results.prediction_error, 50
    )[0].tolist()

    assert_grid(modelling.forest_actual_vs_predicted(spark, medium_dir), forest_results)

    segments = modelling.forest_errors_by_segment(spark, medium_dir).collect()
    assert sum(segment.test_rows for segment in segments) == 3 * len(errors)
    for dimension, value, *metrics in segments:
        segment_results = forest_results[
            forest_results[dimension].fillna("nan") == value
        ]
        baseline_mae = (segment_results[ACTUAL] - segment_results.price).abs().mean()
        expected = (
            len(segment_results),
            baseline_mae,
            segment_results.absolute_error.mean(),
            segment_results.prediction_error.mean(),
        )
        assert metrics == pytest.approx(expected)


def test_importance_is_assigned_to_feature_that_determines_target(spark):
    commodity_expr = "array('zest', NULL, '\U0001f33e', '～')[id % 4]"
    df = make_synthetic_rows(
        spark,
        400,
        market="'stall ' || id",
        commodity=commodity_expr,
        next_month_price="if(id % 4 = 2, 50D, 1D)",
    )
    model = trees.fit_forest(df, trees.ForestSettings(trees=2, inputs_per_split="all"))
    assert model.importances().where("importance > 0").collect() == [
        ("cat__commodity_\U0001f33e", 1.0, 1)
    ]
    assert sorted(model.slots) == list(range(11 + 408))


def test_trees_learn_market_with_under_one_thousandth_of_rows(spark):
    is_rare = "id % 1100 = 7"
    df = make_synthetic_rows(
        spark,
        120_000,
        market=f"if({is_rare}, 'Summit', 'stall ' || id % 9)",
        next_month_price=f"if({is_rare}, 90D, 1D)",
    )
    split = TimeSplit.of(df)
    rare_market_df = df.where("line_no = 7")
    forest = trees.fit_forest(
        df.where(split.is_train()),
        trees.ForestSettings(trees=2, inputs_per_split="all"),
    )
    boosted, _ = trees.fit_boosted_trees(
        df, split, trees.BoostingSettings(stopping=training.EarlyStopping(1))
    )
    assert [
        model.predict(rare_market_df).first()[PREDICTED] for model in (forest, boosted)
    ] == [90, 90]


def test_forest_learns_rare_markets_that_sampling_would_miss(spark):
    # With 32 bins, thresholds come from a 10% sample, and each of the twelve rare markets has only one row.
    df = make_synthetic_rows(
        spark,
        100_000,
        market="if(id < 12, 'rare ' || id, 'stall ' || id % 2)",
        next_month_price="if(id < 12, 90D, 1D)",
    )
    settings = trees.ForestSettings(
        trees=1,
        bins=32,
        least_leaf_rows=1,
        inputs_per_split="all",
        least_rows_to_resample=200_000,
    )
    predicted = to_pandas_by_line(
        trees.fit_forest(df, settings).predict(df.where("line_no < 14"))
    )[PREDICTED]
    assert predicted.tolist() == [90] * 12 + [1] * 2


def test_forest_enforces_min_rows_per_leaf(spark):
    market_expr = (
        "CASE WHEN id < 49 THEN 'too few' WHEN id < 99 THEN 'enough' ELSE 'stall' END"
    )
    target_expr = "CASE WHEN id < 49 THEN -90D WHEN id < 99 THEN 90D ELSE 0D END"
    df = make_synthetic_rows(
        spark, 5_000, market=market_expr, next_month_price=target_expr
    )
    settings = trees.ForestSettings(
        trees=1, inputs_per_split="all", least_rows_to_resample=10_000
    )
    predicted = to_pandas_by_line(trees.fit_forest(df, settings).predict(df))[PREDICTED]
    assert predicted[49] == 90 and predicted[0] == predicted[99] == pytest.approx(
        -90 * 49 / 4_950
    )


def test_wide_network_has_separate_weights_per_slot(spark):
    df = make_synthetic_rows(
        spark,
        60_000,
        market="'stall ' || id",
        next_month_price="double(id % 7)",
        price="double(id)",
    )
    split = TimeSplit.of(df)
    settings = network.NetworkSettings(stopping=training.EarlyStopping(1))
    model, _ = network.fit_network(df, split, settings)
    slot_weights = model.weights[0][FIRST_CATEGORY_SLOT:-1]
    assert (
        len(slot_weights) == split.train_rows + 5
        and slot_weights.any(axis=1).sum() == split.fit_rows + 5
    )
    with override_conf(spark, {training.MAX_SLOTS_CONF_KEY: "1000"}), pytest.raises(
        StallwatchError, match="48016 inputs"
    ):
        network.fit_network(df, split, settings, model.encoding)


def test_validation_targets_do_not_leak_into_boosted_trees(spark, small_dir):
    df, split = jobs.load_time_split(
        spark, shared.get_workspace(spark, small_dir).price_history()
    )
    zeroed_df = df.withColumn(
        TARGET, when(split.is_validation(), 0.0).otherwise(col(TARGET))
    )
    settings = trees.BoostingSettings(
        max_depth=2, stopping=training.EarlyStopping(most_steps=9, patience=3)
    )
    (original_model, original_curve), (zeroed_model, zeroed_curve) = (
        trees.fit_boosted_trees(input_df, split, settings)
        for input_df in (df, zeroed_df)
    )
    assert original_curve.best_step != zeroed_curve.best_step
    assert all(
        a == pytest.approx(b, rel=1e-12)
        for a, b in zip(original_curve.training, zeroed_curve.training)
    )
    for model, curve in (
        (original_model, original_curve),
        (zeroed_model, zeroed_curve),
    ):
        assert model.pipeline.stages[-1].treeWeights == [1.0] + [0.2] * (
            curve.best_step - 1
        )


def test_boosted_trees_and_network_have_separate_test_set_reports(
    spark, medium_dir, forest_results
):
    boosted_results = to_pandas_by_line(
        modelling.train_boosted_trees(spark, medium_dir)
    ).loc[forest_results.index]
    metrics = {
        row.model: row[1:5]
        for row in modelling.boosted_vs_baseline(spark, medium_dir).collect()
    }
    assert metrics["Boosted Trees"] == expected_metrics(
        boosted_results[ACTUAL], boosted_results[PREDICTED]
    )
    network_results = to_pandas_by_line(
        modelling.train_price_network(spark, medium_dir)
    ).loc[forest_results.index]
    assert_grid(
        modelling.network_actual_vs_predicted(spark, medium_dir), network_results
    )


def test_best_model_is_selected_published_and_saved(
    spark, medium_dir, forest_results, tmp_path
):
    workspace = shared.get_workspace(spark, medium_dir)
    report_path = str(tmp_path / "report")
    best_path = str(tmp_path / "best")
    paths = {
        evaluation.FOREST: workspace.forest(),
        evaluation.NETWORK: workspace.network(),
    }
    comparison = (
        jobs.select_model(spark, paths, report_path, best_path)
        .orderBy("rmse")
        .collect()
    )
    predicted = {
        name: to_pandas_by_line(jobs.read_test_results(spark, path))[PREDICTED]
        for name, path in paths.items()
    }
    predicted[evaluation.BASELINE] = forest_results.price
    assert {row.model: row[1:5] for row in comparison} == {
        name: expected_metrics(forest_results[ACTUAL], values)
        for name, values in predicted.items()
    }
    assert [row.is_best for row in comparison] == [True, False, False]
    best_predictions_df = published.read_table(spark, report_path, "predictions")
    assert to_pandas_by_line(best_predictions_df)[PREDICTED].equals(
        predicted[comparison[0].model]
    )
    reloaded_results = to_pandas_by_line(
        load_model(spark, best_path).predict(
            best_predictions_df.select("line_no", *FEATURES)
        )
    )
    np.testing.assert_allclose(
        reloaded_results[PREDICTED],
        predicted[next(row.model for row in comparison if row.model in paths)],
    )

    final_results = to_pandas_by_line(
        modelling.publish_final_predictions(spark, medium_dir)
    )
    assert set(final_results.model) == {comparison[0].model} and final_results[
        PREDICTED
    ].equals(predicted[comparison[0].model])
    jobs.select_model(
        spark, {evaluation.NETWORK: workspace.network()}, report_path, best_path
    )
    part_files = (tmp_path / "report" / "final_predictions" / "csv").rglob("*.csv")
    exported_results = pd.concat(
        pd.read_csv(part_file, float_precision="round_trip") for part_file in part_files
    )
    assert list(exported_results.columns) == list(final_results.columns[1:])
    assert sorted(exported_results[PREDICTED]) == sorted(
        to_pandas_by_line(jobs.final_predictions(spark, report_path))[PREDICTED]
    )


def test_backtest_is_empty_for_single_year(spark, small_dir, tmp_path):
    shared.read_ml_ready_rows(spark, small_dir).where("year = 2024").write.parquet(
        str(tmp_path / "rows")
    )
    assert jobs.backtest_forest(
        spark, str(tmp_path / "rows"), str(tmp_path / "report")
    )["predictions"].isEmpty()


def test_tuning_and_backtest_with_default_settings(spark, small_dir):
    df, split = jobs.load_time_split(
        spark, shared.get_workspace(spark, small_dir).price_history()
    )
    candidates = {
        row[:2]: row for row in modelling.forest_tuning(spark, small_dir).collect()
    }
    assert sorted(candidates) == [
        (num_trees, depth) for num_trees in (25, 100) for depth in (5, 10, 20)
    ]
    assert [key for key, row in candidates.items() if row.is_best] == [
        min(candidates, key=lambda key: (candidates[key].rmse, key))
    ]
    model = trees.fit_forest(
        df.where(split.is_fit()), trees.ForestSettings(trees=25, max_depth=5)
    )
    expected = to_pandas_by_line(model.predict(df.where(split.is_validation())))
    assert candidates[25, 5].mae == pytest.approx(
        (expected[TARGET] - expected[PREDICTED]).abs().mean()
    )

    backtest = to_pandas_by_line(modelling.forest_yearly_backtest(spark, small_dir))
    last_year = int(backtest.year.max())
    expected = to_pandas_by_line(
        trees.fit_forest(df.where(f"year < {last_year}")).predict(
            df.where(f"year = {last_year}")
        )
    )
    assert backtest.year.nunique() == 3
    np.testing.assert_allclose(
        backtest[backtest.year == last_year][PREDICTED], expected[PREDICTED]
    )


def test_time_split_breaks_date_ties_by_line_number(spark, as_if_huge):
    df = spark.range(103).selectExpr("-id * id AS line_no", "date'2020-01-15' AS date")
    split = TimeSplit.of(df)
    assert_same_rows(df.where(split.is_test()), df.orderBy(desc("line_no")).limit(21))
    assert_same_rows(df.where(split.is_fit()), df.orderBy("line_no").limit(65))


def test_forest_trained_on_one_row_predicts_its_target(spark, small_dir):
    df = shared.read_ml_ready_rows(spark, small_dir)
    row = df.first()
    model = trees.fit_forest(df.where(col("line_no") == row.line_no), SMALL_FOREST)
    assert model.predict(df).select(PREDICTED).distinct().collect() == [
        (pytest.approx(row[TARGET]),)
    ]


def test_training_on_empty_input_raises(spark, small_dir):
    with pytest.raises(NotEnoughRowsError):
        trees.fit_forest(shared.read_ml_ready_rows(spark, small_dir).where("price < 0"))
