"""Check predictions and dashboard panels against plain Python, using categorical values unseen in training."""

import math

import pandas as pd
import pytest

from stallwatch.errors import MissingInputError, StallwatchError
from stallwatch.functions import wording
from stallwatch.ml.evaluation import Baseline
from stallwatch.ml.store import load_model
from stallwatch.operators import scoring
from stallwatch.operators.dashboard import Dashboard, DashboardFilter
from stallwatch.plans import serving as jobs
from stallwatch.queries import shared
from stallwatch.schema import REQUEST_PRICE_COLUMNS, PREDICTED
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def serving(spark, awkward_dir, medium_dir):
    reference_path = shared.get_workspace(spark, awkward_dir).price_history()
    model_path = shared.get_workspace(spark, medium_dir).forest()
    return jobs.Serving.load(spark, reference_path, model_path)


@pytest.fixture(scope="module")
def requests(spark, awkward_dir):
    return shared.read_input_table(spark, awkward_dir, "prediction_requests")


def collect_predictions(spark, model, data, key_column):
    return dict(
        model.predict(spark.createDataFrame(data))
        .select(key_column, PREDICTED)
        .collect()
    )


def test_result_text_and_bar_labels_match_python_number_formatting(serving, requests):
    answers_df = serving.answers(requests)
    result_texts = {
        row.request_id: row.result_text
        for row in scoring.format_answers(answers_df).collect()
    }
    bars = sorted(scoring.build_comparison_bars(answers_df).collect())
    for row in answers_df.collect():
        request_bars = [bar[2:] for bar in bars if bar.request_id == row.request_id]
        if row.status != "scored":
            assert (result_texts[row.request_id], request_bars) == (
                wording.NO_HISTORY_MESSAGE if row.status == "no_history" else None,
                [],
            )
            continue
        current, previous, avg_3m, avg_6m = (
            row[name] for name in REQUEST_PRICE_COLUMNS
        )
        assert result_texts[row.request_id].split("\n\n") == [
            f"Predicted Next Month Retail Price: UGX {row[PREDICTED]:,.0f}",
            f"Commodity: {row.commodity}\nMarket: {row.market}\nCurrent Price: UGX {current:,.0f}\n"
            f"Previous Price: UGX {previous:,.0f}\n3-Month Average: UGX {avg_3m:,.0f}\n6-Month Average: UGX {avg_6m:,.0f}",
            f"The model predicts a price {row.direction} of UGX {abs(row.difference):,.0f}.",
        ]
        inputs = {
            "Previous Price": previous,
            "Current Price": current,
            "3-Month Avg": avg_3m,
            "6-Month Avg": avg_6m,
        }
        assert request_bars == [
            *(
                (label, price, price, f"{price:,.0f}")
                for label, price in inputs.items()
            ),
            ("Predicted Next Month", None, row[PREDICTED], f"{row[PREDICTED]:,.0f}"),
        ]


def test_answer_one_handles_no_change_missing_history_and_nan(serving):
    baseline = jobs.Serving(Baseline(), serving.reference)
    assert baseline.answer_one("Crop 0", "Old Mill", 5, 0, 5, 5).endswith(
        "\n\nThe model predicts no price change."
    )
    assert (
        baseline.answer_one("Crop 0", "Nowhere", 5, 5, 5, 5)
        == wording.NO_HISTORY_MESSAGE
    )
    with pytest.raises(StallwatchError, match="finite"):
        baseline.answer_one("Crop 0", "Old Mill", math.nan, 5, 5, 5)


def test_network_predictions_are_finite_for_extreme_inputs(
    spark, medium_dir, serving, requests
):
    network = load_model(spark, shared.get_workspace(spark, medium_dir).network())
    extreme_df = requests.replace(
        {1e15: 1.7e308, -1500.5: -1.7e308}, subset=list(REQUEST_PRICE_COLUMNS)
    )
    scored_rows = (
        jobs.Serving(network, serving.reference)
        .answers(extreme_df)
        .where("status = 'scored'")
        .collect()
    )
    assert scored_rows and all(math.isfinite(row[PREDICTED]) for row in scored_rows)


def test_stored_scores_and_totals_are_used_unless_stale(
    spark, awkward_dir, trained, serving, tmp_path
):
    reference_path = shared.get_workspace(spark, awkward_dir).price_history()
    path = str(tmp_path)
    jobs.publish_scored_reference(spark, reference_path, trained.forest(), path)
    assert (
        jobs.Serving.load(spark, reference_path, trained.network(), path).stored_scores
        is None
    )
    assert (
        jobs.Serving.load(
            spark, trained.price_history(), trained.forest(), path
        ).stored_scores
        is None
    )
    filters_df = shared.read_input_table(spark, awkward_dir, "dashboard_filters")
    panels_df = jobs.Serving.load(spark, reference_path, trained.forest(), path).panels(
        filters_df
    )
    expected = serving.panels(filters_df).toArrow()
    assert any(path in file for file in panels_df.inputFiles())
    assert_same_rows(panels_df, expected)

    jobs.publish_panel_totals(spark, reference_path, trained.forest(), f"{path}/totals")
    assert (
        jobs.Serving.load(
            spark, reference_path, trained.network(), totals_path=f"{path}/totals"
        ).stored_totals
        is None
    )
    panels_df = jobs.Serving.load(
        spark, reference_path, trained.forest(), totals_path=f"{path}/totals"
    ).panels(filters_df)
    assert all(
        f"{path}/totals" in file or "dashboard_filters" in file
        for file in panels_df.inputFiles()
    )
    assert_same_rows(panels_df, expected)


def test_panel_shows_message_when_all_rows_are_incomplete(spark, awkward_dir, serving):
    filters_df = shared.read_input_table(spark, awkward_dir, "dashboard_filters")
    panels_df = jobs.Serving(
        Baseline(), serving.reference.where("latitude IS NULL")
    ).panels(filters_df)
    items = {
        row.item for row in panels_df.where("panel = 'current_vs_predicted'").collect()
    }
    assert items == {wording.NO_COMPLETE_ROWS_MESSAGE, wording.NO_DATA_MESSAGE}


def test_filter_with_null_value_or_reversed_range_matches_no_rows(serving):
    assert (
        DashboardFilter().rows(serving.reference).count() == serving.reference.count()
    )
    for invalid_filter in (
        DashboardFilter(market=None),
        DashboardFilter(end_year=None),
        DashboardFilter(start_year=2020, end_year=2019),
        DashboardFilter(category="all"),
    ):
        assert invalid_filter.rows(serving.reference).isEmpty()


def test_missing_model_or_table_error_includes_path(spark, medium_dir, tmp_path):
    workspace = shared.get_workspace(spark, medium_dir)
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(
        MissingInputError, match=f"saved model not found at {missing_path}"
    ):
        jobs.Serving.load(spark, workspace.price_history(), missing_path)
    with pytest.raises(
        MissingInputError, match=f"reference table not found at {missing_path}"
    ):
        jobs.start_up(
            spark, missing_path, missing_path, missing_path, workspace.forest()
        )
