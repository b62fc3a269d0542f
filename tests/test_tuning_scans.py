"""Check that all forests in a hyperparameter tuning run score the input in a single pass."""

from stallwatch.ml import trees
from stallwatch.schema import PREDICTED
from tests.test_models import to_pandas_by_line, make_synthetic_rows
from tests.test_physical_plans import explain_plan, steps


def test_single_pass_scoring_matches_per_forest_predictions(spark, capsys):
    df = make_synthetic_rows(
        spark,
        600,
        price="double(id)",
        market="'stall ' || id % 5",
        next_month_price="id + 1D",
    )
    grid = [
        trees.ForestSettings(trees=num_trees, max_depth=depth)
        for num_trees, depth in ((1, 1), (4, 1), (4, 3))
    ]
    forests = trees.fit_forests(df, grid)
    combined_df = trees.predict_forests(forests, df, "each")
    assert steps(explain_plan(combined_df, capsys), "ArrowEvalPython") == 1
    expected = [
        tuple(to_pandas_by_line(forest.predict(df))[PREDICTED]) for forest in forests
    ]
    assert (
        list(zip(*to_pandas_by_line(combined_df)["each"])) == expected
        and len(set(expected)) == 3
    )
