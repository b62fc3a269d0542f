"""Tests for the single-shuffle price history, which deduplicates and sorts each series in the same task."""

from stallwatch.operators import history
from stallwatch.queries import shared
from tests.comparing import assert_same_rows
from tests.test_physical_plans import explain_plan, steps


def test_single_shuffle_produces_same_history(spark, awkward_dir, capsys):
    raw_df = shared.read_input_table(spark, awkward_dir)
    single_shuffle_df = history.price_history(raw_df, one_shuffle=True)
    plan = explain_plan(single_shuffle_df, capsys)
    assert [steps(plan, name) for name in ("Exchange", "Sort", "Window")] == [1, 1, 1]
    assert_same_rows(single_shuffle_df, history.price_history(raw_df))


def test_long_series_are_filtered_out_before_repartitioning_by_series(
    spark, awkward_dir, as_if_huge, capsys
):
    plan = explain_plan(
        history.price_history(
            shared.read_input_table(spark, awkward_dir), one_shuffle=True
        ),
        capsys,
        "simple",
    )
    assert plan.index("REPARTITION_BY_COL") < plan.index("LeftAnti")
