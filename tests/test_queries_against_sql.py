"""Check that each query with a SQL equivalent returns exactly the same result as its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from stallwatch.queries import (
    exploration,
    modelling,
    sql,
)
from stallwatch.session import override_conf
from tests import building
from tests.comparing import assert_same_rows, run_reference_sql
from tests.conftest import LARGE_SCALE_SETTINGS

QUERIES = {
    name: query
    for module in (
        exploration,
        modelling,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in sql.names() and inspect.getmodule(query) is module
}
SCALE_DEPENDENT_QUERIES = (
    "high_price_outliers",
    "feature_vectors",
)
EMPTY_INPUT_QUERIES = (
    "ml_ready_column_info",
    "price_histogram",
    "price_vs_next_density",
    "high_price_outliers",
    "time_split_summary",
    "feature_vectors",
    "baseline_metrics",
)
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def run_selected(request, spark, data_dir):
    """Run the queries for the selected tests that use this fixture, concurrently to reduce test time."""

    def collect_rows_and_plan(name):
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(collect_rows_and_plan, name) for name in names}


def check_query_outcome(futures, name, data_dir):
    rows, plan = futures[name].result()
    assert_same_rows(rows, run_reference_sql(name, data_dir))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def barren_dir(tmp_path_factory):
    """Return a directory of inputs that produce no model-ready rows."""
    match_all_filter = {
        "filter_id": 1,
        "requested_at": building.START_TIME,
        "start_year": 2000,
        "end_year": 2030,
    }
    match_all_filter |= dict.fromkeys(["category", "commodity", "market"], "All")
    lines = building.with_line_metadata(building.make_series([1, 2]))
    return building.write_inputs(
        tmp_path_factory.mktemp("barren"),
        raw_prices=lines,
        dashboard_filters=[match_all_filter],
    )


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    return run_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def huge_outcomes(request, spark, awkward_dir):
    with override_conf(spark, LARGE_SCALE_SETTINGS):
        return run_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, medium_dir):
    return run_selected(request, spark, medium_dir)


@pytest.fixture(scope="module")
def barren_outcomes(request, spark, barren_dir):
    return run_selected(request, spark, barren_dir)


@pytest.mark.parametrize(
    ("query", "size", "figure"),
    [
        (exploration.ml_ready_summary_stats, 14, "p50"),
        (exploration.price_correlation_matrix, 49, "correlation"),
        (exploration.approx_summary_quantiles, 21, "value"),
        (modelling.scaler_statistics, 12, "scale"),
    ],
)
def test_fixed_size_results_keep_row_count_on_empty_input(
    spark, barren_dir, query, size, figure
):
    assert [row[figure] for row in query(spark, barren_dir).collect()] == [None] * size
