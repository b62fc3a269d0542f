import numpy as np
import pyarrow as pa
import pytest

from stallwatch.operators import statistics
from stallwatch.operators.dashboard import Dashboard
from stallwatch.queries.exploration import (
    approx_summary_quantiles,
    price_scatter_sample,
)
from tests import building


@pytest.mark.parametrize(
    "values", [[0.0, 1.0, 2.0, 50.0, 99.9, 100.0], [7.0, 7.0], [-3.5]]
)
def test_histogram_matches_numpy(spark, values):
    bins = (
        statistics.histogram(
            spark.createDataFrame(pa.table({"x": [*values, None]})), "x"
        )
        .orderBy("bin")
        .collect()
    )
    counts, edges = np.histogram(values, 50)
    assert [row.records for row in bins] == counts.tolist()
    assert [bins[0].lower_edge, *(row.upper_edge for row in bins)] == pytest.approx(
        edges
    )


def test_correlations_are_scale_invariant_and_null_for_constant_columns(spark):
    x, y = np.random.default_rng(1).normal(size=(2, 50))
    df = spark.createDataFrame(
        pa.table({"huge": x * 1e200, "tiny": (x + y) * 1e-200, "constant": [0.1] * 50})
    )
    actual = {
        (a, b): value
        for a, b, value in statistics.correlation_matrix(df, df.columns).collect()
    }
    assert (
        actual["huge", "tiny"]
        == actual["tiny", "huge"]
        == pytest.approx(np.corrcoef(x, x + y)[0, 1])
    )
    assert actual["huge", "huge"] == 1
    assert {value for pair, value in actual.items() if "constant" in pair} == {None}


def test_correlations_use_pairwise_complete_rows(spark):
    null, inf = None, float("inf")
    table = pa.table(
        {
            "full": [1.0, 2, 4, 3, 7, 5],
            "early": [2.0, 1, 5, null, null, inf],
            "late": [null, null, null, 1.0, 9, 2],
            "flat_early": [0.1, 0.1, 0.1, 8, null, 3],
        }
    )
    expected = table.to_pandas().corr()
    for a, b, value in statistics.correlation_matrix(
        spark.createDataFrame(table), table.column_names
    ).collect():
        assert value == (
            None if np.isnan(expected[a][b]) else pytest.approx(expected[a][b])
        )


def test_approximate_distinct_counts_are_within_five_percent(spark):
    df = spark.range(300_000).selectExpr(
        "'roots' AS category",
        "'Crop ' || id % 3000 AS commodity",
        "'stall ' || id % 120000 AS market",
        "int(2018 + id div 100000) AS year",
        "make_date(year, 1, 15) AS date",
        "1D AS price",
    )
    base_filter = dict.fromkeys(["category", "commodity", "market"], "All") | {
        "start_year": 2018
    }
    filters = [
        {"filter_id": year, "end_year": year, **base_filter} for year in (2018, 2020)
    ]
    estimates_df = Dashboard(
        building.table(spark, "dashboard_filters", filters)
    ).approximate_kpis(df)
    actual = [
        count
        for row in estimates_df.orderBy("filter_id").collect()
        for count in (row.markets, row.commodities)
    ]
    assert actual == pytest.approx([100_000, 3000, 120_000, 3000], rel=0.05)
