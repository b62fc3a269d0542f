import collections
import math
import statistics

import pytest
from pyspark.sql.functions import asc_nulls_last, col
from stallwatch.operators import cleaning, history
from stallwatch.schema import DERIVED_PRICES, PRICE_FIELDS
from tests.building import make_dirty_lines, line, raw_prices, make_series
from tests.comparing import assert_same_rows


def compute_expected_features(clean_rows):
    """Compute each line's position and derived prices by iterating over its series in plain Python."""
    groups = collections.defaultdict(list)
    expected = {}
    for row in sorted(clean_rows, key=lambda row: (row.date, row.line_no)):
        if row.commodity_id is not None and row.market_id is not None:
            groups[row.commodity_id, row.market_id].append(row)
    for rows in groups.values():
        prices = [row.price if math.isfinite(row.price) else None for row in rows]
        for i, (row, prev_price, price, next_price) in enumerate(
            zip(rows, [None, *prices], prices, [*prices[1:], None])
        ):
            change = price - prev_price if price and prev_price else None
            windows = (
                [value for value in prices[max(0, i + 1 - size) : i + 1] if value]
                for size in (3, 6)
            )
            means = [statistics.fmean(window) if window else None for window in windows]
            expected[row.line_no] = (
                i + 1,
                prev_price,
                change,
                None if change is None else change / prev_price,
                *means,
                next_price,
            )
    return expected


@pytest.mark.parametrize("hot_paths", [False, True])
def test_features_match_python_reference(spark, request, hot_paths):
    if hot_paths:
        request.getfixturevalue("as_if_huge")
    raw_df = raw_prices(spark, make_dirty_lines(1500, seed=1))
    actual = (
        history.price_history(raw_df)
        .select("line_no", "position", *DERIVED_PRICES)
        .collect()
    )
    expected = compute_expected_features(cleaning.clean_rows(raw_df).collect())
    assert len(actual) == len(expected) > 900
    for line_no, *features in actual:
        assert features == pytest.approx(expected[line_no])


def test_cleaning_keeps_first_occurrence_of_each_valid_retail_food_price(spark):
    cases = [
        (line(), True),
        (line(price=" 100.0 ", market="Old Mill\t", market_id="01"), False),
        (line(pricetype="RETAIL"), True),
        (line(pricetype="Wholesale"), False),
        (line(pricetype=None), False),
        (line(category=None), True),
        (line(category="N/A"), False),
        (line(category=" NON-Food"), False),
        (line(price="0"), False),
        (line(price="-inf"), False),
        (line(price="NaN"), False),
        (line(price="inf"), True),
        (line(date="2020"), False),
        (line(market_id=None), True),
        (line(latitude="0"), True),
        (line(latitude="-0.0"), False),
    ]
    clean_df = cleaning.clean_rows(raw_prices(spark, [row for row, _ in cases]))
    assert {row.line_no for row in clean_df.collect()} == {
        line_no for line_no, (_, should_keep) in enumerate(cases, 1) if should_keep
    }
    assert_same_rows(
        cleaning.clean_rows(
            clean_df.withColumns(
                {name: col(name).cast("string") for name in PRICE_FIELDS}
            )
        ),
        clean_df,
    )


def test_row_counts_per_series_in_both_profiles(spark):
    raw_df = raw_prices(
        spark,
        [
            row
            for size in (1, 2, 3, 6, 7, 9)
            for row in make_series([5] * size, market_id=str(size))
        ],
    )
    assert dict(
        history.select_model_ready(history.price_history(raw_df))
        .groupBy("market_id")
        .count()
        .collect()
    ) == {
        3: 1,
        6: 4,
        7: 5,
        9: 7,
    }
    assert dict(
        history.build_strict_model_ready(raw_df).groupBy("market_id").count().collect()
    ) == {7: 1, 9: 3}


def test_strict_profile_keeps_edge_case_prices_and_sorts_null_dates_last(spark):
    lines = [
        line(date=None, price="3"),
        line(date="NA", price="inf"),
        line(date="soon", price="99"),
    ]
    lines += make_series([1, 1, 1, 1, 0, 4, "-0.0", -2, 0, 0])
    rows = (
        history.build_strict_model_ready(raw_prices(spark, lines))
        .orderBy(asc_nulls_last("date"))
        .collect()
    )
    assert [(row.price, row.price_pct_change) for row in rows] == [
        (4, math.inf),
        (0, -1),
        (-2, -math.inf),
        (0, -1),
        (3, math.inf),
    ]
    assert (rows[-1].year, rows[-1].next_month_price) == (None, math.inf)
