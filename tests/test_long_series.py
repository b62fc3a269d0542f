"""Tests for what gets recomputed when a series is too long for a single task."""

from pyspark.sql.functions import col, raise_error, when

from stallwatch.operators import history
from stallwatch.operators.skew import HOT_KEY_SETTING
from stallwatch.schema import PRICE_FIELDS
from stallwatch.session import override_conf
from tests.comparing import assert_same_rows


def make_synthetic_lines(spark, num_rows, **column_exprs):
    """Build valid raw lines with unique prices. Other fields are constant unless overridden by SQL expressions over `id`."""
    defaults = dict.fromkeys(PRICE_FIELDS, "1") | {
        "date": "'2020-01-15'",
        "pricetype": "'Retail'",
        "price": "id + 1",
    }
    fields = (
        f"string({sql}) AS {name}" for name, sql in (defaults | column_exprs).items()
    )
    return spark.range(num_rows, numPartitions=1).selectExpr("id AS line_no", *fields)


def test_only_long_series_rows_are_cast_for_staging(spark):
    raw_df = make_synthetic_lines(
        spark,
        300,
        market_id="if(id < 30, array('7', ' 007', '7.0')[id % 3], string(id div 3))",
    )
    guarded_df = raw_df.withColumn(
        "unit", when(col("line_no") < 30, "1").otherwise(raise_error("a short series"))
    )
    with override_conf(spark, {HOT_KEY_SETTING: "8"}):
        history.price_history(guarded_df)
        skew_handled_df = history.price_history(raw_df)
    assert_same_rows(skew_handled_df, history.price_history(raw_df))
