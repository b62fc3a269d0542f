"""Model scoring for prediction form requests, the reference table and the latest price quotes."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    row_number,
    try_divide,
    when,
)

from stallwatch.functions import wording
from stallwatch.functions.numbers import all_finite, all_not_null
from stallwatch.operators.skew import lookup_join
from stallwatch.schema import (
    REQUEST_PRICE_COLUMNS,
    FEATURES,
    NUMERIC_FEATURES,
    PREDICTED,
    SERIES_KEY,
    require_columns,
)

LOOKUP_KEYS = ("commodity", "market")
# Columns joined onto a request from the latest record for its commodity and market.
LOOKUP_COLUMNS = (
    "year",
    "month",
    "quarter",
    "admin1",
    "admin2",
    "latitude",
    "longitude",
    "category",
    "unit",
)
ANSWER_COLUMNS = (
    "request_id",
    *LOOKUP_KEYS,
    "current_price",
    "status",
    PREDICTED,
    "difference",
    "direction",
)


class Predictor(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted next price, computed from the 17 features. Any feature may be null."""


def get_latest_records(reference_df: DataFrame) -> DataFrame:
    """Return the latest record for each (commodity, market) name pair.

    Spark also applies the rank limit before the shuffle, so each task shuffles only one row per pair.
    """
    latest_first_window = Window.partitionBy(*LOOKUP_KEYS).orderBy(
        desc("date"), desc("line_no")
    )
    valid_df = reference_df.filter(all_not_null(*LOOKUP_KEYS)).select(
        *LOOKUP_KEYS, "line_no", "date", *LOOKUP_COLUMNS, "price"
    )
    return (
        valid_df.withColumn("_rank", row_number().over(latest_first_window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def match_requests(requests_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add `status` and the 17 features. `latest_df` is stored `get_latest_records` output."""
    lookup_df = latest_df.select(
        *LOOKUP_KEYS, *LOOKUP_COLUMNS, lit(True).alias("_known")
    )
    deduplicated_df = requests_df.select(
        "request_id", *LOOKUP_KEYS, *REQUEST_PRICE_COLUMNS
    ).dropDuplicates(["request_id"])
    status = when(col("_known").isNull(), "no_history").when(
        all_finite(*REQUEST_PRICE_COLUMNS), "scored"
    )
    change = col("current_price") - col("previous_price")
    # Unlike stored prices, user-entered prices can be zero. In that case the form reports zero relative change.
    pct_change = when(col("previous_price") == 0, 0.0).otherwise(
        try_divide(change, "previous_price")
    )
    derived_columns = {
        "price": col("current_price"),
        "price_change": change,
        "price_pct_change": pct_change,
    }
    matched_df = lookup_join(deduplicated_df, lookup_df, LOOKUP_KEYS, "left")
    return matched_df.withColumns(
        {"status": status.otherwise("invalid"), **derived_columns}
    ).drop("_known")


def _has_status(status: str) -> Column:
    return col("status") == status


def select_request_features(matched_df: DataFrame) -> DataFrame:
    """Select the model features of the requests that can be scored."""
    return matched_df.filter(_has_status("scored")).select("request_id", *FEATURES)


def get_unmatched_requests(matched_df: DataFrame) -> DataFrame:
    """Return the requests that have no price history, with a user-facing message."""
    message = lit(wording.NO_HISTORY_MESSAGE).alias("message")
    return matched_df.filter(_has_status("no_history")).select(
        "request_id", *LOOKUP_KEYS, message
    )


def score_requests(matched_df: DataFrame, model: Predictor) -> DataFrame:
    """Add the prediction, its difference from the current price and the direction; null for unscored requests."""
    prediction = when(_has_status("scored"), col(PREDICTED))
    difference = prediction - col("current_price")
    result_columns = {
        PREDICTED: prediction,
        "difference": difference,
        "direction": wording.direction(difference),
    }
    return model.predict(matched_df).withColumns(result_columns)


def format_answers(scored_df: DataFrame) -> DataFrame:
    """Format the user-facing result text for each request. The text is null for requests with an invalid price."""
    change_text = when(
        col("difference") == 0, wording.NO_PRICE_CHANGE_MESSAGE
    ).otherwise(
        format_string(
            wording.PRICE_CHANGE_TEMPLATE,
            "direction",
            wording.format_integer(F.abs("difference")),
        )
    )
    input_prices = map(wording.format_integer, REQUEST_PRICE_COLUMNS)
    prediction_text = format_string(
        wording.PREDICTION_TEMPLATE,
        wording.format_integer(PREDICTED),
        *LOOKUP_KEYS,
        *input_prices,
        change_text,
    )
    result_text = when(_has_status("scored"), prediction_text).when(
        _has_status("no_history"), wording.NO_HISTORY_MESSAGE
    )
    return scored_df.select(
        "request_id", "status", PREDICTED, result_text.alias("result_text")
    )


def build_comparison_bars(scored_df: DataFrame) -> DataFrame:
    """Unpivot each scored request into five labelled chart bars: the four input prices and the prediction."""
    input_bars = [
        f"'{label}', {name}, {name}"
        for label, name in wording.INPUT_BAR_COLUMNS.items()
    ]
    bars = [*input_bars, f"'{wording.PREDICTED_BAR_LABEL}', double(NULL), {PREDICTED}"]
    stack_args = ", ".join(f"{position}, {bar}" for position, bar in enumerate(bars, 1))
    return (
        scored_df.filter(_has_status("scored"))
        .selectExpr(
            "request_id",
            f"stack({len(bars)}, {stack_args}) AS (position, price_type, entered_price, price)",
        )
        .withColumn("price_label", wording.format_integer("price"))
    )


def has_all_features() -> Column:
    """Return a predicate that is true when none of the 17 features is null or non-finite."""
    return all_not_null(*FEATURES) & all_finite(*NUMERIC_FEATURES)


def score_complete_rows(reference_df: DataFrame, model: Predictor) -> DataFrame:
    """Filter the reference table to rows with complete features and score them."""
    return model.predict(
        require_columns(reference_df, FEATURES, "the reference table").filter(
            has_all_features()
        )
    )


def score_where_complete(reference_df: DataFrame, model: Predictor) -> DataFrame:
    """Return all reference rows with a prediction column, which is null where features are incomplete."""
    return model.predict(reference_df).withColumn(
        PREDICTED, when(has_all_features(), col(PREDICTED))
    )


def forecast_series(history_df: DataFrame, model: Predictor) -> DataFrame:
    """Forecast the next price of every series whose latest quote has both a price and a previous price."""
    latest_df = history_df.filter(
        col("next_date").isNull() & all_not_null("price", "previous_price")
    )
    direction = wording.direction(col(PREDICTED) - col("price")).alias("direction")
    return model.predict(latest_df).select(
        *SERIES_KEY, "line_no", "date", *LOOKUP_KEYS, "price", PREDICTED, direction
    )
