"""User-facing text and number formatting for the dashboard and the prediction form."""

from pyspark.sql import Column
from pyspark.sql.functions import format_number, when

# Labels and message templates for the dashboard and the form.
CURRENCY = "UGX"
ALL = "All"
NO_DATA_MESSAGE = "No data available for selected filters"
NO_COMPLETE_ROWS_MESSAGE = "No complete rows available for prediction after filtering"
NO_HISTORY_MESSAGE = (
    "No historical data found for this commodity and market combination."
)
PRICE_CHANGE_TEMPLATE = f"The model predicts a price %s of {CURRENCY} %s."
NO_PRICE_CHANGE_MESSAGE = "The model predicts no price change."
PREDICTION_TEMPLATE = f"""\
Predicted Next Month Retail Price: {CURRENCY} %s

Commodity: %s
Market: %s
Current Price: {CURRENCY} %s
Previous Price: {CURRENCY} %s
3-Month Average: {CURRENCY} %s
6-Month Average: {CURRENCY} %s

%s"""
INPUT_BAR_COLUMNS = {
    "Previous Price": "previous_price",
    "Current Price": "current_price",
    "3-Month Avg": "price_3_month_avg",
    "6-Month Avg": "price_6_month_avg",
}
PREDICTED_BAR_LABEL = "Predicted Next Month"


def format_integer(number: Column | str) -> Column:
    """Format a number as an integer with thousands separators, rounding half to even."""
    return format_number(number, 0)


def direction(difference: Column) -> Column:
    """Label a price difference as an increase, a decrease or no change. Null stays null."""
    return (
        when(difference > 0, "increase")
        .when(difference < 0, "decrease")
        .when(difference == 0, "no change")
    )
