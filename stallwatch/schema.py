"""Table schemas: column names and types, in column order."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from stallwatch.errors import ColumnError

# The 16 fields of a price record, with their types after parsing.
PRICE_FIELDS = {
    "date": "date",
    "admin1": "string",
    "admin2": "string",
    "market": "string",
    "market_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "category": "string",
    "commodity": "string",
    "commodity_id": "bigint",
    "unit": "string",
    "priceflag": "string",
    "pricetype": "string",
    "currency": "string",
    "price": "double",
    "usdprice": "double",
}
OPTIONAL_FIELDS = ("priceflag", "currency", "usdprice")
REQUIRED_FIELDS = tuple(name for name in PRICE_FIELDS if name not in OPTIONAL_FIELDS)

SERIES_KEY = ("commodity_id", "market_id")
LINE_KEY = ("line_no",)
RECORD_KEY = ("file_id", "record_no")

TARGET = "next_month_price"
ACTUAL = "actual_next_month_price"
PREDICTED = "predicted_next_month_price"

DERIVED_PRICES = (
    "previous_price",
    "price_change",
    "price_pct_change",
    "price_3_month_avg",
    "price_6_month_avg",
    TARGET,
)
PRICE_COLUMNS = ("price", *DERIVED_PRICES)

ML_READY_SCHEMA = {
    "date": "date",
    "year": "int",
    "month": "int",
    "quarter": "int",
    **{
        name: dtype
        for name, dtype in PRICE_FIELDS.items()
        if name not in ("date", "pricetype", *OPTIONAL_FIELDS)
    },
    **dict.fromkeys(DERIVED_PRICES, "double"),
}
# Schema of the lookup table used by the dashboard and the prediction form.
REFERENCE_SCHEMA = {
    name: dtype
    for name, dtype in ML_READY_SCHEMA.items()
    if name not in (*SERIES_KEY, TARGET)
}

FEATURES = tuple(name for name in REFERENCE_SCHEMA if name != "date")
NUMERIC_FEATURES = tuple(name for name in FEATURES if ML_READY_SCHEMA[name] != "string")
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if ML_READY_SCHEMA[name] == "string"
)

REQUEST_PRICE_COLUMNS = (
    "current_price",
    "previous_price",
    "price_3_month_avg",
    "price_6_month_avg",
)

_UNTYPED_FIELDS = dict.fromkeys(PRICE_FIELDS, "string")
INPUT_TABLES = {
    "raw_prices": {
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
        **_UNTYPED_FIELDS,
    },
    "price_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    "price_revisions": {
        "revision_id": "bigint",
        "line_no": "bigint",
        "revised_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **_UNTYPED_FIELDS,
    },
    "prediction_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "commodity": "string",
        "market": "string",
        **dict.fromkeys(REQUEST_PRICE_COLUMNS, "double"),
    },
    "dashboard_filters": {
        "filter_id": "bigint",
        "requested_at": "timestamp_ntz",
        "category": "string",
        "commodity": "string",
        "market": "string",
        "start_year": "int",
        "end_year": "int",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def standardise_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names and replace each remaining space with an underscore."""
    names = ["_".join(name.strip().lower().split(" ")) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ColumnError(f"columns occur more than once: {', '.join(duplicates)}")
    return df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> DataFrame:
    """Return `df`, or raise `ColumnError` listing all missing required columns. Does not trigger a Spark job."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ColumnError(f"{label} lacks required columns: {', '.join(missing)}")
    return df
