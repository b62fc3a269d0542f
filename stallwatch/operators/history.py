"""Compute history features for each price series and build the model-ready table from them.

A series is one commodity in one market. Windows count records, not calendar months: the previous price comes from
the preceding record and the target from the following record, regardless of the time between them.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    month,
    quarter,
    signum,
    try_divide,
    when,
    year,
)

from stallwatch.functions.numbers import all_not_null, finite_or_null
from stallwatch.functions.parsing import parse_as
from stallwatch.operators import cleaning
from stallwatch.operators.ordered import with_bounded_window_columns
from stallwatch.schema import (
    DERIVED_PRICES,
    LINE_KEY,
    ML_READY_SCHEMA,
    PRICE_FIELDS,
    SERIES_KEY,
    TARGET,
)

# Window size of each moving average, in records up to and including the current one.
MOVING_AVERAGE_WINDOWS = {"price_3_month_avg": 3, "price_6_month_avg": 6}
ROWS_PRECEDING = max(MOVING_AVERAGE_WINDOWS.values()) - 1
ROWS_FOLLOWING = 1

PASSTHROUGH_FIELDS = tuple(name for name in PRICE_FIELDS if name in ML_READY_SCHEMA)
# Stored with the price history so that filtering for model-ready rows reads one flag instead of six price columns.
MODEL_READY_FLAG = "model_ready"
HISTORY_COLUMNS = (*ML_READY_SCHEMA, "next_date", MODEL_READY_FLAG)

# The window output is sorted by these keys. Putting the market first enables file skipping by market.
_SERIES_PARTITION_KEYS = ("market_id", "commodity_id")


def with_history_features(
    clean_df: DataFrame,
    line_key: Sequence[str] = LINE_KEY,
    skew_probe_df: DataFrame | None = None,
    get_rows_for_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the `position` within the series and the remaining `HISTORY_COLUMNS` to clean rows that have a series key.

    Infinite values are replaced with null; their rows keep their positions in the series.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_price": lag("price").over(window),
            **{
                name: finite_or_null(avg("price").over(window.rowsBetween(1 - size, 0)))
                for name, size in MOVING_AVERAGE_WINDOWS.items()
            },
            TARGET: lead("price").over(window),
            "next_date": lead("date").over(window),
        }

    def nullify_infinities(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: finite_or_null(col(name))
                for name, dtype in df.dtypes
                if dtype == "double"
            }
        )

    get_finite_rows_for_keys = get_rows_for_keys and (
        lambda keys_df: nullify_infinities(get_rows_for_keys(keys_df))
    )
    order_by = ["date", *line_key]
    reach = ROWS_PRECEDING + ROWS_FOLLOWING
    windowed_df = with_bounded_window_columns(
        nullify_infinities(clean_df),
        _SERIES_PARTITION_KEYS,
        order_by,
        build_window_columns,
        reach,
        skew_probe_df,
        get_finite_rows_for_keys,
    )
    price_change = col("price") - col("previous_price")
    return _with_derived_columns(
        windowed_df,
        price_change,
        finite_or_null(try_divide(price_change, "previous_price")),
    )


def parse_series_lines(
    lines_df: DataFrame, line_key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Cast raw lines and keep the valid ones that belong to a series, without deduplicating. Supports streaming."""
    typed_df = cleaning.cast_fields(lines_df.select(*line_key, *PRICE_FIELDS))
    return cleaning.filter_without_pushdown(
        typed_df, cleaning.is_valid_retail_food_price() & cleaning.has_series_key()
    )


def repartition_by_series(typed_df: DataFrame) -> DataFrame:
    """Repartition typed lines by series so that deduplication and history features need no further shuffle."""
    return typed_df.repartition(*_SERIES_PARTITION_KEYS)


def price_history(
    lines_df: DataFrame,
    line_key: Sequence[str] = LINE_KEY,
    skew_probe_df: DataFrame | None = None,
    one_shuffle: bool = False,
) -> DataFrame:
    """Clean raw lines and add history features to every price, including the first and last of each series.

    Skewed series are detected from the two ID columns of `lines_df`, or from `skew_probe_df` if that is cheaper to read.

    With `one_shuffle`, each non-skewed series is deduplicated and sorted in the same task. This doubles memory use,
    so it is meant for callers that limit task size. A very large group of duplicates makes its series a hot key,
    so it is still deduplicated first.
    """

    def clean_lines(raw_df: DataFrame, repartition: bool = False) -> DataFrame:
        typed_df = parse_series_lines(raw_df, line_key)
        return cleaning.deduplicate_lines(
            repartition_by_series(typed_df) if repartition else typed_df, line_key
        ).select(*line_key, *PASSTHROUGH_FIELDS)

    def get_rows_for_keys(keys_df: DataFrame) -> DataFrame:
        aliased_keys_df = keys_df.select(
            *(col(name).alias(f"_{name}") for name in SERIES_KEY)
        )
        join_conditions = [
            parse_as(name, PRICE_FIELDS[name]) == col(f"_{name}") for name in SERIES_KEY
        ]
        return clean_lines(
            lines_df.select(*line_key, *PRICE_FIELDS).join(
                broadcast(aliased_keys_df), join_conditions, "left_semi"
            )
        )

    skew_probe_df = (
        _select_series_keys(lines_df) if skew_probe_df is None else skew_probe_df
    )
    history_df = with_history_features(
        clean_lines(lines_df, one_shuffle), line_key, skew_probe_df, get_rows_for_keys
    )
    return history_df.select(*line_key, *HISTORY_COLUMNS, "position")


def has_derived_prices() -> Column:
    """Check whether a row has all six derived prices, which makes it model-ready."""
    return all_not_null(*DERIVED_PRICES)


def select_model_ready(
    history_df: DataFrame, line_key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Select the price history rows that can be used for model training."""
    return history_df.filter(MODEL_READY_FLAG).select(*line_key, *ML_READY_SCHEMA)


def build_strict_model_ready(
    lines_df: DataFrame, line_key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Build the model-ready table with minimal cleaning and strict history requirements.

    Duplicates, invalid prices and null dates (sorted last in their series) are kept, but a moving average requires
    a full window of finite prices. Lines with a non-null but unparseable date are dropped.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def average_full_window(size: int) -> Column:
            frame = window.rowsBetween(1 - size, 0)
            return when(
                count("_finite_price").over(frame) == size,
                avg("_finite_price").over(frame),
            )

        return {
            "previous_price": lag("price").over(window),
            **{
                name: average_full_window(size)
                for name, size in MOVING_AVERAGE_WINDOWS.items()
            },
            TARGET: lead("price").over(window),
        }

    source_df = lines_df.select(
        *line_key, *PASSTHROUGH_FIELDS, "pricetype", col("date").alias("_date_text")
    )
    typed_df = cleaning.cast_fields(source_df, {**PRICE_FIELDS, "_date_text": "string"})
    is_date_valid_or_missing = col("date").isNotNull() | col("_date_text").isNull()
    df = cleaning.filter_without_pushdown(
        typed_df,
        is_date_valid_or_missing
        & cleaning.is_retail()
        & cleaning.is_food()
        & cleaning.has_series_key(),
    )
    df = df.select(
        *line_key,
        *PASSTHROUGH_FIELDS,
        finite_or_null(col("price")).alias("_finite_price"),
    )
    order_by = [col("date").asc_nulls_last(), *line_key]
    df = with_bounded_window_columns(
        df,
        _SERIES_PARTITION_KEYS,
        order_by,
        build_window_columns,
        ROWS_PRECEDING + ROWS_FOLLOWING,
        _select_series_keys(lines_df),
    )

    price_change = col("price") - col("previous_price")
    pct_change_from_zero = when(price_change != 0, signum(price_change) * math.inf)
    pct_change = coalesce(
        try_divide(price_change, "previous_price"), pct_change_from_zero
    )
    return select_model_ready(
        _with_derived_columns(df, price_change, pct_change), line_key
    )


def _with_derived_columns(
    df: DataFrame, price_change: Column, pct_change: Column
) -> DataFrame:
    calendar_cols = {
        "year": year("date"),
        "month": month("date"),
        "quarter": quarter("date"),
    }
    df = df.withColumns(
        {**calendar_cols, "price_change": price_change, "price_pct_change": pct_change}
    )
    return df.withColumn(MODEL_READY_FLAG, has_derived_prices())


def _select_series_keys(lines_df: DataFrame) -> DataFrame:
    """Select each line's series key, so that skew detection reads only two columns."""
    return cleaning.cast_fields(lines_df.select(*SERIES_KEY))
