"""Parse, filter and deduplicate raw price records into valid retail food prices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stallwatch.functions.numbers import all_not_null
from stallwatch.functions.parsing import parse_as, read_text
from stallwatch.schema import LINE_KEY, PRICE_FIELDS, SERIES_KEY

_PARSERS_PER_METHOD = 5


def cast_fields(
    df: DataFrame, field_types: Mapping[str, str] = PRICE_FIELDS
) -> DataFrame:
    """Cast the columns of `df` that appear in `field_types` to their types, without dropping rows.

    Select the columns you need before this step, as Spark does not prune columns through it.
    """
    return apply_parsers(
        df,
        {
            name: parse_as(name, field_types[name])
            for name in df.columns
            if name in field_types
        },
    )


def typed_view(df: DataFrame) -> DataFrame:
    """Like `cast_fields`, but as a plain projection: slower if all fields are used, but allows column pruning."""
    columns_to_cast = [name for name in df.columns if name in PRICE_FIELDS]
    return df.withColumns(
        {name: parse_as(name, PRICE_FIELDS[name]) for name in columns_to_cast}
    )


def apply_parsers(df: DataFrame, parsers: Mapping[str, Column]) -> DataFrame:
    """Replace each column named in `parsers` with its parsing expression.

    Parsers are applied in small batches: fused into one generated method, they would exceed the JVM's
    8,000-byte JIT compilation limit and take twice as long.
    """
    names = list(parsers)
    for start in range(0, len(names), _PARSERS_PER_METHOD):
        batch = {
            name: parsers[name] for name in names[start : start + _PARSERS_PER_METHOD]
        }
        df = (_with_optimizer_barrier(df) if start else df).withColumns(batch)
    return df


def is_unparseable(col_name: str) -> Column:
    """Check whether a raw field has a value that cannot be parsed as its type."""
    return (
        parse_as(col_name, PRICE_FIELDS[col_name]).isNull()
        & read_text(col_name).isNotNull()
    )


def is_retail() -> Column:
    """Check whether a row is a retail price. False if the price type is null."""
    return coalesce(col("pricetype").rlike(r"(?i)\Aretail\z"), lit(False))


def is_food() -> Column:
    """Check whether a row is a food price. True if the category is null."""
    return coalesce(~col("category").rlike(r"(?i)\Anon-food\z"), lit(True))


def is_valid_quote() -> Column:
    """Check whether a parsed row has a date and a positive price."""
    return all_not_null("date", "price") & (col("price") > 0)


def is_valid_retail_food_price() -> Column:
    """Check whether a parsed row is a valid retail food price."""
    return is_valid_quote() & is_retail() & is_food()


def has_series_key() -> Column:
    """Check whether both series key columns of a parsed row are non-null."""
    return all_not_null(*SERIES_KEY)


def filter_without_pushdown(parsed_df: DataFrame, condition: Column) -> DataFrame:
    """Filter newly parsed rows. A plain `where` would be pushed down below the parsing and evaluate it twice."""
    return _with_optimizer_barrier(parsed_df).filter(condition)


def deduplicate_lines(
    parsed_df: DataFrame, line_key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Deduplicate rows on all non-key columns, keeping the row with the lowest key.

    Uses an aggregate rather than a window, so that partial aggregation shrinks large groups before the shuffle.
    """
    grouped = parsed_df.groupBy(
        *(name for name in parsed_df.columns if name not in line_key)
    )
    if len(line_key) == 1:
        return grouped.agg(F.min(*line_key).alias(*line_key)).select(*parsed_df.columns)
    return (
        grouped.agg(F.min(struct(*line_key)).alias("_key"))
        .select("*", "_key.*")
        .select(*parsed_df.columns)
    )


def parse_valid_lines(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows and keep the valid retail food prices, including duplicates. Supports streaming DataFrames."""
    return filter_without_pushdown(cast_fields(raw_df), is_valid_retail_food_price())


def clean_rows(raw_df: DataFrame, line_key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return the valid retail food prices, parsed and deduplicated.

    Duplicates pass or fail the filters together, so filtering first gives the same result with a smaller shuffle.
    """
    return deduplicate_lines(
        parse_valid_lines(raw_df.select(*line_key, *PRICE_FIELDS)), line_key
    )


def _with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator, which stops Catalyst collapsing projections or pushing down filters."""
    return df.selectExpr("inline(array(struct(*)))")
