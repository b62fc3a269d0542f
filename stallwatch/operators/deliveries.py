"""Parse CSV files delivered by market offices. Each input row holds one file with its own header.

Spark's CSV reader applies one header to all files. This module validates each file's header and maps its fields
by name, so a reordered, incomplete or malformed file does not affect the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    btrim,
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    replace,
    size,
    transform,
    when,
)

from stallwatch.functions.parsing import WHITESPACE
from stallwatch.operators import cleaning
from stallwatch.schema import PRICE_FIELDS, RECORD_KEY, REQUIRED_FIELDS

ACCEPTED = "accepted"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# A record ends at the next unquoted line break. A quote opens a quoted field only at the start of a field.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"
_STRIP_BOM_SQL = "if(startswith(content, '\ufeff'), substring(content, 2), content)"


def _parse_fields(record_col: str) -> Column:
    """Split the CSV record in `record_col` into an array of unquoted fields."""
    return expr(f"""
        CASE WHEN contains({record_col}, '"')
             THEN transform(regexp_extract_all(',' || {record_col}, r'{_FIELD_AFTER_COMMA_PATTERN}', 1),
                            f -> if(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f))
             ELSE split({record_col}, ',') END""")


def _header_contains(name: str) -> Column:
    return array_contains("names", name)


def with_header_status(files_df: DataFrame) -> DataFrame:
    """Add each file's normalized column `names`, its `missing` required columns and its validation `status`."""

    def normalize_name(name: Column) -> Column:
        return replace(lower(btrim(name, lit(WHITESPACE))), lit(" "), lit("_"))

    column_names = when(
        col("_header") != "", transform(_parse_fields("_header"), normalize_name)
    ).otherwise(array())
    status = (
        when(size("names") == 0, "empty")
        .when(size(array_distinct("names")) < size("names"), "repeated_column")
        .when(size("missing") > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    return (
        files_df.withColumn(
            "_header",
            expr(f"regexp_extract({_STRIP_BOM_SQL}, r'{_RECORD_PATTERN}', 0)"),
        )
        .withColumn("names", explode(array(column_names)))
        .withColumn("missing", array_except(lit(list(REQUIRED_FIELDS)), "names"))
        .withColumn("status", status)
        .drop("_header")
    )


def build_header_report(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its status, column names and missing required columns, omitting its content."""
    return with_header_status(files_df).select(
        *(name for name in files_df.columns if name != "content"),
        "status",
        array_join("names", ",").alias("column_names"),
        array_join("missing", ",").alias("missing_columns"),
    )


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the header report for files that fail header validation."""
    return build_header_report(files_df).filter(col("status") != ACCEPTED)


def parse_accepted_records(files_df: DataFrame) -> DataFrame:
    """Parse the data records of accepted files. Split the result with `get_loaded_records` and `get_overlong_records`."""
    return _parse_records(
        with_header_status(files_df).filter(col("status") == ACCEPTED)
    )


def get_loaded_records(records_df: DataFrame) -> DataFrame:
    """Return the records with no more fields than their header, as raw lines."""
    return records_df.filter(col("overlong_text").isNull()).drop("overlong_text")


def get_overlong_records(records_df: DataFrame) -> DataFrame:
    """Return the original text and rejection reason for records with more fields than their header."""
    return records_df.filter(col("overlong_text").isNotNull()).select(
        *RECORD_KEY,
        lit("more_fields_than_header").alias("reason"),
        col("overlong_text").alias("record"),
    )


def build_load_audit(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return one row per file with its header report and counts of loaded, overlong and usable records."""
    fits_header = col("overlong_text").isNull()
    count_conditions = {
        "loaded_records": fits_header,
        "overlong_records": ~fits_header,
        "usable_records": fits_header & cleaning.is_valid_retail_food_price(),
    }
    typed_df = cleaning.cast_fields(
        records_df.select(
            "file_id", "overlong_text", "date", "category", "pricetype", "price"
        )
    )
    counts_df = typed_df.groupBy("file_id").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    return (
        build_header_report(files_df)
        .join(counts_df, "file_id", "left")
        .fillna(0, subset=list(count_conditions))
    )


def clean_each_file(files_df: DataFrame) -> DataFrame:
    """Clean each file with date and price columns independently, skipping filters on columns the file lacks."""
    readable_df = with_header_status(files_df).filter(
        (col("status") != "repeated_column")
        & _header_contains("date")
        & _header_contains("price")
    )
    filter_flags = {
        "retail_checked": _header_contains("pricetype"),
        "food_checked": _header_contains("category"),
    }
    typed_df = cleaning.cast_fields(
        get_loaded_records(
            _parse_records(readable_df.withColumns(filter_flags), *filter_flags)
        )
    )
    is_valid = (
        cleaning.is_valid_quote()
        & (cleaning.is_retail() | ~col("retail_checked"))
        & cleaning.is_food()
    )
    return cleaning.deduplicate_lines(
        cleaning.filter_without_pushdown(typed_df, is_valid), ["record_no"]
    )


def _parse_records(
    files_with_header_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Split files into numbered records and map fields to columns by header name.

    File sizes differ by orders of magnitude, so records are repartitioned evenly before the expensive steps.
    """
    field_positions_sql = ", ".join(
        f"nullif(int(array_position(names, '{name}')), 0)" for name in PRICE_FIELDS
    )
    raw_records = expr(f"regexp_extract_all({_STRIP_BOM_SQL}, r'{_RECORD_PATTERN}', 0)")
    return (
        files_with_header_df.withColumns(
            {"width": size("names"), "places": expr(f"array({field_positions_sql})")}
        )
        .select(
            "file_id",
            "width",
            "places",
            *passthrough_cols,
            posexplode(raw_records).alias("record_no", "text"),
        )
        .filter(col("record_no") > 0)
        .repartition(*RECORD_KEY)
        .withColumn("fields", explode(array(_parse_fields("text"))))
        .selectExpr(
            "file_id",
            "bigint(record_no) AS record_no",
            *(
                f"nullif(try_element_at(fields, places[{index}]), '') AS {name}"
                for index, name in enumerate(PRICE_FIELDS)
            ),
            "if(size(fields) > width, text, NULL) AS overlong_text",
            *passthrough_cols,
        )
    )
