"""Readers for the input and prepared tables. Each validates that the table exists and has the required columns."""

import itertools
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallwatch.functions.numbers import all_not_null
from stallwatch.operators import cleaning, history
from stallwatch.operators.ordered import with_row_number
from stallwatch.schema import (
    INPUT_TABLES,
    ML_READY_SCHEMA,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    RECORD_KEY,
    REFERENCE_SCHEMA,
    REQUIRED_FIELDS,
    require_columns,
    standardise_names,
)
from stallwatch.sources import csv_files, files, published
from stallwatch.sources.keyed_table import KeyedTable


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is, or recursively contains, a CSV file (possibly compressed). Assume Parquet if not."""
    names = map(
        str.lower,
        itertools.chain(
            [path.rstrip("/").rpartition("/")[2]],
            files.iter_names_recursive(spark, path),
        ),
    )
    return ".csv" in next(
        (name for name in names if ".csv" in name or name.endswith(".parquet")), ""
    )


def read_stored(
    spark: SparkSession, path: str, description: str = "table", **csv_options: Any
) -> DataFrame:
    """Read a published or unversioned table with standardised column names. Options are passed to `read_csv`."""
    version = published.get_latest_version(spark, path)
    if version and "keys" in version.notes:
        return KeyedTable(spark, path, version.notes["keys"]).read()
    data_path = (
        version.content if version else published.resolve_path(spark, path, description)
    )
    if is_csv(spark, data_path):
        return csv_files.read_csv(spark, path, **csv_options)
    return standardise_names(spark.read.parquet(data_path))


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read one of the five input tables, selecting and casting columns to match its declared schema."""
    schema = INPUT_TABLES[table_name]
    df = require_columns(read_stored(spark, path, table_name), schema, table_name)
    return df.selectExpr(
        *(
            f"TRY_CAST({column} AS {dtype}) AS {column}"
            for column, dtype in schema.items()
        )
    )


def read_price_lines(
    spark: SparkSession,
    path: str,
    number_lines: bool = True,
    multi_line: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Read a raw export as `line_no`, `received_at` (if present) and the 16 fields as strings (null if missing).

    The export is either a table with its own `line_no`, such as a revised copy, or a CSV with a header, whose
    lines can be numbered in file order. See `read_csv` for `multi_line` and `as_price_lines` for `lenient`.
    """
    raw_df = read_stored(
        spark, path, "price source", numbered=number_lines, multi_line=multi_line
    )
    return as_price_lines(raw_df, lenient)


def as_price_lines(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Validate and cast export columns and drop withdrawn rows. If `lenient`, a missing `pricetype` means retail."""
    if lenient and "pricetype" not in df.columns:
        df = df.withColumn("pricetype", lit("retail"))
    if ("withdrawn", "boolean") in df.dtypes:
        df = df.filter("withdrawn IS NOT TRUE")
    require_columns(df, [*REQUIRED_FIELDS, "line_no"], "the price source")
    field_exprs = (
        f"string({name if name in df.columns else 'NULL'}) AS {name}"
        for name in PRICE_FIELDS
    )
    optional_columns = [name for name in df.columns if name == "received_at"]
    return df.selectExpr("bigint(line_no) AS line_no", *optional_columns, *field_exprs)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files from a folder of CSV files or from a table with one file per row."""
    if is_csv(spark, path):
        return csv_files.read_delivery_folder(spark, path)
    return read_input(spark, path, "price_files")


def read_price_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored history of all cleaned prices."""
    columns = ["line_no", *history.HISTORY_COLUMNS]
    return require_columns(
        read_stored(spark, path, "price history"), columns, "the price history"
    )


def read_model_ready(spark: SparkSession, path: str) -> DataFrame:
    """Read model-ready rows from a stored price history or CSV table, with a `line_no`; see `_read_with_line_key`."""
    df = _read_with_line_key(spark, path, "model-ready table", ML_READY_SCHEMA)
    return _filter_prepared_rows(df, "date", *PRICE_COLUMNS).select(
        "line_no", *ML_READY_SCHEMA
    )


def read_reference(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read reference rows from a stored price history or CSV export, dropping those without a date, year or price.

    If `numbered`, include a `line_no` column; see `_read_with_line_key`.
    """
    if numbered:
        df = _read_with_line_key(spark, path, "reference table", REFERENCE_SCHEMA)
        columns = ["line_no", *REFERENCE_SCHEMA]
    else:
        df = read_stored(spark, path, "reference table", types=REFERENCE_SCHEMA)
        columns = list(REFERENCE_SCHEMA)
    require_columns(df, columns, "the reference table")
    return _filter_prepared_rows(
        df, "date", "year", "price", parsing=not numbered
    ).select(*columns)


def _read_with_line_key(
    spark: SparkSession, path: str, description: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a prepared table with a deterministic `line_no` that is independent of the storage layout.

    For CSV written by this library, read the Parquet copy published with it. Other tables that lack the column are
    numbered by sorting on their values.
    """
    version = csv_files.get_published_csv_version(spark, path)
    parquet_path = version and version.notes["keyed_rows"]
    data_path = (
        parquet_path if parquet_path and files.exists(spark, parquet_path) else path
    )
    df = read_stored(
        spark, data_path, description, types={"line_no": "bigint", **schema}
    )
    require_columns(df, schema, f"the {description}")
    if "line_no" in df.columns:
        return df
    sort_columns = [name for name in (*RECORD_KEY, *schema) if name in df.columns]
    return with_row_number(df, [], sort_columns, "line_no")


def _filter_prepared_rows(
    df: DataFrame, *required: str, parsing: bool = False
) -> DataFrame:
    """Filter a price history to its model-ready rows, or any other table to rows with no nulls in `required`."""
    if history.MODEL_READY_FLAG in df.columns:
        return df.filter(history.MODEL_READY_FLAG)
    return (
        cleaning.filter_without_pushdown(df, all_not_null(*required))
        if parsing
        else df.filter(all_not_null(*required))
    )
