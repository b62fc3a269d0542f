"""Read and write CSV files with a header, so that all values round-trip unchanged."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    when,
)

from stallwatch.errors import MalformedCsvError
from stallwatch.operators.cleaning import cast_fields
from stallwatch.operators.ordered import with_row_number
from stallwatch.operators.skew import lookup_join
from stallwatch.schema import INPUT_TABLES, standardise_names
from stallwatch.sources import files, published
from stallwatch.sources.scratch import stage

# Escape quotes by doubling them, as spreadsheets and pandas expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\n"
# Subfolder of an output path that holds only the latest run's CSV files.
CSV_FOLDER = "csv"
# Fields may contain line breaks, so files are not splittable. The default gives about 100 MB per price table file.
FILE_ROWS_SETTING = "spark.stallwatch.csvFileRows"
DEFAULT_FILE_ROWS = 500_000

# A quote is special only at the start of a field; elsewhere (e.g. an inch mark) it is a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[ \t]*+(?![^,\r\n])|(?!")[^,\r\n]*+)'
_VALID_PREFIX_PATTERN = (
    rf"\A\x{{FEFF}}?+(?:{_FIELD_PATTERN}[,\r\n])*+{_FIELD_PATTERN}?+"
)


def write_csv(df: DataFrame, path: str, keyed_rows_path: str | None = None) -> str:
    """Publish the DataFrame to `<path>/csv` as CSV files, each with a header, and return that folder.

    The files are written to a staging folder first, then swapped with the previous files, which are kept as
    a superseded version. `keyed_rows_path` points to a Parquet copy that also includes `line_no`.
    """
    spark = df.sparkSession
    max_file_rows = int(spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)))
    with published.publish_version(
        spark, path, fixed=CSV_FOLDER, keyed_rows=keyed_rows_path
    ) as version:
        df.write.options(
            **_CSV_OPTIONS, lineSep=_LINE_END, maxRecordsPerFile=max_file_rows
        ).csv(version.folder)
        if files.exists(spark, version.content):
            files.move(spark, version.content, f"{version.folder}-replaced")
        files.move(spark, version.folder, version.content)
    return version.content


def get_published_csv_version(
    spark: SparkSession, path: str
) -> published.Version | None:
    """Return the latest version if `path` is a `write_csv` output path or its `csv` subfolder, otherwise None."""
    parent = path.rstrip("/").removesuffix(f"/{CSV_FOLDER}")
    version = published.get_latest_version(spark, path) or published.get_latest_version(
        spark, parent
    )
    return version if version and "fixed" in version.notes else None


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    numbered: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or recursively read a folder of files with the same header, and standardise column names.

    Columns in `types` are cast leniently; all others remain strings. With `numbered`, add a `line_no` column
    that numbers the records in file order, unless the files already have one.

    By default, each line is a record and large files are split across tasks. With `multi_line`, quoted fields may
    contain line breaks and each file is read by one task. In both modes, malformed quoting raises
    `MalformedCsvError` with the file and line number.
    """
    version = get_published_csv_version(spark, path)
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, recursiveFileLookup=True
    )
    if version:
        # Each published file is small enough for a single task. Set lineSep explicitly, because with
        # auto-detection the parser would also rewrite carriage returns inside quoted fields.
        raw_df = reader.csv(version.content, multiLine=True, lineSep=_LINE_END)
    else:
        _validate_quoting(spark, published.resolve_path(spark, path), multi_line)
        raw_df = reader.csv(path, multiLine=multi_line)
    df = standardise_names(raw_df)
    if not numbered or "line_no" in df.columns:
        return cast_fields(df, types or {})
    with_positions = raw_df.select("*", *_file_position_columns()).toDF(
        *df.columns, "_file", "_start", "_id"
    )
    return _with_line_numbers(cast_fields(with_positions, types or {}))


def _file_position_columns() -> list[Column]:
    """Return the sort keys that put scanned records in their original file order."""
    return [
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    ]


def _validate_quoting(spark: SparkSession, path: str, multi_line: bool) -> None:
    text_df = spark.read.text(path, wholetext=multi_line, recursiveFileLookup=True)
    valid_prefix = regexp_extract("value", _VALID_PREFIX_PATTERN, 0)
    is_malformed = col("value").contains('"') & (
        octet_length(valid_prefix) < octet_length("value")
    )
    if text_df.where(is_malformed).count() == 0:
        return
    lines_before = when(is_malformed, regexp_count(valid_prefix, lit("\n")))
    positions = text_df.select(*_file_position_columns(), lines_before).toDF(
        "file", "start", "id", "lines_before"
    )
    blocks = positions.groupBy("file", "start").agg(
        count("*").alias("lines"),
        expr("min(id + lines_before) - min(id) + 1").alias("line"),
    )
    line_no = (
        F.sum("lines").over(Window.partitionBy("file").orderBy("start"))
        - col("lines")
        + col("line")
    )
    error = (
        blocks.withColumn("line", line_no)
        .where("line IS NOT NULL")
        .orderBy("file", "line")
        .first()
    )
    hint = (
        ""
        if multi_line
        else "; if fields are meant to span lines, ask for multi-line records"
    )
    raise MalformedCsvError(
        f"{error.file}, line {error.line}: a quoted field does not end properly{hint}"
    )


def _with_line_numbers(records: DataFrame) -> DataFrame:
    """Derive `line_no` from each record's position in its file block, without sorting the records.

    Like `zipWithIndex`, this collects one count per block to the driver, which already holds the list of blocks.
    """
    records = stage(records, "records")
    block_keys = ["_file", "_start"]
    blocks = (
        records.groupBy(*block_keys)
        .agg(count("*").alias("rows"), F.max("_id").alias("last_id"))
        .toArrow()
    )
    blocks = blocks.sort_by([(name, "ascending") for name in block_keys])
    offsets = pc.subtract(pc.cumulative_sum(blocks["rows"]), blocks["last_id"])
    offsets_df = records.sparkSession.createDataFrame(
        blocks.select(block_keys).append_column("_shift", offsets)
    )
    line_no = (col("_id") + col("_shift")).alias("line_no")
    return (
        lookup_join(records, offsets_df, block_keys)
        .select(line_no, "*")
        .drop(*block_keys, "_id", "_shift")
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's CSV files into a `price_files` table, one row per file, numbered in path order."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    scan = reader.load(published.resolve_path(spark, folder, "folder of CSV files"))
    files_df = scan.select(
        col("_metadata.file_path").alias("path"), "modificationTime", "content"
    )
    # The scan skips zero-byte files, but `inputFiles()` still lists them.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(scan.inputFiles(), pa.string())})
    )
    paths_df = paths_df.select(
        regexp_replace("path", r"\A(\w+):///", "$1:/").alias("path")
    )
    files_df = files_df.unionByName(
        paths_df.join(files_df, "path", "left_anti"), allowMissingColumns=True
    )
    price_files_df = lookup_join(
        files_df, with_row_number(paths_df, [], ["path"], "file_id"), ["path"]
    ).select(
        "file_id",
        "path",
        col("modificationTime").cast("timestamp_ntz"),
        col("content").cast("string"),
    )
    return price_files_df.toDF(*INPUT_TABLES["price_files"])
