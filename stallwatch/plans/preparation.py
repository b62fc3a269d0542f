"""Jobs that transform raw price lines into the model-ready table and the dashboard's reference table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwatch.errors import MissingInputError, StallwatchError
from stallwatch.operators import deliveries, history, quality
from stallwatch.schema import LINE_KEY, ML_READY_SCHEMA, RECORD_KEY, REFERENCE_SCHEMA
from stallwatch.session import limit_task_size, run_concurrently
from stallwatch.sources import csv_files, published, scratch, tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """Output of a preparation run: model-ready rows with their line key, row and column counts, and CSV directories."""

    rows: DataFrame
    row_count: int
    folders: Sequence[str]
    column_count: int = len(ML_READY_SCHEMA)


def prepare(
    spark: SparkSession,
    source: str,
    ml_ready_path: str,
    reference_path: str,
    history_path: str | None = None,
    multi_line: bool = False,
    lenient: bool = False,
) -> PreparationResult | None:
    """Prepare one export (a table or a CSV with a header) and publish both output tables as CSV in `<path>/csv`.

    If `history_path` is set, also persist the full price history, which forecasts and updates require.
    If the source is missing, write nothing and return None.
    """
    with scratch.scope(spark):
        try:
            raw_df = tables.read_price_lines(
                spark, source, multi_line=multi_line, lenient=lenient
            )
        except MissingInputError as exc:
            log.warning("%s; the earlier outputs stay in force", exc)
            return None
        return prepare_lines(raw_df, ml_ready_path, reference_path, history_path)


def prepare_lines(
    raw_df: DataFrame,
    ml_ready_path: str,
    reference_path: str,
    history_path: str | None = None,
) -> PreparationResult:
    """Run the same steps as `prepare` on an existing DataFrame of raw price lines."""
    with scratch.scope(raw_df.sparkSession), limit_task_size(raw_df, width=2):
        if history_path:
            return export(
                _write_history(raw_df, history_path), ml_ready_path, reference_path
            )
        return export(
            history.price_history(raw_df, one_shuffle=True),
            ml_ready_path,
            reference_path,
        )


def publish_history(spark: SparkSession, source: str, history_path: str) -> DataFrame:
    """Publish the price history of an export (the first step of `prepare`)."""
    with scratch.scope(spark):
        raw_df = tables.read_price_lines(spark, source)
        with limit_task_size(raw_df, width=2):
            return _write_history(raw_df, history_path)


def export_history(
    spark: SparkSession, history_path: str, ml_ready_path: str, reference_path: str
) -> PreparationResult:
    """Publish both CSV tables from a stored or incrementally updated history (the second step of `prepare`)."""
    return export(
        tables.read_stored(spark, history_path, "price history"),
        ml_ready_path,
        reference_path,
    )


def export(
    history_df: DataFrame,
    ml_ready_path: str,
    reference_path: str,
    line_key: Sequence[str] = LINE_KEY,
) -> PreparationResult:
    """Build the model-ready and reference tables from a price history and publish them as CSV."""
    return _published(
        history.select_model_ready(history_df, line_key), ml_ready_path, reference_path
    )


def load_deliveries(
    spark: SparkSession, source: str, path: str
) -> dict[str, DataFrame]:
    """Publish the `records` of all accepted files, and quarantine `rejected_files` and `overlong_records`.

    The records are written once, partitioned into `loaded=true` and `loaded=false`.
    """
    with scratch.scope(spark), published.publish_version(spark, path) as draft:
        raw_deliveries = tables.read_deliveries(spark, source)
        records_df = deliveries.parse_accepted_records(raw_deliveries).withColumn(
            "loaded", col("overlong_text").isNull()
        )
        records_df.write.partitionBy("loaded").parquet(f"{draft.folder}/records")
        records_df = spark.read.schema(records_df.schema).parquet(
            f"{draft.folder}/records"
        )
        quarantine_tables = {
            "overlong_records": deliveries.get_overlong_records(
                records_df.filter("NOT loaded")
            ),
            "rejected_files": deliveries.rejected_files(raw_deliveries),
        }
        saved_tables = published.write_to_version(spark, quarantine_tables, draft)
    rejected_count = saved_tables["rejected_files"].count()
    if rejected_count:
        log.warning(
            "%d file(s) rejected; rejected_files under %s names the columns they lack",
            rejected_count,
            path,
        )
    return {
        "records": deliveries.get_loaded_records(
            records_df.filter("loaded").drop("loaded")
        ),
        **saved_tables,
    }


def prepare_deliveries(
    spark: SparkSession,
    source: str,
    ml_ready_path: str,
    reference_path: str,
    loaded_path: str,
) -> PreparationResult:
    """Prepare multiple CSV files with differing headers as one export. Series and duplicates can span files."""
    records_df = load_deliveries(spark, source, loaded_path)["records"]
    with scratch.scope(spark), limit_task_size(records_df, width=2):
        history_df = history.price_history(records_df, RECORD_KEY, one_shuffle=True)
        return export(history_df, ml_ready_path, reference_path, RECORD_KEY)


def prepare_strictly(
    spark: SparkSession,
    source: str,
    ml_ready_path: str,
    set_aside_path: str,
    fail_on_unreadable_dates: bool = False,
    multi_line: bool = False,
) -> PreparationResult:
    """Publish the strict model-ready table as CSV, and quarantine lines with unparseable dates."""
    with scratch.scope(spark):
        raw_df = tables.read_price_lines(spark, source, multi_line=multi_line)
        if fail_on_unreadable_dates:
            quality.require_readable_dates(raw_df)
        quarantined_count = published.write_table(
            quality.lines_with_unreadable_date(raw_df), set_aside_path
        ).count()
        if quarantined_count:
            log.warning(
                "%d line(s) with an unreadable date set aside under %s",
                quarantined_count,
                set_aside_path,
            )
        result = _published(history.build_strict_model_ready(raw_df), ml_ready_path)
    written_df = csv_files.read_csv(spark, ml_ready_path)
    if (
        written_df.columns != list(ML_READY_SCHEMA)
        or written_df.count() != result.row_count
    ):
        raise StallwatchError(
            f"the table written to {ml_ready_path} does not read back as {result.row_count} rows"
        )
    return result


def check_values(
    spark: SparkSession,
    source: str,
    fail_on_unreadable_dates: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Report the unparseable dates and numbers in an export."""
    raw_df = tables.read_price_lines(spark, source, multi_line=multi_line)
    if fail_on_unreadable_dates:
        quality.require_readable_dates(raw_df)
    return quality.unreadable_values(raw_df)


def quarantine(
    spark: SparkSession, source: str, path: str, multi_line: bool = False
) -> DataFrame:
    """Publish every line excluded from the model-ready table, with all its fields and the rejection reason."""
    with scratch.scope(spark):
        raw_df = tables.read_price_lines(spark, source, multi_line=multi_line)
        return published.write_table(quality.rejected_lines(raw_df), path)


def _write_history(raw_df: DataFrame, path: str) -> DataFrame:
    """Write the price history sorted by year within each file, so year-range scans can skip Parquet pages."""
    return published.write_table(
        history.price_history(raw_df, one_shuffle=True).sortWithinPartitions("year"),
        path,
    )


def _published(
    df: DataFrame, ml_ready_path: str, reference_path: str | None = None
) -> PreparationResult:
    """Materialize the rows once as Parquet, including their line key, and write the CSV tables from that copy."""
    spark = df.sparkSession
    keyed_path = f"{ml_ready_path}/keyed_rows"
    df = published.write_table(df, keyed_path)
    schemas_by_path = {ml_ready_path: ML_READY_SCHEMA} | (
        {reference_path: REFERENCE_SCHEMA} if reference_path else {}
    )

    def write_csv_table(path: str) -> str:
        return csv_files.write_csv(
            df.select(*schemas_by_path[path]),
            path,
            published.resolve_path(spark, keyed_path),
        )

    output_dirs = run_concurrently(spark, write_csv_table, schemas_by_path)
    result = PreparationResult(df, df.count(), output_dirs)
    log.info(
        "model-ready table: %d rows, %d columns; CSV in %s",
        result.row_count,
        len(ML_READY_SCHEMA),
        ", ".join(output_dirs),
    )
    return result
