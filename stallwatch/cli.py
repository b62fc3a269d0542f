"""Command-line interface: `python -m stallwatch <command> ...`.

Each command maps to a job function. Parameters after `spark` become CLI options, and the docstring is the help text.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallwatch import session
from stallwatch.errors import StallwatchError
from stallwatch.ml import evaluation, examples
from stallwatch.ml.trees import ForestSettings
from stallwatch.operators import quality
from stallwatch.operators.dashboard import DashboardFilter
from stallwatch.plans import modelling, preparation, report, serving
from stallwatch.plans.monitoring import ForecastLedger
from stallwatch.plans.updates import StoredExport, StoredHistory
from stallwatch.plans.workspace import Workspace
from stallwatch.sources import published, tables
from stallwatch.streaming import jobs
from stallwatch.streaming.arrivals import Feed
from stallwatch.streaming.live_dashboard import LiveDashboard

_MAX_DISPLAY_ROWS = 20

_OPTION_HELP = {
    "source": "the input to read",
    "output": "the folder for all outputs",
    "path": "the output",
    "ml_ready_path": "the model-ready table; as an input, a price history will do and is faster",
    "reference_path": "the reference table; as an input, a price history will do and is faster",
    "history_path": "the price history: every clean price with its features, as Parquet",
    "model_path": "the saved model",
    "report_path": "the output for this command's report tables",
    "predictions_path": "the output for the test predictions, as CSV",
    "scored_path": "the output of score-reference, used if it is up to date",
    "totals_path": "the output of total-panels, used if it is up to date",
    "loaded_path": "the output for the loaded records, the rejected files and the overlong records",
    "set_aside_path": "the output for the lines whose date is unreadable",
    "split_path": "the output of split for the same history; without it the split is worked out again",
    "tuning_path": "the report of tune-forest",
    "multi_line": "quoted CSV fields may hold line breaks; each file is then read by one task",
    "lenient": "accept an export without pricetype, and count all its prices as retail",
}


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Prepare, train, score and publish from a directory of input tables. A restart skips completed steps."""
    return Workspace(spark, source, output).run_all()


def audit(
    spark: SparkSession, source: str, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Profile a raw export: size, duplicates, missing values and rows dropped by each cleaning stage."""
    raw_df = tables.read_price_lines(spark, source, multi_line=multi_line)
    return {
        "audit": quality.audit(raw_df),
        "missing": quality.missing_profile(raw_df),
        "funnel": quality.funnel(raw_df),
    }


def update(
    spark: SparkSession, source: str, path: str, multi_line: bool = False
) -> None:
    """Merge a batch of raw records into a stored history. All batches must share one `line_no` numbering."""
    StoredHistory(spark, path).apply(
        tables.read_price_lines(
            spark, source, number_lines=False, multi_line=multi_line
        )
    )


def merge_revisions(
    spark: SparkSession,
    source: str,
    revisions_path: str,
    path: str,
    multi_line: bool = False,
) -> None:
    """Merge updates, inserts and deletes into a stored copy of the raw table, creating it on first use."""
    stored_export = StoredExport(spark, path)
    stored_export.start_from(
        tables.read_price_lines(spark, source, multi_line=multi_line)
    )
    stored_export.apply(tables.read_input(spark, revisions_path, "price_revisions"))


def train_forest(
    spark: SparkSession,
    ml_ready_path: str,
    model_path: str,
    predictions_path: str,
    tuning_path: str | None = None,
) -> DataFrame:
    """Train and save the random forest, optionally using the hyperparameters selected by tune-forest."""
    settings = (
        modelling.read_tuned_settings(spark, tuning_path)
        if tuning_path
        else ForestSettings()
    )
    return modelling.train_forest(
        spark, ml_ready_path, model_path, predictions_path, settings
    )


def select_model(
    spark: SparkSession,
    forest_path: str,
    network_path: str,
    report_path: str,
    best_model_path: str,
    boosted_path: str | None = None,
) -> DataFrame:
    """Compare saved models with the baseline, publish the winner's predictions and save the best model."""
    model_paths = {
        evaluation.FOREST: forest_path,
        evaluation.NETWORK: network_path,
        evaluation.BOOSTED: boosted_path,
    }
    candidate_paths = {name: path for name, path in model_paths.items() if path}
    return modelling.select_model(spark, candidate_paths, report_path, best_model_path)


def initialize_dashboard(
    spark: SparkSession,
    source: str,
    ml_ready_path: str,
    reference_path: str,
    model_path: str,
    multi_line: bool = False,
) -> DataFrame:
    """Refresh the prepared tables, validate them and the model, and show the initial dashboard metrics."""
    return serving.start_up(
        spark, source, ml_ready_path, reference_path, model_path, multi_line
    ).opening_figures()


def show_view(
    spark: SparkSession, reference_path: str, model_path: str, view: DashboardFilter
) -> dict[str, DataFrame]:
    """Show the panels of one dashboard view."""
    return serving.Serving.load(spark, reference_path, model_path).panels_of(view)


def predict(
    spark: SparkSession,
    reference_path: str,
    model_path: str,
    commodity: str,
    market: str,
    current_price: float,
    previous_price: float,
    price_3_month_avg: float,
    price_6_month_avg: float,
) -> str:
    """Predict the next price of one commodity in one market."""
    prices = current_price, previous_price, price_3_month_avg, price_6_month_avg
    return serving.Serving.load(spark, reference_path, model_path).answer_one(
        commodity, market, *prices
    )


def monitor_forecasts(
    spark: SparkSession, history_path: str, model_path: str, path: str
) -> DataFrame:
    """Record current forecasts in a ledger, evaluate earlier ones against actual prices, and show their errors."""
    ledger = ForecastLedger(spark, path)
    history_df = tables.read_price_history(spark, history_path)
    ledger.issue(history_df, model_path)
    return ledger.settle(history_df)


def stream_dashboard(
    spark: SparkSession, feed: Feed, path: str, model_path: str | None = None
) -> StreamingQuery:
    """Update the panels of the default dashboard view as price records arrive."""
    return LiveDashboard(spark, path, model_path).start(feed)


def print_current_version_path(spark: SparkSession, path: str) -> str:
    """Print the directory of an output's current version, for tools that read the files directly."""
    return published.resolve_path(spark, path, "output")


COMMANDS: dict[str, Callable[..., object]] = {
    "run": run,
    "prepare": preparation.prepare,
    "prepare-files": preparation.prepare_deliveries,
    "prepare-strictly": preparation.prepare_strictly,
    "audit": audit,
    "check-values": preparation.check_values,
    "quarantine": preparation.quarantine,
    "update": update,
    "export": preparation.export_history,
    "revise": merge_revisions,
    "report": report.publish_report,
    "split": examples.publish_split,
    "encode": examples.publish_encoding,
    "train-forest": train_forest,
    "train-network": modelling.train_network,
    "train-boosted-trees": modelling.train_boosted_trees,
    "train-smoothing": modelling.train_smoothing,
    "tune-forest": modelling.tune_forest,
    "backtest-forest": modelling.backtest_forest,
    "importances": modelling.publish_importances,
    "select-model": select_model,
    "start-up": initialize_dashboard,
    "show-view": show_view,
    "total-panels": serving.publish_panel_totals,
    "refresh-dashboard": serving.publish_panels,
    "rollup": serving.publish_rollup,
    "predict": predict,
    "answer-requests": serving.publish_answers,
    "score-reference": serving.publish_scored_reference,
    "forecast": serving.publish_forecasts,
    "monitor": monitor_forecasts,
    "stream-files": jobs.ingest_files,
    "stream-clean-prices": jobs.clean_prices,
    "stream-model-ready": jobs.maintain_model_ready,
    "stream-revisions": jobs.follow_revisions,
    "stream-monthly-prices": jobs.maintain_monthly_prices,
    "stream-latest-prices": jobs.maintain_latest_prices,
    "stream-requests": jobs.score_requests,
    "stream-dashboard": stream_dashboard,
    "locate": print_current_version_path,
    "superseded": published.list_superseded_folders,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    if "feed" in options:
        trigger_interval = options.pop("every")
        run_once = options.pop("once")
        options["feed"] = Feed(
            options["feed"],
            None if run_once else trigger_interval,
            options.pop("files_per_batch"),
        )
    if "view" in inspect.signature(job).parameters:
        options["view"] = DashboardFilter(
            **{name: options.pop(name) for name in vars(DashboardFilter())}
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stallwatch").setLevel(logging.INFO)
    try:
        _show_result(job(spark or session.session_builder().getOrCreate(), **options))
    except StallwatchError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallwatch", description="Market food price analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_options(subparser, parameter)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the CLI options for a job parameter. Unsupported types, such as model settings, keep their defaults."""
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type is Feed:
        parser.add_argument(
            flag, required=True, help="the folder in which Parquet files arrive"
        )
        parser.add_argument(
            "--every",
            default=Feed.every,
            help="how often to look (default: %(default)s)",
        )
        parser.add_argument(
            "--once", action="store_true", help="work off what is there and stop"
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files to take at once (default: all)",
        )
    elif param_type is DashboardFilter:
        for name, default in vars(DashboardFilter()).items():
            parser.add_argument(
                "--" + name.replace("_", "-"), type=type(default), default=default
            )
    elif param_type is bool:
        parser.add_argument(
            flag, action="store_true", help=_OPTION_HELP.get(parameter.name)
        )
    elif param_type in (str, str | None, int, float):
        parser.add_argument(
            flag,
            type=param_type if param_type in (int, float) else str,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=_OPTION_HELP.get(parameter.name),
        )


def _show_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, Mapping):
        for name, df in result.items():
            print(name)
            _show_result(df)
    elif isinstance(result, preparation.PreparationResult):
        print(f"{result.row_count} rows, {result.column_count} columns")
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
