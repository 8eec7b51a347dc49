"""Command-line interface: ``python -m siftline <job> ...``. Each job maps to one library function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from itertools import chain
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftline.errors import InputError, VerificationError
from siftline.operators.fetch import FetchPolicy
from siftline.plans import events, logs, products, traffic, users
from siftline.plans.churn import model, study
from siftline.plans.orders import monitor, report, restatements, summaries
from siftline.session import build_session
from siftline.sources.csv_files import MULTILINE_SETTING, read_csv
from siftline.sources.json_documents import PAGE_FORMATS
from siftline.sources.snapshots import Snapshot
from siftline.sources.tables import write_parquet
from siftline.streaming import churn as churn_streams
from siftline.streaming import events as event_streams
from siftline.streaming import logs as log_streams
from siftline.streaming import sales as sales_streams
from siftline.streaming import uploads as upload_streams
from siftline.streaming import users as user_streams
from siftline.streaming.runner import TriggerConfig, get_skipped_files

log = logging.getLogger(__name__)

# Jobs that return a single DataFrame, which is printed in full unless --save-to is set.
TABLE_JOBS = ("log-report", "event-summary", "query")
_STREAM_POLL_SECONDS = 5


def clean_sales(
    spark: SparkSession, source: str, categories: str, output: str
) -> summaries.CleaningResult:
    """Fully clean order CSV files, and write the cleaned table and its three summaries."""
    return summaries.run_sales_cleaning(
        spark, source, read_csv(spark, categories), output
    )


def collect_products(
    spark: SparkSession,
    source: str,
    lookup: str,
    output: str,
    max_in_flight: int = FetchPolicy.max_in_flight,
) -> products.CollectionResult:
    """Fetch every item_id of a Parquet table with retries, and store the outcome of each."""
    policy = FetchPolicy(max_in_flight)
    return products.run_product_collection(
        spark.read.parquet(source), resolve_name(lookup), output, policy
    )


def load_products(
    spark: SparkSession,
    source: str,
    lookup: str,
    output: str,
    max_in_flight: int = FetchPolicy.max_in_flight,
    resumable: bool = False,
) -> products.LoadResult:
    """Fetch every item_id of a Parquet table, and save the valid products as CSV and Parquet."""
    run_etl = (
        products.run_resumable_product_etl if resumable else products.run_product_etl
    )
    return run_etl(
        spark.read.parquet(source),
        resolve_name(lookup),
        output,
        FetchPolicy(max_in_flight),
    )


def stream_churn_scores(
    spark: SparkSession, source: str, model_path: str, output: str, pace: TriggerConfig
) -> StreamingQuery:
    """Score incoming customer files with a saved model."""
    return churn_streams.start_churn_scoring(
        spark, source, model.load_model(model_path), output, pace
    )


def run_query(spark: SparkSession, query: str, source: str) -> DataFrame:
    """Run a query function from siftline.queries on a directory of Parquet tables."""
    module_name, _, function_name = query.partition(".")
    try:
        query_fn = getattr(
            import_module(f"siftline.queries.{module_name}"), function_name
        )
    except (ImportError, AttributeError) as exc:
        raise InputError(f"Unknown query: {query}") from exc
    return query_fn(spark, source)


JOBS: dict[str, Callable] = {
    "log-report": logs.run_log_report,
    "event-summary": events.run_event_summary,
    "traffic-report": traffic.run_traffic_report,
    "validate-users": users.run_user_validation,
    "collect-products": collect_products,
    "load-products": load_products,
    "clean-sales": clean_sales,
    "sales-report": report.run_sales_report,
    "sales-monitor": monitor.run_sales_monitor,
    "sales-restatements": restatements.run_sales_restatements,
    "churn-study": study.run_churn_study,
    "score-churn": study.run_churn_scoring,
    "query": run_query,
    "stream-log-counts": log_streams.start_log_counts,
    "stream-address-counts": log_streams.start_address_counts,
    "stream-hourly-errors": log_streams.start_hourly_errors,
    "stream-daily-events": event_streams.start_daily_events,
    "stream-users": user_streams.start_user_validation,
    "stream-uploads": upload_streams.start_upload_ingestion,
    "stream-sales-report": sales_streams.start_report_refresh,
    "stream-sales-monitor": sales_streams.start_sales_monitor,
    "stream-churn-scores": stream_churn_scores,
}

# argparse settings for each job parameter. Parameters with a default become optional flags.
PARAMETERS = {
    "source": {"help": "input file or folder"},
    "event_source": {"help": "event CSV file or folder"},
    "output": {"help": "folder that the job's tables are written under"},
    "categories": {
        "help": "CSV lookup with category, category_name_ko and category_group"
    },
    "lookup": {"help": "the function that calls the service, as module:function"},
    "query": {"help": "module and function, such as sales.sales_pivot"},
    "model_path": {"help": "a model saved by churn-study"},
    "file_format": {
        "choices": PAGE_FORMATS,
        "help": "a document per file, per line, or per row of page_id and body",
    },
    "time_column": {"help": "name of the request time column"},
    "top_addresses": {"type": int, "help": "number of addresses to list"},
    "top_regions": {"type": int, "help": "number of regions to list"},
    "period_days": {"type": int, "help": "length of each compared period"},
    "z_limit": {
        "type": float,
        "help": "standard deviations from which a day is unusual",
    },
    "max_in_flight": {
        "type": int,
        "help": "most calls under way at once, over the whole cluster",
    },
    "max_training_rows": {
        "type": int,
        "help": "most labelled rows that the forest is fitted on",
    },
    "resumable": {
        "action": "store_true",
        "help": "store outcomes step by step, and skip keys that have one",
    },
    "details": {
        "action": "store_true",
        "help": "keep all the monitor's tables, not only its summary",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siftline", description="Validate, clean and analyze data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if name in TABLE_JOBS:
            subparser.add_argument(
                "--save-to",
                help="folder to write the result to as Parquet, instead of printing it",
            )
        if not name.startswith("stream-"):
            subparser.add_argument(
                "--split-files",
                action="store_true",
                help="read large CSV files in parallel; no field may span lines",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    if "interval" in args:
        args["pace"] = TriggerConfig(args.pop("interval"), args.pop("files_per_batch"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("siftline").setLevel(logging.INFO)
    spark = build_session(
        settings=(
            {MULTILINE_SETTING: "false"} if args.pop("split_files", False) else None
        )
    )
    save_to = args.pop("save_to", None)
    try:
        result = job(spark, **args)
        if save_to:
            write_parquet(result, save_to)
        else:
            _display_result(result)
    except (FileNotFoundError, FileExistsError, InputError, VerificationError) as exc:
        raise SystemExit(f"siftline: {exc}") from exc


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if name == "pace":
        subparser.add_argument(
            "--interval",
            type=float,
            help="seconds between batches; without it, catch up and end",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most new files to take into one batch"
        )
    elif parameter.default is parameter.empty:
        subparser.add_argument(name, **PARAMETERS[name])
    else:
        subparser.add_argument(
            f"--{name.replace('_', '-')}", default=parameter.default, **PARAMETERS[name]
        )


def _display_result(result: object) -> None:
    """Await a streaming query or print a report. Other jobs have already logged their metrics."""
    if isinstance(result, StreamingQuery):
        _await_stream(result)
    elif isinstance(result, DataFrame):
        _print_table(result)
    elif isinstance(result, Snapshot):
        for name, df in result.tables.items():
            print(f"{name} (run {result.stamp})")
            _print_table(df)


def _await_stream(stream: StreamingQuery) -> None:
    """Block until the streaming query terminates, logging a warning for each skipped file."""
    logged_messages, terminated = set(), False
    while not terminated:
        terminated = stream.awaitTermination(_STREAM_POLL_SECONDS)
        recent_messages = set(get_skipped_files(stream))
        for message in sorted(recent_messages - logged_messages):
            log.warning("Skipped a file. %s", message)
        logged_messages = recent_messages


def _print_table(df: DataFrame) -> None:
    """Print all rows, fetching one partition at a time. Ranked tables are sorted by section, dimension and rank."""
    if "place" in df.columns:
        df = df.orderBy(
            *(name for name in ("section", "dimension") if name in df.columns), "place"
        )
    for row in chain([df.columns], df.toLocalIterator()):
        print("|", " | ".join("" if cell is None else str(cell) for cell in row), "|")
