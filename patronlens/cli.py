"""Command-line interface with one subcommand per job. Errors exit with status 1; failed sanity checks do not."""

import argparse
import importlib
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronlens.errors import InputError
from patronlens.execution import write_table
from patronlens.operators.cleaning import clean_lines, require_parseable_dates
from patronlens.plans import export, load, shops
from patronlens.plans.backfill import backfill_customer_master
from patronlens.plans.evaluate import evaluate
from patronlens.plans.file_study import study_files
from patronlens.plans.refresh import refresh
from patronlens.plans.study import run_study
from patronlens.plans.train import STAGES, train, train_stage
from patronlens.session import build_session
from patronlens.sources.model_store import ModelStore
from patronlens.sources.tables import (
    FILE_FORMATS,
    read_with_declared_schema,
    read_order_lines,
    read_stream,
)
from patronlens.sources.uploads import read_upload_folder
from patronlens.streaming.cohorts import CohortCounts
from patronlens.streaming.corrections import CorrectedHistory, CorrectedSalesMaster
from patronlens.streaming.customers import CustomerScoringJob, merge_customer_rfm
from patronlens.streaming.job import StreamingJob
from patronlens.streaming.lines import CleanLinesJob
from patronlens.streaming.retraining import RetrainingJob
from patronlens.streaming.sales import ApproxKpisJob, MonthCloseJob, SalesMasterJob
from patronlens.streaming.uploads import (
    SourceRetrainingJob,
    UploadJob,
    UploadRefreshJob,
)

log = logging.getLogger("patronlens")

QUERY_MODULES = (
    "jobs",
    "loading",
    "sales",
    "segments",
    "lifetime",
    "cohorts",
    "insights",
    "incremental",
    "shops",
    "warehouse",
)
STREAMS = (
    "clean-lines",
    "sales-master",
    "month-close",
    "approx-kpis",
    "customer-scores",
    "cohort-counts",
    "retrain",
    "uploads",
    "retrain-sources",
)

_CLI_OPTIONS = {
    "--input": {"required": True, "help": "the input table or files"},
    "--format": {
        "choices": FILE_FORMATS,
        "help": "by default csv for a path ending in .csv or a folder of uploads",
    },
    "--column": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("THEIRS", "OURS"),
        "help": "rename an input column, like --column InvoiceNo order_id",
    },
    "--date-format": {
        "help": "a Spark pattern for other date spellings, like 'd.M.yyyy H:mm'"
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "stop if any date is unreadable",
    },
    "--keep-repeats": {"action": "store_true", "help": "keep rows that repeat another"},
    "--stage": {
        "choices": STAGES,
        "help": "train only this stage, and keep the models of the other",
    },
    "--models": {"required": True, "help": "the folder of the model store"},
    "--output": {"required": True, "help": "the folder for the results"},
    "--history": {"required": True, "help": "the order lines to start from"},
    "--state": {
        "required": True,
        "help": "the folder in which the job keeps its tables and progress",
    },
    "--every": {
        "help": "keep running at this interval, like '5 minutes', instead of stopping when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "by default all waiting files form one batch",
    },
    "--data": {
        "required": True,
        "help": "a folder with each input table as <name>.parquet",
    },
    "job": {"choices": STREAMS},
    "name": {"help": "one of the queries below"},
}
_ORDER_INPUT_OPTIONS = (
    "--input",
    "--format",
    "--column",
    "--date-format",
    "--strict-dates",
)


def _read_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    raw = read_order_lines(
        spark, args.input, args.format, dict(args.column), args.date_format
    )
    if args.strict_dates:
        require_parseable_dates(raw)
    return raw


def _read_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    is_table = args.format == "parquet"
    return (
        read_with_declared_schema(spark, args.input, "upload_files")
        if is_table
        else read_upload_folder(spark, args.input)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Train all models, evaluate them and overwrite the report and the four CSV tables."""
    refresh(_read_orders(spark, args), ModelStore(spark, args.models), args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the segment, purchase and spend models and save them as a new run."""
    with load.loaded(_read_orders(spark, args)) as (_, customers, _):
        if args.stage:
            train_stage(args.stage, customers, ModelStore(spark, args.models))
        else:
            train(customers, ModelStore(spark, args.models))


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the latest run against the order lines and write the model report."""
    evaluate(_read_orders(spark, args), ModelStore(spark, args.models), args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Regenerate the four CSV tables using the saved models."""
    export.export_outputs(
        _read_orders(spark, args), ModelStore(spark, args.models), args.output
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Write the customer master as of every past training run to one history table."""
    backfill_customer_master(
        clean_lines(_read_orders(spark, args)),
        ModelStore(spark, args.models),
        args.output,
    )


def _study(spark: SparkSession, args: Namespace) -> None:
    """Run the analyst's study and write the source table for each chart."""
    run_study(_read_orders(spark, args), args.output)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned transactions and quarantine rejected rows with their rejection reasons."""
    raw = _read_orders(spark, args)
    load.load_transactions(raw, args.output, args.keep_repeats)
    load.quarantine_lines(raw, args.output, args.keep_repeats)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files from a folder (or an uploads table, with --format parquet) as raw order lines."""
    load.ingest_uploads(_read_uploads(spark, args), args.output)


def _study_files(spark: SparkSession, args: Namespace) -> None:
    """Run the study separately on each CSV file in a folder (or an uploads table, with --format parquet)."""
    study_files(_read_uploads(spark, args), args.output)


def _shops(spark: SparkSession, args: Namespace) -> None:
    """Train and apply separate models for every shop."""
    shops.refresh_shops(
        read_with_declared_schema(spark, args.input, "shop_transactions"),
        args.models,
        args.output,
    )


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Merge line corrections into the stored history and the stored sales master."""
    raw = read_order_lines(spark, args.history)
    corrections = read_with_declared_schema(spark, args.input, "line_corrections")
    history = CorrectedHistory(spark, f"{args.state}/history")
    history.load(raw)
    history.upsert(corrections)
    CorrectedSalesMaster(spark, args.state, raw).merge(corrections)


def _merge_rfm(spark: SparkSession, args: Namespace) -> None:
    """Merge unprocessed months of the order feed into the stored customer table."""
    feed = read_with_declared_schema(spark, args.input, "order_feed")
    rfm = merge_customer_rfm(read_order_lines(spark, args.history), feed, args.state)
    write_table(rfm, args.state, "customer_rfm")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the order feed, an uploads table or (with --format csv) an uploads folder."""

    def require_option(option: str) -> str:
        if getattr(args, option) is None:
            raise InputError(f"The {args.job} stream needs --{option}.")
        return getattr(args, option)

    def read_history() -> DataFrame:
        return read_order_lines(spark, require_option("history"))

    def get_model_store() -> ModelStore:
        return ModelStore(spark, require_option("models"))

    job_factories = {
        "clean-lines": lambda: CleanLinesJob(spark, args.state, read_history()),
        "sales-master": lambda: SalesMasterJob(spark, args.state),
        "month-close": lambda: MonthCloseJob(spark, args.state),
        "approx-kpis": lambda: ApproxKpisJob(spark, args.state),
        "customer-scores": lambda: CustomerScoringJob(
            spark, args.state, read_history(), get_model_store()
        ),
        "cohort-counts": lambda: CohortCounts(spark, args.state, read_history()),
        "retrain": lambda: RetrainingJob(
            spark,
            args.state,
            read_history(),
            get_model_store(),
            require_option("output"),
        ),
        "uploads": lambda: UploadRefreshJob(spark, args.state),
        "retrain-sources": lambda: SourceRetrainingJob(
            spark, args.state, require_option("output")
        ),
    }
    job = job_factories[args.job]()
    if args.format == "csv":
        _stream_from_folder(job, args)
        return
    table = "upload_files" if isinstance(job, UploadJob) else "order_feed"
    stream = read_stream(spark, args.input, table, args.files_per_batch)
    if args.every:
        job.follow(stream, args.every)
    else:
        job.catch_up(stream)


def _stream_from_folder(job: StreamingJob, args: Namespace) -> None:
    if not isinstance(job, UploadJob):
        raise InputError(
            "Only the uploads and retrain-sources streams can follow a folder of CSV files."
        )
    if args.every:
        job.watch_folder(args.input, args.every).awaitTermination()
    else:
        job.catch_up_folder(args.input)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one named query on a data folder; show its first rows, or write it under --output as Parquet."""
    if args.name not in discover_queries():
        raise InputError(
            f"There is no query named {args.name}; `query --help` lists them."
        )
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show(truncate=False)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [
        importlib.import_module(f"patronlens.queries.{name}") for name in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronlens", description="Retail customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *options: str,
        optional: Sequence[str] = (),
        epilog: str | None = None,
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
        for option in optional:
            subparser.add_argument(option, **_CLI_OPTIONS[option] | {"required": False})

    add_command("refresh", _refresh, *_ORDER_INPUT_OPTIONS, "--models", "--output")
    add_command("train", _train, *_ORDER_INPUT_OPTIONS, "--models", "--stage")
    add_command("evaluate", _evaluate, *_ORDER_INPUT_OPTIONS, "--models", "--output")
    add_command("export", _export, *_ORDER_INPUT_OPTIONS, "--models", "--output")
    add_command("backfill", _backfill, *_ORDER_INPUT_OPTIONS, "--models", "--output")
    add_command("study", _study, *_ORDER_INPUT_OPTIONS, "--output")
    add_command("study-files", _study_files, "--input", "--format", "--output")
    add_command("clean", _clean, *_ORDER_INPUT_OPTIONS, "--output", "--keep-repeats")
    add_command("ingest", _ingest, "--input", "--format", "--output")
    add_command("shops", _shops, "--input", "--models", "--output")
    add_command("correct", _correct, "--input", "--history", "--state")
    add_command("merge-rfm", _merge_rfm, "--input", "--history", "--state")
    add_command(
        "stream",
        _stream,
        "job",
        "--input",
        "--format",
        "--state",
        "--every",
        "--files-per-batch",
        optional=["--history", "--models", "--output"],
    )
    query_help = "".join(
        f"\n  {name:26}{query.__doc__}" for name, query in discover_queries().items()
    )
    add_command(
        "query",
        _query,
        "name",
        "--data",
        optional=["--output"],
        epilog=f"queries:{query_help}",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except InputError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The job failed.")
        return 1
    return 0
