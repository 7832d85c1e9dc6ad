"""Command-line interface: `python -m panelmill COMMAND`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelmill.functions.dates import PERIODS
from panelmill.plans.dataset import build_dataset
from panelmill.plans.ingest import ingest_folder
from panelmill.plans.samples import day_samples
from panelmill.plans.stored import StoredDataset, load_build_settings
from panelmill.plans.validation import ValidationFailed
from panelmill.plans.windows import load_samples
from panelmill.queries import (
    built,
    completeness,
    dataset,
    distributions,
    ingest,
    model_input,
    discover_queries,
    stages,
    suites,
    universe,
)
from panelmill.session import CO_LOCATED_JOIN_CONFIG, build_session
from panelmill.settings import DEFAULTS, Settings
from panelmill.sources import files
from panelmill.sources.tables import RawTables
from panelmill.storage.scratch import clear_scratch
from panelmill.storage.store import Store
from panelmill.streaming import cells, quotes, returns

log = logging.getLogger(__name__)

QUERIES = discover_queries(
    ingest,
    stages,
    dataset,
    built,
    model_input,
    universe,
    completeness,
    distributions,
    suites,
)
# Streaming job factories by name. Each takes a function that reads a raw table as a stream, and the settings.
STREAMING_JOBS = {
    "export_ingest": lambda stream, _: cells.export_ingest(stream("export_files")),
    "latest_values": lambda stream, _: cells.latest_values(
        stream("daily_quotes"), stream("quarterly_reports")
    ),
    "liquidity_screen": lambda stream, settings: quotes.liquidity_screen(
        stream("daily_quotes"), settings
    ),
    "log_returns": lambda stream, settings: returns.log_returns(
        stream("daily_quotes"), settings
    ),
    "monthly_tickers": lambda stream, _: quotes.monthly_tickers(stream("daily_quotes")),
    "trading_spells": lambda stream, _: quotes.trading_spells(stream("daily_quotes")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelmill").setLevel(logging.INFO)
    spark = build_session(
        config=CO_LOCATED_JOIN_CONFIG
        | dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        return run_command(spark, args)
    finally:
        clear_scratch(spark)


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command. Return 0 on success, or 1 if the dataset fails validation."""
    try:
        args.command(spark, args)
    except ValidationFailed as exc:
        log.error("validation failed: %s", exc)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelmill", description="Model-ready equity panels from raw vendor data."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, reads_raw: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if reads_raw:
            subparser.add_argument(
                "--input", required=True, help="the folder of raw tables"
            )
        return subparser

    land_cmd = add_command("land", _cmd_land)
    land_cmd.add_argument(
        "--csv",
        nargs=2,
        action="append",
        default=[],
        metavar=("METRIC", "GLOB"),
        help="wide CSV files",
    )
    land_cmd.add_argument(
        "--large-csv",
        nargs=2,
        action="append",
        default=[],
        metavar=("METRIC", "FILE"),
        help="a history of any size",
    )
    land_cmd.add_argument(
        "--charset", default="UTF-8", help="the encoding of the CSV files"
    )
    land_cmd.add_argument(
        "--series-history",
        metavar="FILE",
        help="the workbook that starts the market series",
    )
    land_cmd.add_argument(
        "--series", metavar="GLOB", help="later market-series workbooks"
    )
    land_cmd.add_argument("--sectors", metavar="GLOB", help="classification workbooks")

    ingest_cmd = add_command("ingest", _cmd_ingest, reads_raw=False)
    ingest_cmd.add_argument("folder", help="the folder that holds the files")
    ingest_cmd.add_argument(
        "--file", nargs=2, action="append", required=True, metavar=("METRIC", "NAME")
    )
    ingest_cmd.add_argument(
        "--charset", default="UTF-8", help="the encoding of the files"
    )
    ingest_cmd.add_argument(
        "--output", required=True, help="the folder of stored tables"
    )

    _add_store_options(add_command("build", _cmd_build))

    query_cmd = add_command("query", _cmd_query)
    query_cmd.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_cmd.add_argument("--metric", help="for the queries that are about one metric")
    query_cmd.add_argument(
        "--strict", action="store_true", help="for price_matrix: refuse repeated keys"
    )
    query_cmd.add_argument(
        "--reports",
        nargs="+",
        metavar="NAME",
        help="for dataset_reports: the queries to run",
    )
    query_cmd.add_argument(
        "--train-ends",
        nargs="+",
        type=date.fromisoformat,
        help="for the queries that refit",
    )
    _add_result_options(query_cmd)
    _add_store_options(query_cmd, required=False)

    sample_cmd = add_command("sample", _cmd_sample, reads_raw=False)
    sample_cmd.add_argument("dates", nargs="*", type=date.fromisoformat, metavar="DATE")
    sample_cmd.add_argument(
        "--period", choices=PERIODS, help="only the days of this period"
    )
    sample_cmd.add_argument(
        "--ticker",
        action="append",
        default=[],
        help="only this ticker; may be repeated",
    )
    _add_result_options(sample_cmd)
    _add_store_options(sample_cmd)

    stream_cmd = add_command("stream", _cmd_stream)
    stream_cmd.add_argument("name", choices=sorted(STREAMING_JOBS))
    stream_cmd.add_argument(
        "--interval", help="keep running with a batch this often, such as '5 minutes'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="the most input files that one batch takes"
    )
    _add_store_options(stream_cmd)

    add_command("unused", _cmd_unused, reads_raw=False).add_argument(
        "--output", required=True, help="the folder of tables"
    )
    return parser


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load vendor files into the raw tables, creating any tables that do not exist."""
    raw_tables = RawTables(spark, args.input)
    files.create_missing_tables(raw_tables)
    if args.series_history:
        files.ingest_series_history(raw_tables, args.series_history)
    for metric, pattern in args.csv:
        files.ingest_files(
            raw_tables,
            "export_files",
            files.read_csv_files(spark, pattern, metric, args.charset),
        )
    for metric, path in args.large_csv:
        for reason, count in (
            files.ingest_large_csv(raw_tables, path, metric, args.charset)
            .groupBy("reason")
            .count()
            .collect()
        ):
            log.warning("%s: %d rejected for '%s'", path, count, reason)
    for kind, pattern in (("series", args.series), ("sectors", args.sectors)):
        if pattern:
            files.ingest_files(
                raw_tables,
                "workbook_files",
                files.read_workbook_files(spark, pattern, kind),
            )


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpivot a folder of wide CSV files of any size and store them in long format, partitioned by metric."""
    ingest_folder(
        args.folder,
        {name: metric for metric, name in args.file},
        Store(spark, args.output),
        args.charset,
    )


def _cmd_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and validate all layers of the dataset."""
    build_dataset(
        RawTables(spark, args.input),
        Store(spark, args.output),
        _resolve_settings(spark, args),
    )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one stage, report or maintenance job."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    option_names = ("output", "metric", "strict", "reports", "train_ends")
    kwargs = {name: value for name in option_names if (value := getattr(args, name))}
    if unsupported_flags := [
        f"--{name.replace('_', '-')}" for name in kwargs if name not in query_params
    ]:
        raise SystemExit(f"{args.name} does not take {' or '.join(unsupported_flags)}")
    if "settings" in query_params:
        kwargs["settings"] = _resolve_settings(spark, args)
    _save_or_show(query(spark, args.input, **kwargs), args)


def _cmd_sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load model tensors for specific dates from a built dataset, or in bulk from its training_windows table."""
    stored_dataset = StoredDataset(Store(spark, args.output))
    lookback = _resolve_settings(spark, args).lookback
    if args.dates and not args.period:
        _save_or_show(
            day_samples(
                stored_dataset.matrix,
                stored_dataset.static,
                args.dates,
                lookback,
                args.ticker,
            ),
            args,
        )
    else:
        _save_or_show(
            load_samples(stored_dataset.store, args.period, args.dates, args.ticker),
            args,
        )


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job from its last checkpoint, either until it has caught up or continuously."""
    raw_tables = RawTables(spark, args.input)
    job = STREAMING_JOBS[args.name](
        lambda table: raw_tables.stream(table, args.files_per_batch),
        _resolve_settings(spark, args),
    )
    job.start(args.output, args.interval).awaitTermination()


def _cmd_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced table versions, which may be deleted once no older job is reading them."""
    for folder in Store(spark, args.output).unused_folders():
        print(folder)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to print otherwise"
    )


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _add_store_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--output", required=required, help="the folder of stored tables"
    )
    group = parser.add_argument_group(
        "settings", "Each defaults to its value in the output's last build."
    )
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        default = field.default
        if isinstance(default, bool):
            group.add_argument(flag, action=argparse.BooleanOptionalAction)
        elif isinstance(default, tuple):
            group.add_argument(
                flag,
                nargs="*",
                type=type(default[0]),
                help=f"at first: {', '.join(map(str, default))}",
            )
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            group.add_argument(flag, type=arg_type, help=f"at first: {default}")


def _resolve_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: value
        for field in fields(Settings)
        if (value := getattr(args, field.name)) is not None
    }
    base = load_build_settings(Store(spark, args.output)) if args.output else DEFAULTS
    return replace(
        base,
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        },
    )
