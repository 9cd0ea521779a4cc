"""Command-line interface with one subcommand per job and one option per job parameter."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from itertools import islice
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebell import queries
from closebell.operators.reports import format_inspection, format_results
from closebell.plans import listings, maintenance, prices, routines, screening
from closebell.plans.result import JobResult
from closebell.session import get_session
from closebell.sources.landing import read_ticker_list
from closebell.sources.store import Store
from closebell.streaming.bars import stream_refresh_bars, stream_upsert_bars
from closebell.streaming.listings import stream_enrich_listings
from closebell.streaming.monitoring import (
    stream_feed_monitor,
    stream_history_audit,
    stream_revision_alerts,
)
from closebell.streaming.screening import stream_latest_metrics, stream_momentum_screen


def run_query(store: Store, name: str, as_of: date) -> JobResult:
    """Run a predefined, read-only query against the store."""
    query = queries.get_queries_by_name()[name]
    date_kwargs = (
        {"as_of": as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    return JobResult(query(store.spark, store.root, **date_kwargs), {})


COMMANDS: dict[str, Callable[..., JobResult | StreamingQuery]] = {
    "cold-start": routines.cold_start,
    "nightly": routines.nightly,
    "build-universe": listings.build_universe,
    "merge-universe": listings.merge_universe,
    "enrich": listings.enrich_listings,
    "retry-profiles": listings.retry_failed_profiles,
    "refresh": prices.refresh_bars,
    "refresh-panels": prices.refresh_bars_from_panels,
    "load-wide": prices.load_wide_downloads,
    "reload": prices.reload_all_bars,
    "upsert": prices.upsert_revised_bars,
    "conform": prices.conform_feed,
    "screen": screening.screen_and_export,
    "report": screening.export_report,
    "inspect": screening.inspect_tickers,
    "audit": maintenance.audit_history,
    "find-rebased": maintenance.find_rebased_histories,
    "delete": maintenance.delete_ticker_bars,
    "repair": maintenance.repair_history,
    "clear": maintenance.clear_bars,
    "compact": maintenance.compact_bars,
    "stream-refresh": stream_refresh_bars,
    "stream-upsert": stream_upsert_bars,
    "stream-metrics": stream_latest_metrics,
    "stream-screen": stream_momentum_screen,
    "stream-enrich": stream_enrich_listings,
    "stream-audit": stream_history_audit,
    "stream-monitor": stream_feed_monitor,
    "stream-alerts": stream_revision_alerts,
    "query": run_query,
}

_SCREEN_COMMANDS = ("screen", "nightly", "cold-start")
# By default, reports print in full and other results print a preview. --show overrides this.
_REPORT_COMMANDS = (*_SCREEN_COMMANDS, "report", "inspect")
_PREVIEW_ROWS = 50
_ROWS_PER_PAGE = 1000

_HELP = {
    "primary": "the main exchange's symbol directory, a text file or a folder of them",
    "other": "the other exchanges' symbol directory",
    "line_end": "what ends a directory line (default: CR, LF or CRLF)",
    "responses": "the landed company lookups, as JSON lines",
    "feed": "the landed price downloads, as Parquet",
    "panels": "the landed wide price downloads, as Parquet",
    "downloads": "the landed Parquet or CSV files with columns like Close__ABC",
    "output": "the folder for watchlists, reports and repair lists",
    "landing": "the folder that the stream watches",
    "progress": "the folder in which the stream records its progress",
    "interval": "keep running, with a batch every so often, like '5 minutes'",
    "as_of": "the run date, YYYY-MM-DD (default: today)",
    "name": "one of: %(choices)s",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    spark = get_session()
    result = _call_with_options(COMMANDS[options.command], options, spark)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if options.save:
        result.rows.write.parquet(options.save)
    display_df = _format_for_display(options.command, result.rows)
    if options.show is None:
        _print_all(display_df)
    elif options.show:
        display_df.show(options.show, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = ArgumentParser(
        prog="closebell", description="Load and screen end-of-day prices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        _add_options(command, job)
        if inspect.signature(job).return_annotation is JobResult:
            row_limit = None if name in _REPORT_COMMANDS else _PREVIEW_ROWS
            help_text = f"rows to print (default: {row_limit or 'all'})"
            command.add_argument(
                "--show", type=int, default=row_limit, metavar="N", help=help_text
            )
            command.add_argument(
                "--save", metavar="FOLDER", help="write all rows there as Parquet"
            )
    return parser


def _add_options(parser: ArgumentParser, target: Callable) -> None:
    """Add an option for each job parameter, expanding dataclass parameters into their fields."""
    for name, parameter in inspect.signature(target).parameters.items():
        required = parameter.default is parameter.empty
        if name == "store":
            parser.add_argument(
                "--store", required=True, help="the folder of the stored tables"
            )
        elif name == "tickers":
            ticker_group = parser.add_mutually_exclusive_group(required=required)
            ticker_group.add_argument("--tickers", nargs="+", metavar="TICKER")
            ticker_group.add_argument(
                "--ticker-list", metavar="FILE", help="one ticker per line"
            )
        elif is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_option_settings(parameter)
            )


def _option_settings(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    settings: dict[str, Any] = {
        "help": _HELP.get(parameter.name, "default: %(default)s")
    }
    if parameter.default is not parameter.empty:
        settings["default"] = parameter.default
    elif arg_type is date:
        settings["default"] = date.today()
    else:
        settings["required"] = True

    if arg_type is bool:
        return settings | {"action": BooleanOptionalAction}
    if isinstance(parameter.default, tuple):
        return settings | {"nargs": "*", "metavar": "NAME"}
    if parameter.name == "name":
        return settings | {
            "choices": sorted(queries.get_queries_by_name()),
            "metavar": "QUERY",
        }
    return settings | {"type": date.fromisoformat if arg_type is date else arg_type}


def _call_with_options(
    target: Callable, options: Namespace, spark: SparkSession
) -> Any:
    """Call a job, or construct its rules, from the parsed options."""
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "store":
            kwargs[name] = Store(spark, options.store)
        elif name == "tickers" and options.ticker_list:
            kwargs[name] = read_ticker_list(spark, options.ticker_list)
        elif is_dataclass(parameter.annotation):
            kwargs[name] = _call_with_options(parameter.annotation, options, spark)
        else:
            value = getattr(options, name)
            kwargs[name] = tuple(value) if isinstance(value, list) else value
    return target(**kwargs)


def _format_for_display(command: str, df: DataFrame) -> DataFrame:
    if command in _SCREEN_COMMANDS:
        return format_results(df).orderBy("position")
    if command == "inspect":
        ticker_info_df = df.select("ticker", "status", "sector", "industry")
        return ticker_info_df.join(format_inspection(df), "ticker", "left").orderBy(
            "ticker"
        )
    return df


def _print_all(df: DataFrame) -> None:
    """Print all rows in column-aligned pages, fetching one partition at a time."""
    row_iter = (tuple(map(str, row)) for row in df.toLocalIterator())
    while page := list(islice(row_iter, _ROWS_PER_PAGE)):
        widths = [max(map(len, column)) for column in zip(df.columns, *page)]
        for cells in (df.columns, *page):
            print("  ".join(map(str.ljust, cells, widths)).rstrip())
