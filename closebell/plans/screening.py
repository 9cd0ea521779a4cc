"""Jobs that run the momentum screen, export the watchlist and inspect individual tickers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import ScreenRules
from closebell.operators import inspection
from closebell.operators.bars import Tickers, ticker_frame
from closebell.operators.materialize import materialize
from closebell.operators.ordering import with_global_position
from closebell.operators.reports import build_watchlist, build_csv_lines
from closebell.operators.screen import run_momentum_screen
from closebell.operators.snapshots import build_latest_snapshot
from closebell.plans.result import JobResult, finish_job
from closebell.sources.exports import (
    get_report_name,
    get_watchlist_name,
    write_report,
    write_watchlist,
)
from closebell.sources.store import Store


def run_screen(store: Store, screen: ScreenRules = ScreenRules()) -> JobResult:
    """Rank the momentum leaders and report the thresholds and the excluded and found counts."""
    snapshot = build_latest_snapshot(store.read_bars(), screen.windows)
    result = run_momentum_screen(snapshot, store.read_listings(), screen)
    counts = {"excluded": result.excluded, "found": result.found}
    return finish_job("run_screen", result.results, **result.thresholds, **counts)


def export_watchlist(results: DataFrame, output: str, as_of: date) -> JobResult:
    """Write the screen results as the watchlist for ``as_of``, skipping the write if empty."""
    watchlist = materialize(build_watchlist(results))
    if watchlist.rows:
        write_watchlist(watchlist.frame, output, as_of)
    name_col = F.lit(get_watchlist_name(as_of)).alias("name")
    return finish_job(
        "export_watchlist",
        watchlist.frame.select(name_col, "*"),
        written=bool(watchlist.rows),
    )


def screen_and_export(
    store: Store, output: str, as_of: date, screen: ScreenRules = ScreenRules()
) -> JobResult:
    """Run the screen, write the dated watchlist and report, and return the momentum leaders.

    Nothing is written if the screen has no results.
    """
    result = run_screen(store, screen)
    if result.report["found"]:
        _write_exports(result.rows, output, as_of)
    return result


def export_report(
    store: Store, output: str, as_of: date, screen: ScreenRules = ScreenRules()
) -> JobResult:
    """Run the screen, write the exports and read the CSV report back, one row per record."""
    result = run_screen(store, screen)
    lines = store.spark.createDataFrame([], "position long, line string")
    if result.report["found"]:
        lines = with_global_position(
            _write_exports(result.rows, output, as_of), ["file", "place"]
        ).frame
    name_col = F.lit(get_report_name(as_of)).alias("name")
    return JobResult(
        lines.select(name_col, F.expr("position - 1 AS line_no"), "line"), result.report
    )


def inspect_tickers(
    store: Store, tickers: Tickers | None = None, screen: ScreenRules = ScreenRules()
) -> JobResult:
    """Check one or more tickers (all by default) against the screen criteria."""
    bars = store.read_bars(tickers)
    listings = store.read_listings(tickers)
    inspected = inspection.inspect_tickers(bars, listings, screen)
    if tickers is not None:
        requested_tickers = ticker_frame(store.spark, tickers)
        inspected = requested_tickers.join(inspected, "ticker", "left").fillna(
            {"status": "no_listing"}
        )
    return JobResult(inspected, {})


def _write_exports(leaders: DataFrame, output: str, as_of: date) -> DataFrame:
    write_watchlist(build_watchlist(leaders), output, as_of)
    return write_report(build_csv_lines(leaders), output, as_of)
