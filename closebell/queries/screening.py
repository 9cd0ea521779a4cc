"""Queries for the momentum screen, its stages and reports, and ticker inspection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from closebell.config import LoadRules, ScreenRules
from closebell.operators import backtest, reports, screen, screen_variants
from closebell.operators.snapshots import build_latest_snapshot
from closebell.plans import routines, screening
from closebell.queries.dataset import (
    AS_OF,
    LINE_END,
    JobSandbox,
    read_input,
    read_market,
)
from closebell.schemas import (
    OTHER_DIRECTORY,
    PRIMARY_DIRECTORY,
    REPAIR_LIST,
    SCREEN_SETTINGS,
)
from closebell.sources.landing import read_ticker_list
from closebell.sources.store import Store


def momentum_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the liquid, volatile, up-trending tickers that lead on any gain horizon."""
    return screening.run_screen(Store(spark, data_dir)).rows


def screen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked leaders with their metrics formatted for display."""
    return reports.format_results(momentum_screen(spark, data_dir))


def screen_report_export(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export the full report as a dated CSV next to the watchlist and read it back."""
    sandbox = JobSandbox(spark, data_dir)
    return screening.export_report(sandbox.store, sandbox.output, as_of).rows


def watchlist_export(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export the leaders as a dated watchlist and return the exported line."""
    output = JobSandbox(spark, data_dir).output
    return screening.export_watchlist(
        momentum_screen(spark, data_dir), output, as_of
    ).rows


def screen_candidates(
    spark: SparkSession,
    data_dir: str,
    rules: ScreenRules = ScreenRules(excluded_sectors=("Energy",)),
) -> DataFrame:
    """Return the tickers that pass all criteria, also excluding the Energy sector by default."""
    return _load_candidates(spark, data_dir, rules).select(*screen.CANDIDATE_COLUMNS)


def gain_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum gain for a candidate to qualify as a leader on each horizon."""
    return screen.compute_gain_thresholds(_load_candidates(spark, data_dir))


def leaders_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the leaders of each horizon by that horizon's gain."""
    return screen.rank_leaders_by_horizon(_load_candidates(spark, data_dir))


def explain_screen_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker with the screen stage that filtered it out, if any."""
    bars, listings = read_market(spark, data_dir)
    return screen.classify_screen_outcomes(build_latest_snapshot(bars), listings)


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers that pass each stage of the screen."""
    return screen.build_screen_funnel(explain_screen_misses(spark, data_dir))


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the leaders of each sector using per-sector thresholds."""
    return screen_variants.select_sector_leaders(_load_candidates(spark, data_dir))


def screen_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the screen once per saved set of user settings."""
    settings = read_input(spark, data_dir, SCREEN_SETTINGS)
    return screen_variants.sweep_settings(*read_market(spark, data_dir), settings)


def watchlist_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the tickers that entered, left or stayed on the watchlist over the past week."""
    week_before = as_of - timedelta(weeks=1)
    return screen_variants.diff_watchlists(
        *read_market(spark, data_dir), week_before, as_of
    )


def screen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the ranked leaders for every historical trading day."""
    return backtest.screen_history(*read_market(spark, data_dir))


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's streaks of consecutive trading days on the watchlist."""
    return backtest.leader_streaks(*read_market(spark, data_dir))


def screen_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-month forward returns of each day's leaders and remaining candidates."""
    return backtest.forward_returns(*read_market(spark, data_dir))


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio of each day's leaders, reporting equity, drawdown and turnover."""
    return backtest.portfolio_history(*read_market(spark, data_dir))


def inspect_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ticker's latest bar against the six screen criteria."""
    return screening.inspect_tickers(Store(spark, data_dir)).rows


def inspection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted inspection report for the tickers in the repair list."""
    sandbox = JobSandbox(spark, data_dir)
    tickers = read_ticker_list(spark, sandbox.land_lines(REPAIR_LIST))
    return reports.format_inspection(
        screening.inspect_tickers(sandbox.store, tickers).rows
    )


def nightly_refresh_and_screen(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Enrich listings, load new bars, run and export the screen, and return the leaders."""
    sandbox = JobSandbox(spark, data_dir)
    responses = sandbox.land_profiles()
    return routines.nightly(
        sandbox.store, responses, sandbox.feed, sandbox.output, LoadRules(as_of)
    ).rows


def cold_start_screen(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bootstrap a store from raw directories, profiles and prices, and return the leaders."""
    sandbox = JobSandbox(spark, data_dir, empty=True)
    return routines.cold_start(
        sandbox.store,
        primary=sandbox.land_lines(PRIMARY_DIRECTORY),
        other=sandbox.land_lines(OTHER_DIRECTORY),
        responses=sandbox.land_profiles(),
        feed=sandbox.feed,
        output=sandbox.output,
        load=LoadRules(as_of),
        line_end=LINE_END,
    ).rows


def _load_candidates(
    spark: SparkSession, data_dir: str, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    bars, listings = read_market(spark, data_dir)
    return screen.find_candidates(
        build_latest_snapshot(bars, rules.windows), listings, rules
    )
