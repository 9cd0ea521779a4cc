"""Queries that audit, repair and compact the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.config import LoadRules
from closebell.operators import quality, returns, splits
from closebell.operators.bars import with_bar_number
from closebell.operators.feed import newest_bars, filter_valid_rows
from closebell.operators.screen import run_momentum_screen
from closebell.operators.snapshots import build_latest_snapshot
from closebell.plans import maintenance
from closebell.queries.dataset import (
    AS_OF,
    JobSandbox,
    read_bars,
    read_input,
    read_listings,
    read_market,
)
from closebell.schemas import PRICE_FEED, REPAIR_LIST
from closebell.sources.landing import read_ticker_list


def audit_history(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find the tickers with too few bars for their age and write them as a repair list."""
    sandbox = JobSandbox(spark, data_dir)
    return maintenance.audit_history(sandbox.store, sandbox.output, as_of).rows


def delete_ticker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the bars of the tickers in the repair list and return the remaining bars."""
    sandbox = JobSandbox(spark, data_dir)
    tickers = read_ticker_list(spark, sandbox.land_lines(REPAIR_LIST))
    return maintenance.delete_ticker_bars(sandbox.store, tickers).rows


def clear_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the bars, keep the listings, and return both row counts before and after."""
    return maintenance.clear_bars(JobSandbox(spark, data_dir).store).rows


def repair_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Audit, delete and reload in a single commit, and return each bar with its origin."""
    sandbox = JobSandbox(spark, data_dir)
    return maintenance.repair_history(
        sandbox.store, sandbox.feed, sandbox.output, LoadRules(as_of)
    ).rows


def compact_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the bars sorted by ticker and date, and return them numbered per ticker."""
    return with_bar_number(
        maintenance.compact_bars(JobSandbox(spark, data_dir).store).rows
    )


def rebased_histories(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the tickers whose stored prices no longer match the provider's."""
    sandbox = JobSandbox(spark, data_dir)
    return maintenance.find_rebased_histories(
        sandbox.store, sandbox.feed, sandbox.output, as_of
    ).rows


def detected_splits(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the stock splits that left a stored history mixing pre- and post-split prices."""
    return splits.find_splits(
        read_bars(spark, data_dir), _read_latest_feed_bars(spark, data_dir, as_of)
    )


def split_adjusted_bars(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split-adjust each stored history to the share basis of its last bar."""
    latest_feed_bars = _read_latest_feed_bars(spark, data_dir, as_of)
    return splits.adjust_for_splits(read_bars(spark, data_dir), latest_feed_bars)


def split_adjusted_screen(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the screen on split-adjusted bars so that reverse splits are not counted as gains."""
    snapshot = build_latest_snapshot(split_adjusted_bars(spark, data_dir, as_of))
    return run_momentum_screen(snapshot, read_listings(spark, data_dir)).results


def store_status(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the listings that each job needs to process, by exchange and asset class."""
    return quality.summarize_store_status(*read_market(spark, data_dir), as_of)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's history length and number of missing trading days."""
    return quality.compute_history_coverage(*read_market(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps within each ticker's history."""
    return quality.find_history_gaps(read_bars(spark, data_dir))


def bar_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars with missing or invalid values."""
    return quality.find_bar_violations(read_bars(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-ticker return outliers, which suggest bad ticks or unadjusted splits."""
    return returns.find_return_outliers(read_bars(spark, data_dir))


def _read_latest_feed_bars(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return newest_bars(
        filter_valid_rows(read_input(spark, data_dir, PRICE_FEED), as_of)
    )
