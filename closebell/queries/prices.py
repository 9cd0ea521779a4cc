"""Queries for planning, validating and loading price downloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.config import LoadRules
from closebell.operators import feed, loading, panels
from closebell.plans import prices
from closebell.queries.dataset import (
    AS_OF,
    JobSandbox,
    read_bars,
    read_input,
    read_listings,
    table_path,
)
from closebell.schemas import PRICE_FEED, PRICE_PANELS


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last stored date, after which the next incremental load resumes."""
    return loading.get_high_water_marks(read_bars(spark, data_dir))


def fetch_plan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Assign each listing to a request batch and determine its fetch start date."""
    marks_df = high_water_marks(spark, data_dir)
    return loading.build_fetch_plan(
        read_listings(spark, data_dir), marks_df, LoadRules(as_of)
    )


def download_requests(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the requests for the download client, each with its tickers and start date."""
    return loading.build_download_requests(fetch_plan(spark, data_dir, as_of))


def refresh_bars(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Backfill new tickers, incrementally load stale ones, and return the appended bars."""
    sandbox = JobSandbox(spark, data_dir)
    return prices.refresh_bars(sandbox.store, sandbox.feed, LoadRules(as_of)).rows


def refresh_bars_from_panels(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the incremental load on wide-format downloads and return the appended bars."""
    store = JobSandbox(spark, data_dir).store
    panels_path = table_path(data_dir, PRICE_PANELS)
    return prices.refresh_bars_from_panels(store, panels_path, LoadRules(as_of)).rows


def reload_all_bars(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Overwrite all bars with a full backfill and compare each ticker before and after."""
    sandbox = JobSandbox(spark, data_dir)
    return prices.reload_all_bars(sandbox.store, sandbox.feed, LoadRules(as_of)).rows


def upsert_revised_bars(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert the provider's latest bars and return the inserted and updated rows."""
    sandbox = JobSandbox(spark, data_dir)
    return prices.upsert_revised_bars(sandbox.store, sandbox.feed, as_of).rows


def conform_feed(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Cast the raw feed and deduplicate it by ticker and date, quarantining invalid rows."""
    sandbox = JobSandbox(spark, data_dir, empty=True)
    return prices.conform_feed(sandbox.store, sandbox.feed, as_of).rows


def unpivot_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format downloads into one bar per panel, ticker and date."""
    return panels.unpivot_panels(read_input(spark, data_dir, PRICE_PANELS))


def append_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each download can be appended as is without violating key constraints."""
    marks_df = high_water_marks(spark, data_dir)
    return loading.validate_downloads(read_input(spark, data_dir, PRICE_FEED), marks_df)


def feed_delivery_lag(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute delivery lag and revision counts per trading day."""
    return feed.compute_delivery_lag(read_input(spark, data_dir, PRICE_FEED), as_of)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers and bars delivered per month and overall."""
    return feed.estimate_coverage(read_input(spark, data_dir, PRICE_FEED))


def heavy_feed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tickers that account for at least 1% of feed rows."""
    return feed.find_heavy_hitters(read_input(spark, data_dir, PRICE_FEED))
