"""Streaming queries, each replaying a data directory's feed with a restart halfway through."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebell.queries.dataset import AS_OF, JobSandbox
from closebell.schemas import (
    PRICE_FEED,
    PROFILE_RESPONSES,
    REVISION_ALERTS,
    SCREEN_RESULTS,
)
from closebell.streaming import bars, listings, monitoring, screening


def stream_refresh_bars(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the append-only load as a stream and return the bars ingested from the feed."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.replay(PRICE_FEED, bars.stream_refresh_bars, as_of)
    return sandbox.store.bars.read().filter("download_id IS NOT NULL")


def stream_upsert_bars(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert late and revised bars as they arrive and return the full bars table."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.replay(PRICE_FEED, bars.stream_upsert_bars, as_of)
    return sandbox.store.bars.read()


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update each ticker's indicators as downloads arrive and return the final state."""
    sandbox = JobSandbox(spark, data_dir, empty=True)
    sandbox.replay(PRICE_FEED, screening.stream_latest_metrics, as_of)
    return screening.read_latest_metrics(sandbox.store)


def stream_momentum_screen(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rerun the screen after each micro-batch and return the final leaders."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.store.bars.clear()
    sandbox.replay(
        PRICE_FEED,
        partial(screening.stream_momentum_screen, output=sandbox.output),
        as_of,
    )
    return sandbox.store.table(SCREEN_RESULTS).read()


def stream_enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich pending listings as profile responses arrive and return all listings."""
    sandbox = JobSandbox(spark, data_dir)
    sandbox.replay(PROFILE_RESPONSES, listings.stream_enrich_listings)
    return sandbox.store.listings.read()


def stream_history_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Track each ticker's delivered history as downloads arrive and flag incomplete histories."""
    sandbox = JobSandbox(spark, data_dir, empty=True)
    sandbox.replay(PRICE_FEED, monitoring.stream_history_audit, as_of)
    return monitoring.read_history_audit(sandbox.store, as_of)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's downloads, empty rows and invalid keys per hour."""
    sandbox = JobSandbox(spark, data_dir, empty=True)
    sandbox.replay(PRICE_FEED, monitoring.stream_feed_monitor)
    return monitoring.read_feed_monitor(sandbox.store)


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Emit an alert whenever the provider revises a closing price and return all alerts."""
    sandbox = JobSandbox(spark, data_dir, empty=True)
    sandbox.replay(PRICE_FEED, monitoring.stream_revision_alerts, as_of)
    return sandbox.store.table(REVISION_ALERTS).read()
