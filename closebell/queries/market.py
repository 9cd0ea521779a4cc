"""Queries for per-bar and per-ticker indicators and market-wide analytics."""

from pyspark.sql import DataFrame, SparkSession

from closebell.config import ScreenRules
from closebell.operators import (
    bars,
    correlation,
    indicators,
    market,
    similarity,
    snapshots,
)
from closebell.queries.dataset import read_bars, read_input, read_market
from closebell.schemas import BAR_KEY, METRIC_COLUMNS, REPAIR_LIST
from closebell.sources.landing import parse_tickers


def metric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, liquidity, range and gain indicators of every bar."""
    panel = indicators.with_indicators(read_bars(spark, data_dir))
    return panel.select(*BAR_KEY, *METRIC_COLUMNS, "daily_range_factor")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest non-null prices and indicators, as used by the screen."""
    columns = ("open", "high", "low", "volume", *METRIC_COLUMNS)
    return snapshots.build_latest_snapshot(read_bars(spark, data_dir), columns=columns)


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators of each ticker's last bar, as used by ticker inspection."""
    return snapshots.get_last_bar_metrics(read_bars(spark, data_dir))


def stale_snapshot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in the screen's snapshot that are forward-filled from an earlier bar."""
    return snapshots.find_stale_values(read_bars(spark, data_dir))


def dollar_volume_20_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's dollar volume with its 20-bar moving average."""
    return indicators.compute_liquidity(
        read_bars(spark, data_dir), 20, ScreenRules.min_dollar_volume
    )


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly bars."""
    return bars.weekly_bars(read_bars(spark, data_dir))


def lookup_ticker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the history and listing of each ticker in the repair list."""
    tickers = parse_tickers(read_input(spark, data_dir, REPAIR_LIST))
    return bars.lookup_bars(*read_market(spark, data_dir), tickers)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and tickers above their moving average, by date and exchange."""
    return market.compute_market_breadth(*read_market(spark, data_dir))


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a close crosses its 200-bar moving average."""
    return market.find_trend_crossovers(read_bars(spark, data_dir))


def relative_strength_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily percentile rank by six-month gain."""
    return market.compute_relative_strength(read_bars(spark, data_dir))


def top_gainers_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tickers by one-month gain for each industry and date."""
    return market.rank_top_gainers_by_industry(*read_market(spark, data_dir))


def industry_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise three-month gains per industry, per sector and for the market."""
    return market.compute_industry_momentum(*read_market(spark, data_dir))


def approx_daily_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market-wide gain quantiles for each date."""
    return market.estimate_daily_thresholds(read_bars(spark, data_dir))


def approx_liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dollar volume quantiles per month, exchange and asset class."""
    return market.estimate_liquidity_profile(*read_market(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs in the same industry with highly correlated returns."""
    return correlation.correlated_pairs(*read_market(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components of the graph of highly correlated pairs."""
    return correlation.comovement_groups(*read_market(spark, data_dir))


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the whole market for pairs with near-identical returns."""
    return similarity.find_similar_tickers(read_bars(spark, data_dir))
