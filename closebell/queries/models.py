"""Model queries: forecasts, clusters, a market factor, sector labels and corruption scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.models import corruption, factor, forecasts, sectors, styles
from closebell.queries.dataset import (
    AS_OF,
    read_bars,
    read_input,
    read_listings,
    read_market,
)
from closebell.schemas import PROFILE_RESPONSES


def forward_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the one-month forward return on the gains over each horizon."""
    return forecasts.forward_return_regression(read_bars(spark, data_dir))


def adr_forecast(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Forecast the average daily range for bars in the ``as_of`` year, training on prior years."""
    return forecasts.forecast_adr(
        read_bars(spark, data_dir), cutoff=date(as_of.year, 1, 1)
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common market factor from the daily returns of all tickers."""
    return factor.market_factor(read_bars(spark, data_dir))


def ticker_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tickers by price, liquidity and daily range."""
    return styles.style_clusters(read_bars(spark, data_dir))


def sector_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's sector from its business description."""
    responses = read_input(spark, data_dir, PROFILE_RESPONSES)
    return sectors.predict_sectors(read_listings(spark, data_dir), responses)


def corrupt_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each ticker's history relative to its peer group."""
    return corruption.corruption_scores(*read_market(spark, data_dir))
