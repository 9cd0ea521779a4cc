"""Tests that approximate aggregates match exact results within their stated error bounds."""

import math

import pytest

from closebell.queries import market, market_sql, prices, prices_sql
from tests.builders import collect_sorted_rows
from tests.comparison import fetch_sql_rows

QUANTILES = {"1m": 0.5, "3m": 0.6, "6m": 0.6}


def is_near_quantile(
    estimate: float, sorted_values: list[float], probability: float
) -> bool:
    """Return whether the estimate is within 1% rank error of the exact quantile."""
    count = len(sorted_values)
    min_rank = max(math.floor((probability - 0.01) * count), 1)
    max_rank = min(math.ceil((probability + 0.01) * count) + 1, count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_daily_thresholds_are_within_error_bounds(spark, data_dir):
    exact_rows = fetch_sql_rows(market_sql.SORTED_DAILY_GAINS, data_dir)
    approx_rows = collect_sorted_rows(market.approx_daily_thresholds(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [
        (day, horizon, len(gains)) for day, horizon, gains in exact_rows
    ]
    for (*_, threshold), (_, horizon, gains) in zip(approx_rows, exact_rows):
        assert is_near_quantile(threshold, gains, QUANTILES[horizon])


def test_liquidity_profile_is_within_error_bounds(spark, data_dir):
    exact_rows = fetch_sql_rows(market_sql.SORTED_MONTHLY_DOLLAR_VOLUMES, data_dir)
    approx_rows = collect_sorted_rows(market.approx_liquidity_profile(spark, data_dir))
    assert [row[:5] for row in approx_rows] == [row[:5] for row in exact_rows]
    for row, (*_, values) in zip(approx_rows, exact_rows):
        assert row[5] <= row[6] <= row[7]
        assert all(
            is_near_quantile(estimate, values, q)
            for estimate, q in zip(row[5:], (0.1, 0.5, 0.9))
        )


def test_feed_coverage_is_within_error_bounds(spark, data_dir):
    exact_rows = fetch_sql_rows(prices_sql.EXACT_FEED_COVERAGE, data_dir)
    assert collect_sorted_rows(prices.approx_feed_coverage(spark, data_dir)) == [
        (
            period,
            row_count,
            pytest.approx(ticker_count, rel=0.03),
            pytest.approx(bar_count, rel=0.03),
        )
        for period, row_count, ticker_count, bar_count in exact_rows
    ]
