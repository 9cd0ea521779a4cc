"""Data quality checks on stored bars: short histories, gaps, invalid values and outdated prices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import AuditRules, LoadRules
from closebell.functions.dates import age_days
from closebell.operators.bars import market_days, nan_to_null
from closebell.operators.loading import load_status
from closebell.operators.profiles import HAS_FAILED, IS_PENDING
from closebell.operators.rolling import TICKER_WINDOW_SPEC
from closebell.schemas import BAR_KEY, BAR_VALUE_COLUMNS

# SQL predicates that match invalid bars. NaN prices must already have been converted to null.
BAR_QUALITY_CHECKS = {
    "missing_value": " OR ".join(f"{column} IS NULL" for column in BAR_VALUE_COLUMNS),
    "non_positive_price": "least(open, high, low, close) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high < low",
    "outside_range": "high >= low AND (greatest(open, close) > high OR least(open, close) < low)",
}


def summarize_histories(bars: DataFrame) -> DataFrame:
    """Compute ``record_count``, ``first_date``, ``last_date`` and ``null_closes`` per ticker."""
    return (
        nan_to_null(bars)
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("count_if(close IS NULL) AS null_closes"),
        )
    )


def is_incomplete(as_of: date, rules: AuditRules = AuditRules()) -> Column:
    """Check whether a summarised history has too few bars for its age (e.g. a partial download)."""
    exceeds_min_age = age_days("first_date", as_of) > rules.min_age_days
    return exceeds_min_age & (F.col("record_count") < rules.min_bars)


def audit_histories(
    bars: DataFrame, as_of: date, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Return each ticker's date range, age and bar count, with incomplete histories ``flagged``."""
    return summarize_histories(bars).select(
        "ticker",
        "first_date",
        "last_date",
        "record_count",
        age_days("first_date", as_of).alias("age_days"),
        is_incomplete(as_of, rules).alias("flagged"),
    )


def with_calendar_counts(histories: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count trading days missing within (``missing_days``) and after (``days_behind``) a history."""
    start_days = calendar.selectExpr("date AS first_date", "day_no AS _first")
    end_days = calendar.selectExpr(
        "date AS last_date", "day_no AS _last", "last_day_no"
    )
    return (
        histories.join(start_days, "first_date")
        .join(end_days, "last_date")
        .selectExpr(
            *histories.columns,
            "_last - _first + 1 - record_count AS missing_days",
            "bigint(last_day_no - _last) AS days_behind",
        )
    )


def compute_history_coverage(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute history coverage for every ticker that has bars, a listing or both."""
    return (
        with_calendar_counts(summarize_histories(bars), market_days(bars))
        .join(listings, "ticker", "full")
        .selectExpr(
            "ticker",
            "exchange IS NOT NULL AS listed",
            "coalesce(record_count, 0) AS record_count",
            "first_date",
            "last_date",
            "coalesce(null_closes, 0) AS null_closes",
            "missing_days",
            "days_behind",
        )
    )


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Return each range of trading days missing between consecutive bars of a ticker."""
    calendar = market_days(bars)
    gap_starts = calendar.selectExpr(
        "date AS before", "day_no AS before_no", "next_day AS gap_start"
    )
    gap_ends = calendar.selectExpr("date", "day_no", "previous_day AS gap_end")
    return (
        bars.selectExpr(*BAR_KEY, f"lag(date) OVER ({TICKER_WINDOW_SPEC}) AS before")
        .filter("datediff(date, before) > 1")
        .join(gap_starts, "before")
        .join(gap_ends, "date")
        .selectExpr(
            "ticker", "gap_start", "gap_end", "day_no - before_no - 1L AS missing_days"
        )
        .filter("missing_days > 0")
    )


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed check in ``BAR_QUALITY_CHECKS``."""
    violations = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in BAR_QUALITY_CHECKS.items()
    )
    return (
        nan_to_null(bars)
        .filter(
            " OR ".join(f"({predicate})" for predicate in BAR_QUALITY_CHECKS.values())
        )
        .selectExpr(*BAR_KEY, f"explode(array({violations})) AS problem")
        .filter("problem IS NOT NULL")
    )


def rebased_histories(
    bars: DataFrame,
    latest_feed_bars: DataFrame,
    tolerance: float = 0.01,
    min_mismatches: int = 20,
) -> DataFrame:
    """Return tickers where at least ``min_mismatches`` stored closes differ from the latest feed."""
    feed_closes = latest_feed_bars.filter("close > 0").selectExpr(
        *BAR_KEY, "close AS feed_close"
    )
    mismatch_filter = (
        f"FILTER (WHERE ratio < {1 - tolerance!r}D OR ratio > {1 + tolerance!r}D)"
    )
    return (
        nan_to_null(bars)
        .filter("close > 0")
        .join(feed_closes, list(BAR_KEY))
        .selectExpr(*BAR_KEY, "close / feed_close AS ratio")
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS compared_bars"),
            F.expr(f"count(*) {mismatch_filter} AS differing_bars"),
            F.expr(f"min(date) {mismatch_filter} AS first_date"),
            F.expr(f"max(date) {mismatch_filter} AS last_date"),
            F.expr(f"median(ratio) {mismatch_filter} AS median_ratio"),
        )
        .filter(f"differing_bars >= {min_mismatches}")
    )


def summarize_store_status(
    bars: DataFrame, listings: DataFrame, as_of: date, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Count the listings in each job's backlog, per exchange and asset class."""
    return (
        listings.join(summarize_histories(bars), "ticker", "left")
        .withColumn("status", load_status(LoadRules(as_of)))
        .groupBy("exchange", "asset_class")
        .agg(
            F.expr("count(*) AS tickers"),
            F.expr("coalesce(sum(record_count), 0) AS bars"),
            F.expr(f"count_if({IS_PENDING}) AS pending_profiles"),
            F.expr(f"count_if({HAS_FAILED}) AS failed_profiles"),
            *(
                F.expr(f"count_if(status = '{status}') AS {status}_tickers")
                for status in ("new", "stale", "current")
            ),
            F.count_if(is_incomplete(as_of, rules)).alias("flagged_tickers"),
        )
    )
