"""Reference DuckDB SQL for the audit and repair queries."""

from closebell.queries.common_sql import (
    BARS,
    MARKET_DAYS,
    LAST_STORED_DATES,
    REPAIR_LIST_TICKERS,
    LATEST_FEED,
    RETURNS,
    missing_bars_sql,
)

_HISTORY_SUMMARIES = f"""(
    SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
           count(*) - count(close) AS null_closes
    FROM {BARS} GROUP BY ticker)"""

AUDIT_HISTORY = f"""
    SELECT ticker, first_date, bars AS record_count,
           (DATE '2025-06-29' - first_date)::INT AS age_days
    FROM {_HISTORY_SUMMARIES} WHERE age_days > 60 AND bars < 220"""

DELETE_TICKER_BARS = (
    f"SELECT * FROM daily_bars ANTI JOIN {REPAIR_LIST_TICKERS} USING (ticker)"
)

CLEAR_BARS = """
    SELECT 'daily_bars' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
           'ticker,date,open,high,low,close,volume' AS column_names
    FROM daily_bars
    UNION ALL
    SELECT 'listings', count(*), count(*), 'ticker,exchange,asset_class,sector,industry'
    FROM listings"""

_UNFLAGGED_HIGH_WATER_MARKS = (
    f"(FROM {LAST_STORED_DATES} ANTI JOIN flagged USING (ticker))"
)

REPAIR_HISTORY = f"""
    WITH flagged AS ({AUDIT_HISTORY})
    SELECT *, 'kept' AS origin FROM daily_bars ANTI JOIN flagged USING (ticker)
    UNION ALL
    SELECT * EXCLUDE (status), if(ticker IN (SELECT ticker FROM flagged), 'reloaded', 'appended')
    FROM {missing_bars_sql(LATEST_FEED, marks=_UNFLAGGED_HIGH_WATER_MARKS)}"""

COMPACT_BAR_STORE = """
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar_no FROM daily_bars"""

REBASED_HISTORIES = f"""
    WITH compared AS (
        SELECT ticker, date, b.close / f.close AS ratio,
               count(*) OVER (PARTITION BY ticker) AS compared_bars
        FROM {BARS} b JOIN {LATEST_FEED} f USING (ticker, date) WHERE b.close > 0 AND f.close > 0
    )
    SELECT ticker, compared_bars, count(*) AS differing_bars, min(date) AS first_date,
           max(date) AS last_date, median(ratio) AS median_ratio
    FROM compared WHERE ratio < 0.99 OR ratio > 1.01
    GROUP BY ALL HAVING count(*) >= 20"""

STORE_STATUS = f"""
    SELECT exchange, asset_class, count(*) AS tickers, coalesce(sum(h.bars), 0)::BIGINT AS bars,
           count(*) FILTER (coalesce(sector, '') = '') AS pending_profiles,
           count(*) FILTER (sector = 'Error') AS failed_profiles,
           count(*) FILTER (last_date IS NULL) AS new_tickers,
           count(*) FILTER (last_date < DATE '2025-06-27') AS stale_tickers,
           count(*) FILTER (last_date >= DATE '2025-06-27') AS current_tickers,
           count(*) FILTER (h.bars < 220 AND DATE '2025-06-29' - first_date > 60) AS flagged_tickers
    FROM listings LEFT JOIN {_HISTORY_SUMMARIES} h USING (ticker) GROUP BY exchange, asset_class"""

HISTORY_COVERAGE = f"""
    WITH days AS {MARKET_DAYS}, histories AS (
        SELECT *,
               (SELECT count(*) FROM days WHERE date BETWEEN first_date AND last_date) - bars
                   AS missing_days,
               (SELECT count(*) FROM days WHERE date > last_date) AS days_behind
        FROM {_HISTORY_SUMMARIES}
    )
    SELECT ticker, exchange IS NOT NULL AS listed, coalesce(bars, 0) AS record_count, first_date,
           last_date, coalesce(null_closes, 0) AS null_closes, missing_days, days_behind
    FROM histories FULL JOIN listings USING (ticker)"""

HISTORY_GAPS = f"""
    SELECT ticker, min(d.date) AS gap_start, max(d.date) AS gap_end, count(*) AS missing_days
    FROM (SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS before
          FROM daily_bars) b
    JOIN {MARKET_DAYS} d ON d.date > b.before AND d.date < b.date
    GROUP BY ticker, b.date"""

BAR_SANITY_AUDIT = f"""
    WITH bars AS {BARS}
    SELECT ticker, date, 'missing_value' AS problem FROM bars
    WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
    UNION ALL
    SELECT ticker, date, 'non_positive_price' FROM bars
    WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    UNION ALL
    SELECT ticker, date, 'negative_volume' FROM bars WHERE volume < 0
    UNION ALL
    SELECT ticker, date, 'high_below_low' FROM bars WHERE high < low
    UNION ALL
    SELECT ticker, date, 'outside_range' FROM bars
    WHERE high >= low AND (open > high OR open < low OR close > high OR close < low)"""

RETURN_OUTLIERS = f"""
    WITH RECURSIVE passes AS (
        SELECT *, 0 AS round_no, false AS removed, true AS goes_on FROM {RETURNS}
        UNION ALL
        SELECT *, bool_or(removed) OVER (PARTITION BY ticker)
        FROM (
            SELECT ticker, date, log_return, round_no + 1,
                   coalesce(abs(log_return - avg(log_return) OVER remaining)
                            > 5 * nullif(stddev_samp(log_return) OVER remaining, 0), false)
                       AS removed
            FROM passes WHERE goes_on AND NOT passes.removed
            WINDOW remaining AS (PARTITION BY ticker))
    )
    SELECT ticker, date, log_return, round_no FROM passes WHERE removed"""
