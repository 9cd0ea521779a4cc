"""Shared SQL fragments for the DuckDB reference queries.

They are deliberately simple and share no code with the Spark jobs that they validate.
Fragments that return rows are parenthesised subqueries.
"""

# Parquet statistics exclude NaN, and DuckDB relies on them to constant-fold ``isnan`` to false.
NAN_TO_NULL_COLUMNS = ", ".join(
    f"if({price_col}::VARCHAR LIKE '%nan', NULL, {price_col}) AS {price_col}"
    for price_col in ("open", "high", "low", "close")
)

BARS = f"(SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM daily_bars)"

MARKET_DAYS = """(
    SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM daily_bars GROUP BY date)"""

LAST_STORED_DATES = (
    "(SELECT ticker, max(date) AS last_date FROM daily_bars GROUP BY ticker)"
)

TYPED_FEED = rf"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '\d\d\d\d-\d\d-\d\d') AND date >= '0001'
             THEN try_cast(date AS DATE) END AS date,
        {NAN_TO_NULL_COLUMNS})
    FROM price_feed)"""

VALID_FEED = f"""(
    SELECT DISTINCT * FROM {TYPED_FEED}
    WHERE ticker IS NOT NULL AND open IS NOT NULL AND date <= DATE '2025-06-29')"""

LATEST_FEED = f"""(
    SELECT ticker, date, open, high, low, close, volume, download_id FROM {VALID_FEED}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY download_id DESC) = 1)"""

REPAIR_LIST_TICKERS = r"""(
    SELECT DISTINCT regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS ticker
    FROM repair_list WHERE ticker <> '')"""

RETURNS = f"""(
    SELECT ticker, date, ln(close / before) AS log_return
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS before FROM {BARS})
    WHERE close > 0 AND before > 0)"""

METRICS = "close, ma200, avg_dollar_volume, adr_percent, gain_1m, gain_3m, gain_6m"

PASSES_MINIMUMS = "avg_dollar_volume >= 5000000 AND adr_percent >= 7 AND close >= 2"
PASSES_EXCLUSIONS = f"{PASSES_MINIMUMS} AND industry IS DISTINCT FROM 'Biotechnology'"
PASSES_TREND = f"{PASSES_EXCLUSIONS} AND (ma200 IS NULL OR close >= ma200)"


def trailing_aggregate_sql(agg_func: str, expr: str, window_size: int) -> str:
    """Return SQL for a per-ticker rolling aggregate, null if the window is short or has nulls."""
    frame = f"(PARTITION BY ticker ORDER BY date ROWS {window_size - 1} PRECEDING)"
    return f"if(count({expr}) OVER {frame} = {window_size}, {agg_func}({expr}) OVER {frame}, NULL)"


def name_or_default_sql(column: str, default: str) -> str:
    """Return SQL that replaces a null or placeholder sector or industry with ``default``."""
    return f"CASE WHEN {column} NOT IN ('', 'N/A', 'Error') THEN {column} ELSE {default} END"


def indicator_panel_sql(bars: str = BARS) -> str:
    """Return a subquery that adds the indicator columns to each bar."""
    return f"""(
        SELECT ticker, date, open, high, low, volume, close,
               {trailing_aggregate_sql("avg", "close", 200)} AS ma200,
               close * volume AS avg_dollar_volume,
               100 * ({trailing_aggregate_sql("avg", "daily_range_factor", 20)} - 1) AS adr_percent,
               100 * (close / nullif({trailing_aggregate_sql("min", "low", 21)}, 0) - 1) AS gain_1m,
               100 * (close / nullif({trailing_aggregate_sql("min", "low", 63)}, 0) - 1) AS gain_3m,
               100 * (close / nullif({trailing_aggregate_sql("min", "low", 126)}, 0) - 1) AS gain_6m,
               daily_range_factor
        FROM (SELECT *, high / nullif(low + 1e-9, 0) AS daily_range_factor FROM {bars}))"""


def snapshot_sql(bars: str = BARS) -> str:
    """Return a subquery for the latest non-null value of each column per ticker."""
    return f"""(
        SELECT ticker, max(date) AS date,
               arg_max(COLUMNS(* EXCLUDE (ticker, date, daily_range_factor)), date)
        FROM {indicator_panel_sql(bars)} GROUP BY ticker)"""


def last_bars(bars: str = BARS) -> str:
    """Return a subquery for each ticker's last bar and its indicators."""
    return f"""(
        SELECT ticker, count(*) OVER (PARTITION BY ticker) AS bar_count, date, {METRICS}
        FROM {indicator_panel_sql(bars)} QUALIFY date = max(date) OVER (PARTITION BY ticker))"""


def missing_bars_sql(
    feed: str, listings: str = "listings", marks: str = LAST_STORED_DATES
) -> str:
    """Return a subquery for the feed rows that an incremental load appends.

    ``marks`` provides each ticker's high-water mark as ``last_date``.
    """
    return f"""(
        SELECT ticker, date, open, high, low, close, volume,
               CASE WHEN last_date IS NULL THEN 'new' ELSE 'stale' END AS status
        FROM {feed} JOIN {listings} USING (ticker) LEFT JOIN {marks} USING (ticker)
        WHERE (last_date IS NULL AND date >= DATE '2023-06-30')
           OR (last_date < DATE '2025-06-27' AND date > last_date))"""
