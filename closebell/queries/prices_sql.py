"""DuckDB reference SQL for the price loading queries."""

from closebell.queries.common_sql import (
    BARS,
    LAST_STORED_DATES,
    LATEST_FEED,
    TYPED_FEED,
    VALID_FEED,
    NAN_TO_NULL_COLUMNS,
    missing_bars_sql,
)

HIGH_WATER_MARKS = f"SELECT * FROM {LAST_STORED_DATES}"

FETCH_PLAN = f"""
    WITH numbered AS (
        SELECT ticker, row_number() OVER (ORDER BY ticker) AS position,
               (position + 499) // 500 AS batch_id,
               CASE WHEN last_date IS NULL THEN 'new'
                    WHEN last_date < DATE '2025-06-27' THEN 'stale'
                    ELSE 'current' END AS status,
               last_date
        FROM listings LEFT JOIN {LAST_STORED_DATES} USING (ticker)
    )
    SELECT *, CASE status WHEN 'new' THEN DATE '2023-06-30'
                          WHEN 'stale' THEN min(last_date) OVER (PARTITION BY batch_id, status) + 1
              END AS start_date
    FROM numbered"""

DOWNLOAD_REQUESTS = f"""
    SELECT batch_id, status, start_date, count(*) AS ticker_count,
           string_agg(ticker, ',' ORDER BY position) AS tickers
    FROM ({FETCH_PLAN}) WHERE start_date IS NOT NULL GROUP BY ALL"""

REFRESH_BARS = f"SELECT * FROM {missing_bars_sql(LATEST_FEED)}"

UNPIVOT_PANELS = f"""
    WITH cells AS (
        SELECT panel_id, tickers[i] AS ticker, date, open[i] AS open, high[i] AS high,
               low[i] AS low, close[i] AS close, try_cast(trunc(volume[i]) AS BIGINT) AS volume, i
        FROM (SELECT *, generate_subscripts(tickers, 1) AS i FROM price_panels)
    )
    SELECT * EXCLUDE (i) FROM (SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM cells)
    WHERE ticker IS NOT NULL AND open IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY panel_id, ticker, date ORDER BY i) = 1"""

_LATEST_PANEL_BARS = f"""(
    FROM ({UNPIVOT_PANELS}) WHERE date <= DATE '2025-06-29'
    QUALIFY panel_id = max(panel_id) OVER (PARTITION BY ticker, date))"""

REFRESH_BARS_FROM_PANELS = f"SELECT * FROM {missing_bars_sql(_LATEST_PANEL_BARS)}"

RELOAD_ALL_BARS = f"""
    WITH before AS (SELECT ticker, count(*) AS bars FROM daily_bars GROUP BY ticker),
    after AS (
        SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
               avg(close) AS mean_close, try_cast(sum(volume) AS BIGINT) AS total_volume
        FROM {LATEST_FEED} JOIN listings USING (ticker)
        WHERE date >= DATE '2023-06-30' GROUP BY ticker
    )
    SELECT ticker, coalesce(before.bars, 0) AS bars_before, coalesce(after.bars, 0) AS bars_after,
           first_date, last_date, mean_close, total_volume
    FROM before FULL JOIN after USING (ticker)"""

UPSERT_REVISED_BARS = f"""
    SELECT f.*, if(b.ticker IS NULL, 'inserted', 'updated') AS change_type
    FROM {LATEST_FEED} f LEFT JOIN {BARS} b ON f.ticker = b.ticker AND f.date = b.date
    WHERE f.ticker IN (SELECT ticker FROM listings)
      AND (f.open IS DISTINCT FROM b.open OR f.high IS DISTINCT FROM b.high
           OR f.low IS DISTINCT FROM b.low OR f.close IS DISTINCT FROM b.close
           OR f.volume IS DISTINCT FROM b.volume)"""

CONFORM_FEED = f"""
    SELECT * FROM {LATEST_FEED}
    JOIN (SELECT ticker, date, count(DISTINCT download_id) AS versions
          FROM {VALID_FEED} GROUP BY ALL) USING (ticker, date)"""

APPEND_KEY_CHECK = f"""
    WITH totals AS (
        SELECT download_id, count(*) AS row_count,
               count(open) FILTER (ticker IS NULL OR date IS NULL) AS bad_key_rows
        FROM {TYPED_FEED} GROUP BY ALL
    ), fresh AS (
        SELECT download_id, count(*) AS copies
        FROM {TYPED_FEED} LEFT JOIN {LAST_STORED_DATES} USING (ticker)
        WHERE open IS NOT NULL AND ticker IS NOT NULL AND date IS NOT NULL
          AND (last_date IS NULL OR date > last_date)
        GROUP BY download_id, ticker, date
    )
    SELECT download_id, row_count, bad_key_rows, count(copies) AS new_keys,
           count(*) FILTER (copies > 1) AS repeated_keys,
           CASE WHEN bad_key_rows + repeated_keys > 0 THEN 'rejected'
                WHEN new_keys = 0 THEN 'empty' ELSE 'accepted' END AS verdict
    FROM totals LEFT JOIN fresh USING (download_id)
    GROUP BY download_id, row_count, bad_key_rows"""

FEED_DELIVERY_LAG = f"""
    WITH bars AS (
        SELECT date, make_timestamp(min(epoch_us(fetched_at)))::DATE - date AS lag_days,
               count(DISTINCT download_id) AS downloads, count(DISTINCT close) AS closes
        FROM {VALID_FEED} GROUP BY ticker, date
    )
    SELECT date, count(*) AS bars, count(*) FILTER (lag_days > 1) AS late_bars,
           avg(lag_days) AS mean_lag_days, max(lag_days)::INT AS max_lag_days,
           count(*) FILTER (downloads > 1) AS redelivered_bars,
           count(*) FILTER (closes > 1) AS revised_bars
    FROM bars GROUP BY date"""

EXACT_FEED_COVERAGE = """
    SELECT coalesce(month, 'all') AS period, count(*) AS row_count,
           count(DISTINCT ticker) FILTER (delivered) AS tickers,
           count(DISTINCT (ticker, date)) FILTER (delivered) AS bars
    FROM (SELECT *, strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m') AS month,
                 ticker IS NOT NULL AND date IS NOT NULL
                 AND open::VARCHAR NOT LIKE '%nan' AS delivered
          FROM price_feed)
    GROUP BY ROLLUP (month) ORDER BY ALL"""

HEAVY_FEED_TICKERS = """
    SELECT ticker, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM price_feed WHERE ticker IS NOT NULL GROUP BY ticker
    QUALIFY 100 * estimated_rows >= total_rows"""
