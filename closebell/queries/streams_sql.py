"""DuckDB reference SQL for the final state of each streaming query."""

from closebell.queries.common_sql import (
    LAST_STORED_DATES,
    LATEST_FEED,
    TYPED_FEED,
    VALID_FEED,
    last_bars,
)
from closebell.queries.listings_sql import RESOLVE_PROFILES
from closebell.queries.screening_sql import screen

STREAM_REFRESH_BARS = f"""
    WITH usable AS {VALID_FEED}, reached AS (
        SELECT ticker, download_id,
               max(max(date)) OVER (PARTITION BY ticker ORDER BY download_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
        FROM usable GROUP BY ticker, download_id
    )
    SELECT ticker, date, open, high, low, close, volume, download_id
    FROM usable JOIN reached USING (ticker, download_id) JOIN listings USING (ticker)
    LEFT JOIN {LAST_STORED_DATES} USING (ticker)
    WHERE date > greatest(earlier, coalesce(last_date, DATE '2023-06-29'))"""

STREAM_UPSERT_BARS = f"""
    WITH newest AS {LATEST_FEED}
    SELECT * FROM newest
    UNION ALL
    SELECT *, NULL FROM daily_bars ANTI JOIN newest USING (ticker, date)"""

STREAM_LATEST_METRICS = f"SELECT * EXCLUDE (bar_count) FROM {last_bars(LATEST_FEED)}"

STREAM_MOMENTUM_SCREEN = screen(LATEST_FEED)

STREAM_ENRICH_LISTINGS = f"""
    WITH resolved AS ({RESOLVE_PROFILES}), applied AS (
        FROM resolved r
        WHERE NOT EXISTS (FROM resolved earlier WHERE earlier.ticker = r.ticker
                          AND earlier.response_id < r.response_id AND earlier.sector <> '')
        QUALIFY response_id = max(response_id) OVER (PARTITION BY ticker)
    )
    SELECT l.ticker, exchange, asset_class, if(a.ticker IS NULL, l.sector, a.sector) AS sector,
           if(a.ticker IS NULL, l.industry, a.industry) AS industry, a.response_id
    FROM listings l LEFT JOIN applied a ON l.ticker = a.ticker AND coalesce(l.sector, '') = ''"""

STREAM_HISTORY_AUDIT = f"""
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date) AS record_count,
           record_count < 220 AND DATE '2025-06-29' - first_date > 60 AS flagged
    FROM {VALID_FEED} GROUP BY ticker"""

STREAM_FEED_MONITOR = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
           count(DISTINCT download_id) AS downloads, count(*) AS row_count,
           count(*) FILTER (open IS NULL) AS empty_rows,
           count(*) FILTER (ticker IS NULL OR date IS NULL) AS bad_key_rows
    FROM {TYPED_FEED} GROUP BY ALL"""

STREAM_REVISION_ALERTS = f"""
    SELECT ticker, date, download_id, lag(download_id) OVER deliveries AS old_download_id,
           lag(close) OVER deliveries AS old_close, close AS new_close
    FROM {VALID_FEED} WHERE close IS NOT NULL
    WINDOW deliveries AS (PARTITION BY ticker, date ORDER BY download_id)
    QUALIFY old_close <> new_close"""
