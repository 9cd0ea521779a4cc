"""Reference DuckDB SQL for the indicator and market queries."""

from closebell.queries.common_sql import (
    BARS,
    METRICS,
    REPAIR_LIST_TICKERS,
    RETURNS,
    trailing_aggregate_sql,
    name_or_default_sql,
    last_bars,
    indicator_panel_sql,
    snapshot_sql,
)

METRIC_PANEL = (
    f"SELECT ticker, date, {METRICS}, daily_range_factor FROM {indicator_panel_sql()}"
)

LATEST_SNAPSHOT = f"SELECT * FROM {snapshot_sql()}"

LATEST_ROW = f"SELECT * FROM {last_bars()}"

STALE_SNAPSHOT_VALUES = f"""
    WITH aged AS (
        SELECT ticker, date, {METRICS}, max(date) OVER (PARTITION BY ticker) AS last_date,
               row_number() OVER (PARTITION BY ticker ORDER BY date DESC) - 1 AS bars_back
        FROM {indicator_panel_sql()}
    )
    SELECT ticker, metric, last_date, date AS value_date, value, bars_back
    FROM (UNPIVOT aged ON {METRICS} INTO NAME metric VALUE value)
    QUALIFY bars_back = min(bars_back) OVER (PARTITION BY ticker, metric) AND bars_back > 0"""

DOLLAR_VOLUME_20_BARS = f"""
    SELECT *, coalesce(dollar_volume >= 5000000, false) AS liquid_today,
           coalesce(avg_dollar_volume >= 5000000, false) AS liquid_on_average
    FROM (SELECT ticker, date, close * volume AS dollar_volume,
                 {trailing_aggregate_sql("avg", "close * volume", 20)} AS avg_dollar_volume
          FROM {BARS})"""

WEEKLY_BARS = f"""
    SELECT ticker, date_trunc('week', date)::DATE AS week_start, arg_min(open, date) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
           try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
    FROM {BARS} GROUP BY ALL"""

LOOKUP_TICKER_BARS = f"""
    SELECT * FROM daily_bars JOIN {REPAIR_LIST_TICKERS} USING (ticker)
    LEFT JOIN listings USING (ticker)"""

MARKET_BREADTH = f"""
    SELECT date, exchange, count(*) AS tickers, count(ma200) AS with_average,
           count(*) FILTER (close >= ma200) AS above_average,
           above_average / nullif(with_average, 0) AS share_above,
           count(*) FILTER (close > before) AS advancers,
           count(*) FILTER (close < before) AS decliners
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS before FROM {indicator_panel_sql()})
    JOIN listings USING (ticker) GROUP BY date, exchange"""

TREND_CROSSOVERS = f"""
    WITH sides AS (
        SELECT *, close >= ma200 AS above, lag(close >= ma200) OVER history AS was_above,
               row_number() OVER history AS bar_no
        FROM {indicator_panel_sql()} WINDOW history AS (PARTITION BY ticker ORDER BY date)
    )
    SELECT ticker, date, if(above, 'up', 'down') AS direction, close, ma200,
           bar_no - lag(bar_no) OVER (PARTITION BY ticker ORDER BY date) AS bars_since_previous
    FROM sides WHERE above <> was_above"""

RELATIVE_STRENGTH_RANKS = f"""
    SELECT ticker, date, gain_6m, count(*) OVER (PARTITION BY date) AS peers,
           percent_rank() OVER (PARTITION BY date ORDER BY gain_6m) AS strength
    FROM {indicator_panel_sql()} WHERE gain_6m IS NOT NULL"""

TOP_GAINERS_BY_INDUSTRY = f"""
    SELECT date, industry,
           row_number() OVER (PARTITION BY date, industry ORDER BY gain_1m DESC, ticker)
               AS position,
           ticker, gain_1m
    FROM {indicator_panel_sql()} JOIN listings USING (ticker)
    WHERE gain_1m IS NOT NULL AND {name_or_default_sql("industry", "NULL")} IS NOT NULL
    QUALIFY position <= 3"""

INDUSTRY_MOMENTUM = f"""
    WITH gains AS (
        SELECT ticker, gain_3m, {name_or_default_sql("sector", "'Unknown'")} AS s,
               {name_or_default_sql("industry", "'Unknown'")} AS i
        FROM {snapshot_sql()} JOIN listings USING (ticker) WHERE gain_3m IS NOT NULL
    )
    SELECT CASE WHEN s IS NULL THEN 'market' WHEN i IS NULL THEN 'sector' ELSE 'industry' END
               AS level,
           coalesce(s, 'All') AS sector, coalesce(i, 'All') AS industry, count(*) AS tickers,
           avg(gain_3m) AS mean_gain, median(gain_3m) AS median_gain, max(gain_3m) AS max_gain,
           first(ticker ORDER BY gain_3m DESC, ticker) AS top_ticker
    FROM gains GROUP BY ROLLUP (s, i) HAVING count(*) > 0"""

# Sorted input values for validating the two approximate quantile queries.

SORTED_DAILY_GAINS = f"""
    SELECT date, right(name, 2) AS horizon, list(gain ORDER BY gain) AS gains
    FROM (UNPIVOT {indicator_panel_sql()} ON gain_1m, gain_3m, gain_6m INTO NAME name VALUE gain)
    GROUP BY ALL ORDER BY ALL"""

SORTED_MONTHLY_DOLLAR_VOLUMES = f"""
    SELECT date_trunc('month', date)::DATE AS month_start, exchange, asset_class,
           count(*) AS value_count, count(*) FILTER (traded >= 5000000) AS liquid_bars,
           list(traded ORDER BY traded) AS dollar_volumes
    FROM (SELECT *, close * volume AS traded FROM {BARS}) JOIN listings USING (ticker)
    WHERE traded IS NOT NULL GROUP BY ALL ORDER BY ALL"""

CORRELATED_PAIRS = f"""
    WITH listed AS (
        SELECT ticker, date, log_return, {name_or_default_sql("industry", "NULL")} AS industry
        FROM {RETURNS} JOIN listings USING (ticker)
    )
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, industry, count(*) AS common_dates,
           corr(a.log_return, b.log_return) AS correlation
    FROM listed a JOIN listed b USING (industry, date) WHERE a.ticker < b.ticker
    GROUP BY ALL
    HAVING common_dates >= 126 AND correlation >= 0.8
       AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)"""

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE pairs AS ({CORRELATED_PAIRS}),
    edges AS (
        SELECT ticker_a AS ticker, ticker_b AS other FROM pairs
        UNION ALL SELECT ticker_b, ticker_a FROM pairs
    ), reach AS (
        SELECT ticker, other FROM edges
        UNION SELECT reach.ticker, edges.other FROM reach JOIN edges ON reach.other = edges.ticker
    )
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
           (SELECT count(*) FROM edges WHERE edges.ticker = reach.ticker) AS links
    FROM reach GROUP BY ticker"""
