"""DuckDB reference SQL for the screening queries."""

from closebell.queries.common_sql import (
    BARS,
    MARKET_DAYS,
    METRICS,
    REPAIR_LIST_TICKERS,
    LATEST_FEED,
    PASSES_EXCLUSIONS,
    PASSES_MINIMUMS,
    PASSES_TREND,
    name_or_default_sql,
    last_bars,
    missing_bars_sql,
    indicator_panel_sql,
    snapshot_sql,
)
from closebell.queries.listings_sql import (
    BUILD_UNIVERSE,
    ENRICH_LISTINGS,
    enriched_listings_sql,
)

_QUANTILES = {"1m": "0.5", "3m": "0.6", "6m": "0.6"}
_GAIN_COLUMNS = "gain_1m, gain_3m, gain_6m"


def _candidates_sql(bars: str = BARS, listings: str = "listings") -> str:
    return f"(FROM {snapshot_sql(bars)} JOIN {listings} USING (ticker) WHERE {PASSES_TREND})"


def _ranked_candidates_sql(
    candidates: str, group_key: str = "0", quantiles: dict[str, str] = _QUANTILES
) -> str:
    """Build SQL that adds per-group thresholds, a ``selected`` flag and a rank to candidates."""
    thresholds = ", ".join(
        f"""list(gain_{h} ORDER BY gain_{h} NULLS LAST) AS sorted_{h},
            any_value({fraction})::DOUBLE * greatest(count(gain_{h}) - 1, 0) AS place_{h},
            sorted_{h}[floor(place_{h})::INT + 1] AS below_{h},
            below_{h} + (sorted_{h}[ceil(place_{h})::INT + 1] - below_{h})
                      * (place_{h} - floor(place_{h})) AS threshold_{h}"""
        for h, fraction in quantiles.items()
    )
    leader_predicate = " OR ".join(f"gain_{h} >= threshold_{h}" for h in quantiles)
    return f"""(
        WITH pool AS (SELECT *, {group_key} AS screen FROM {candidates}),
        limits AS (SELECT screen, count(*) AS pool_size, {thresholds} FROM pool GROUP BY screen),
        marked AS (
            SELECT pool.*, pool_size, threshold_1m, threshold_3m, threshold_6m,
                   coalesce({leader_predicate}, false) AS selected
            FROM pool JOIN limits USING (screen)
        )
        SELECT *, row_number() OVER (
            PARTITION BY screen, selected ORDER BY gain_1m DESC NULLS LAST, ticker) AS position
        FROM marked)"""


def screen(bars: str = BARS, listings: str = "listings") -> str:
    """Build SQL that selects the ranked leaders from the given bars and listings."""
    return f"""
        SELECT ticker, position, date, {METRICS}, exchange, asset_class, sector, industry
        FROM {_ranked_candidates_sql(_candidates_sql(bars, listings))} WHERE selected"""


def _format_column_sql(pattern: str, column: str, null_label: str) -> str:
    return f"coalesce(format('{pattern}', {column}), '{null_label}') AS {column}"


def _format_percents_sql(null_label: str, *columns: str) -> str:
    return ", ".join(
        _format_column_sql("{:.2f}%", column, null_label) for column in columns
    )


MOMENTUM_SCREEN = screen()

SCREEN_REPORT = f"""
    SELECT ticker, position, strftime(date, '%Y-%m-%d') AS date,
           {_format_column_sql("${:,.2f}", "close", "N/A")}, {_format_percents_sql("N/A", "adr_percent")},
           '$' || format('{{:,}}', round_even(avg_dollar_volume, 0)::BIGINT) AS avg_dollar_volume,
           {_format_percents_sql("N/A", "gain_1m", "gain_3m", "gain_6m")}, sector, industry
    FROM ({MOMENTUM_SCREEN})"""

_REPORT_HEADER = "ticker,date,close,adr_percent,avg_dollar_volume,gain_1m,gain_3m,gain_6m,sector,industry"

SCREEN_REPORT_EXPORT = rf"""
    WITH report AS ({SCREEN_REPORT})
    SELECT 'scan_report_2025-06-29' AS name, * FROM (
        SELECT position AS line_no, array_to_string(
            [if(regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', coalesce(v, ''))
             FOR v IN [{_REPORT_HEADER}]], ',') AS line
        FROM report
        UNION ALL SELECT 0, '{_REPORT_HEADER}' FROM report WHERE position = 1)"""

WATCHLIST_EXPORT = f"""
    SELECT 'scan_results_2025-06-29' AS name,
           string_agg(section, ',' ORDER BY asset_class) AS watchlist,
           sum(tickers)::BIGINT AS ticker_count
    FROM (
        SELECT asset_class, count(*) AS tickers, '###' || asset_class || 's,'
               || string_agg(exchange || ':' || ticker, ',' ORDER BY position) AS section
        FROM ({MOMENTUM_SCREEN}) GROUP BY asset_class)
    HAVING count(*) > 0"""

SCREEN_CANDIDATES = f"""
    SELECT ticker, date, {METRICS}, exchange, asset_class, sector, industry
    FROM {_candidates_sql()} WHERE sector IS DISTINCT FROM 'Energy'"""

GAIN_THRESHOLDS = f"WITH judged AS {_ranked_candidates_sql(_candidates_sql())} " + " UNION ALL ".join(
    f"""SELECT '{h}' AS horizon, {fraction}::DOUBLE AS quantile, count(gain_{h}) AS value_count,
               quantile_cont(gain_{h}, {fraction}) AS threshold,
               count(*) FILTER (gain_{h} >= threshold_{h}) AS leaders
        FROM judged"""
    for h, fraction in _QUANTILES.items()
)

_HORIZON_ROWS = " UNION ALL ".join(
    f"SELECT '{h}' AS horizon, ticker, gain_{h} AS gain, threshold_{h} AS threshold FROM judged"
    for h in _QUANTILES
)

LEADERS_BY_HORIZON = f"""
    WITH judged AS {_ranked_candidates_sql(_candidates_sql())}
    SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY gain DESC, ticker) AS position,
           (count(*) OVER (PARTITION BY ticker))::INT AS horizons_led
    FROM ({_HORIZON_ROWS}) WHERE gain >= threshold"""

EXPLAIN_SCREEN_MISSES = f"""
    WITH gaps AS (
        SELECT ticker, selected,
               least(threshold_1m - gain_1m, threshold_3m - gain_3m, threshold_6m - gain_6m) AS gap
        FROM {_ranked_candidates_sql(_candidates_sql())}
    )
    SELECT ticker,
           CASE WHEN date IS NULL THEN 'no_bars'
                WHEN exchange IS NULL THEN 'no_listing'
                WHEN close IS NULL OR close < 2 THEN 'price'
                WHEN avg_dollar_volume IS NULL OR avg_dollar_volume < 5000000 THEN 'volume'
                WHEN adr_percent IS NULL OR adr_percent < 7 THEN 'adr'
                WHEN industry = 'Biotechnology' THEN 'industry'
                WHEN close < ma200 THEN 'trend'
                WHEN coalesce({_GAIN_COLUMNS}) IS NULL THEN 'no_gain'
                WHEN NOT selected THEN 'below_thresholds'
                ELSE 'selected' END AS outcome,
           if(NOT selected, gap, NULL) AS shortfall
    FROM {snapshot_sql()} FULL JOIN listings USING (ticker) LEFT JOIN gaps USING (ticker)"""

SCREEN_FUNNEL = f"""
    SELECT count(*) AS with_bars, count(exchange) AS listed,
           count(exchange) FILTER ({PASSES_MINIMUMS}) AS past_minimums,
           count(exchange) FILTER ({PASSES_EXCLUSIONS}) AS past_exclusions,
           count(exchange) FILTER ({PASSES_TREND}) AS past_trend,
           (SELECT count(*) FROM ({MOMENTUM_SCREEN})) AS selected,
           past_minimums - past_trend AS removed
    FROM {snapshot_sql()} LEFT JOIN listings USING (ticker)"""

_CANDIDATES_BY_SECTOR = f"""(
    SELECT * REPLACE ({name_or_default_sql("sector", "'Unknown'")} AS sector) FROM {_candidates_sql()})"""

SECTOR_LEADERS = f"""
    SELECT ticker, sector, position, pool_size AS sector_candidates, {_GAIN_COLUMNS}
    FROM {_ranked_candidates_sql(_CANDIDATES_BY_SECTOR, "sector")} WHERE selected"""

_CANDIDATES_BY_SETTING = f"""(
    WITH averages AS (
        SELECT volume_bars, ticker, date,
               if(count(close * volume) OVER recent = volume_bars,
                  avg(close * volume) OVER recent, NULL) AS average
        FROM {BARS}, (SELECT DISTINCT volume_bars FROM screen_settings WHERE volume_bars >= 1)
        WINDOW recent AS (
            PARTITION BY volume_bars, ticker ORDER BY date ROWS volume_bars - 1 PRECEDING)
    ), liquidity AS (
        SELECT volume_bars, ticker, arg_max(average, date) AS avg_dollar_volume
        FROM averages GROUP BY ALL
    )
    FROM (SELECT * EXCLUDE (avg_dollar_volume) FROM {snapshot_sql()}) JOIN listings USING (ticker)
    JOIN liquidity USING (ticker) JOIN screen_settings USING (volume_bars)
    WHERE avg_dollar_volume >= min_dollar_volume AND adr_percent >= min_adr_percent
      AND close >= min_close AND (NOT use_trend OR ma200 IS NULL OR close >= ma200)
      AND (sector IS NULL OR NOT list_contains(excluded_sectors, sector))
      AND (industry IS NULL OR NOT list_contains(excluded_industries, industry))
      AND least(quantile_1m, quantile_3m, quantile_6m) >= 0
      AND greatest(quantile_1m, quantile_3m, quantile_6m) <= 1)"""

SCREEN_SETTINGS_SWEEP = f"""
    SELECT setting_id, ticker, position, close, avg_dollar_volume, adr_percent, {_GAIN_COLUMNS}
    FROM {_ranked_candidates_sql(_CANDIDATES_BY_SETTING, "setting_id", {h: f"quantile_{h}" for h in _QUANTILES})}
    WHERE selected"""

WATCHLIST_CHANGES = f"""
    SELECT ticker,
           CASE WHEN o.position IS NULL THEN 'entered' WHEN n.position IS NULL THEN 'left'
                ELSE 'stayed' END AS change_type,
           o.position AS old_position, n.position AS new_position,
           o.gain_1m AS old_gain_1m, n.gain_1m AS new_gain_1m
    FROM ({screen(f"(FROM {BARS} WHERE date <= DATE '2025-06-22')")}) o
    FULL JOIN ({screen(f"(FROM {BARS} WHERE date <= DATE '2025-06-29')")}) n USING (ticker)"""

_FORWARD_FILLED_COLUMNS = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY screen_date) AS {name}"
    for name in f"date, {METRICS}".split(", ")
)

_CANDIDATES_BY_DAY = f"""(
    FROM (
        SELECT screen_date, day_no, ticker, {_FORWARD_FILLED_COLUMNS}
        FROM (SELECT date AS screen_date, day_no, ticker FROM {MARKET_DAYS}, listings)
        LEFT JOIN (SELECT *, date AS screen_date FROM {indicator_panel_sql()}) USING (screen_date, ticker)
    ) JOIN listings USING (ticker)
    WHERE {PASSES_TREND})"""

_DAILY_SCREENS = _ranked_candidates_sql(_CANDIDATES_BY_DAY, "screen_date")

SCREEN_HISTORY = f"""
    SELECT screen_date, ticker, position, date, close, {_GAIN_COLUMNS}
    FROM {_DAILY_SCREENS} WHERE selected"""

LEADER_STREAKS = f"""
    WITH starts AS (
        SELECT *, lag(day_no) OVER (PARTITION BY ticker ORDER BY day_no)
                  IS DISTINCT FROM day_no - 1 AS is_start
        FROM {_DAILY_SCREENS} WHERE selected
    ), runs AS (
        SELECT *, sum(is_start::INT) OVER (PARTITION BY ticker ORDER BY day_no) AS run FROM starts
    )
    SELECT ticker, min(screen_date) AS start_date, max(screen_date) AS end_date,
           count(*) AS market_days, min(position) AS best_position,
           max(screen_date) = (SELECT max(date) FROM daily_bars) AS ongoing
    FROM runs GROUP BY ticker, run"""

SCREEN_FORWARD_RETURNS = f"""
    WITH outcomes AS (
        SELECT ticker, date AS screen_date, 100 * (later / close - 1) AS forward_return
        FROM (SELECT *, lead(close, 21) OVER (PARTITION BY ticker ORDER BY date) AS later
              FROM {BARS})
        WHERE close > 0 AND later > 0
    )
    SELECT screen_date, if(selected, 'selected', 'passed_over') AS cohort, count(*) AS measured,
           count(*) FILTER (forward_return > 0) AS winners, avg(forward_return) AS mean_return,
           median(forward_return) AS median_return
    FROM {_DAILY_SCREENS} JOIN outcomes USING (ticker, screen_date) GROUP BY ALL"""

SCREEN_BACKTEST = f"""
    WITH days AS {MARKET_DAYS}, prices AS (
        SELECT ticker, day_no, close FROM {BARS} JOIN days USING (date) WHERE close > 0
    ), weights AS (
        SELECT day_no, ticker, 1 / count(*) OVER (PARTITION BY day_no) AS weight
        FROM days LEFT JOIN (SELECT day_no, ticker FROM {_DAILY_SCREENS} WHERE selected)
        USING (day_no)
    ), returns AS (
        SELECT w.day_no + 1 AS day_no, count(w.ticker) AS holdings,
               coalesce(avg(sold.close / bought.close - 1), 0) AS daily_return
        FROM weights w
        ASOF LEFT JOIN prices bought ON w.ticker = bought.ticker AND w.day_no >= bought.day_no
        ASOF LEFT JOIN prices sold ON w.ticker = sold.ticker AND w.day_no + 1 >= sold.day_no
        GROUP BY ALL
    ), trades AS (
        SELECT day_no, sum(abs(moved)) / 2 AS turnover
        FROM (SELECT day_no, ticker, sum(weight) AS moved
              FROM (FROM weights UNION ALL SELECT day_no + 1, ticker, -weight FROM weights)
              GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT date, holdings, daily_return, equity,
           1 - equity / greatest(1, max(equity) OVER (ORDER BY date)) AS drawdown, turnover
    FROM (SELECT *, product(1 + daily_return) OVER (ORDER BY date) AS equity
          FROM days JOIN returns USING (day_no) JOIN trades USING (day_no))"""

INSPECT_TICKERS = f"""
    WITH last_bars AS {last_bars()}, judged AS (
        SELECT ticker, bar_count, sector, industry, date, {METRICS},
               if(close >= 2, 'PASS', 'FAIL') AS price_check,
               if(avg_dollar_volume >= 5000000, 'PASS', 'FAIL') AS volume_check,
               if(adr_percent >= 7, 'PASS', 'FAIL') AS adr_check,
               'PASS' AS sector_check,
               if(industry = 'Biotechnology', 'FAIL', 'PASS') AS industry_check,
               if(ma200 IS NULL OR close >= ma200, 'PASS', 'FAIL') AS trend_check
        FROM last_bars JOIN listings USING (ticker)
    )
    SELECT ticker, 'ok' AS status, * EXCLUDE (ticker) FROM judged
    UNION ALL BY NAME
    SELECT ticker, 'no_listing' AS status FROM last_bars ANTI JOIN listings USING (ticker)
    UNION ALL BY NAME
    SELECT ticker, 'no_bars' AS status FROM listings ANTI JOIN last_bars USING (ticker)"""

_NO_DATA = "N/A (Not enough data)"

INSPECTION_REPORT = f"""
    SELECT ticker, bar_count,
           {_format_column_sql("${:,.2f}", "close", _NO_DATA)}, {_format_column_sql("${:,.2f}", "ma200", _NO_DATA)},
           coalesce(if(signbit(avg_dollar_volume), '$-', '$')
                    || format('{{:,}}', round_even(abs(avg_dollar_volume), 0)::BIGINT),
                    '{_NO_DATA}') AS avg_dollar_volume,
           {_format_percents_sql(_NO_DATA, "adr_percent", "gain_1m", "gain_3m", "gain_6m")},
           concat_ws(',', price_check, volume_check, adr_check, sector_check, industry_check)
               AS checks,
           if(trend_check = 'PASS', 'PASS (Above MA or MA is N/A)', 'FAIL (Below MA)') AS trend
    FROM ({INSPECT_TICKERS}) JOIN {REPAIR_LIST_TICKERS} USING (ticker) WHERE status = 'ok'"""

NIGHTLY_REFRESH_AND_SCREEN = screen(
    f"(FROM {BARS} UNION ALL SELECT * EXCLUDE (status) FROM {missing_bars_sql(LATEST_FEED)})",
    f"({ENRICH_LISTINGS})",
)

COLD_START_SCREEN = screen(
    f"(FROM {LATEST_FEED} WHERE date >= DATE '2023-06-30')",
    f"({enriched_listings_sql(f'({BUILD_UNIVERSE})')})",
)
