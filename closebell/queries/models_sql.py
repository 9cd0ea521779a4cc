"""Reference DuckDB SQL for the models' deterministic parts: datasets and closed-form results."""

from closebell.queries.common_sql import BARS, RETURNS, trailing_aggregate_sql
from closebell.queries.maintenance_sql import BAR_SANITY_AUDIT, HISTORY_COVERAGE

REGRESSION_EXAMPLES = f"""
    SELECT 1 AS intercept, ln(close / low_1m) AS gain_1m, ln(close / low_3m) AS gain_3m,
           ln(close / low_6m) AS gain_6m, ln(later / close) AS target
    FROM (SELECT close, lead(close, 21) OVER (PARTITION BY ticker ORDER BY date) AS later,
                 {trailing_aggregate_sql("min", "low", 21)} AS low_1m,
                 {trailing_aggregate_sql("min", "low", 63)} AS low_3m,
                 {trailing_aggregate_sql("min", "low", 126)} AS low_6m
          FROM {BARS})
    WHERE close > 0 AND low_6m > 0 AND later > 0"""

ADR_OUTCOMES = f"""
    WITH ratios AS (
        SELECT *, if(high >= low AND low > 0, high / (low + 1e-9), NULL) AS ratio FROM {BARS}
    )
    SELECT *, lead(adr_percent, 20) OVER (PARTITION BY ticker ORDER BY date) AS actual_adr
    FROM (SELECT ticker, date, 100 * ({trailing_aggregate_sql("avg", "ratio", 20)} - 1) AS adr_percent
          FROM ratios)
    QUALIFY date >= DATE '2025-01-01' AND adr_percent IS NOT NULL"""

TICKER_TRAITS = f"""
    SELECT ticker, avg(ln(close)) AS log_price, avg(ln(close * volume)) AS log_dollar_volume,
           avg(ln(high / low)) AS log_range
    FROM {BARS} WHERE close > 0 AND volume > 0 AND low > 0 AND high >= low
    GROUP BY ticker HAVING count(*) >= 20"""

SECTOR_EXAMPLES = """
    WITH stocks AS (
        SELECT ticker,
               if(trim(sector, ' ') = '' OR sector IN ('N/A', 'Error'), NULL, sector) AS label
        FROM listings WHERE asset_class = 'Stock' AND ticker IN (
            SELECT ticker FROM profile_responses
            WHERE error IS NULL AND (if(json_valid(info), info, NULL) ->> 'summary') <> '')
    )
    SELECT ticker,
           CASE WHEN label IS NULL THEN 'unknown'
                WHEN count(label) OVER (ORDER BY ticker) % 5 = 0 THEN 'test'
                ELSE 'train' END AS split,
           label
    FROM stocks"""

CORRUPT_HISTORY_SCORES = f"""
    WITH problems AS (
        SELECT ticker, count(*) FILTER (problem = 'missing_value') AS incomplete,
               count(DISTINCT date) FILTER (problem <> 'missing_value') AS impossible
        FROM ({BAR_SANITY_AUDIT}) GROUP BY ticker
    ), moves AS (
        SELECT ticker, max(abs(log_return)) AS largest, count(*) FILTER (log_return = 0) AS unmoved
        FROM {RETURNS} GROUP BY ticker
    ), symptoms AS (
        SELECT ticker, coalesce(asset_class, 'Stock') AS peer_group, record_count,
               missing_days / (missing_days + record_count) AS holes,
               coalesce(incomplete, 0) / record_count AS missing_values,
               coalesce(impossible, 0) / record_count AS impossible_values,
               1 - exp(-coalesce(largest, 0)) AS price_jump,
               coalesce(unmoved, 0) / record_count AS frozen_closes,
               days_behind / (days_behind + missing_days + record_count) AS stopped
        FROM ({HISTORY_COVERAGE}) LEFT JOIN listings USING (ticker)
        LEFT JOIN problems USING (ticker) LEFT JOIN moves USING (ticker)
        WHERE record_count > 0
    ), surprises AS (
        SELECT ticker, symptom, -log10(cume_dist() OVER (
            PARTITION BY peer_group, symptom ORDER BY ceil(level * 997) DESC)) AS surprise
        FROM (UNPIVOT symptoms ON COLUMNS(* EXCLUDE (ticker, peer_group, record_count))
              INTO NAME symptom VALUE level)
    )
    SELECT * FROM symptoms JOIN (
        SELECT ticker, sum(surprise) AS score,
               first(symptom ORDER BY surprise DESC, symptom DESC) FILTER (surprise > 0)
                   AS main_symptom
        FROM surprises GROUP BY ticker) USING (ticker)"""
