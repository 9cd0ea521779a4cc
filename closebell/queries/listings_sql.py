"""Reference DuckDB SQL for the universe and profile queries."""

_CLASSIFIED_LINES = """(
    WITH lines AS (
        SELECT 'primary' AS directory, line_no, string_split(line, '|') AS fields,
               'NASDAQ' AS exchange, fields[7] AS flag
        FROM primary_directory
        UNION ALL
        SELECT 'other', line_no, string_split(line, '|') AS fields,
               CASE fields[3] WHEN 'N' THEN 'NYSE' WHEN 'A' THEN 'AMEX' WHEN 'P' THEN 'AMEX' END,
               fields[5]
        FROM other_directory
    ), judged AS (
        SELECT *, fields[1] AS symbol,
               CASE WHEN symbol IN ('Symbol', 'ACT Symbol') THEN 'header'
                    WHEN contains(symbol, 'File Creation Time') THEN 'trailer'
                    WHEN symbol = '' THEN 'no_symbol'
                    WHEN exchange IS NULL THEN 'other_exchange'
                    WHEN contains(symbol, '$') OR contains(symbol, '.') THEN 'special_symbol'
               END AS problem
        FROM lines
    )
    SELECT *, coalesce(problem, if(row_number() OVER earlier = 1, 'kept', 'duplicate')) AS outcome
    FROM judged
    WINDOW earlier AS (PARTITION BY symbol, problem ORDER BY directory DESC, line_no))"""

DIRECTORY_LINE_OUTCOMES = (
    f"SELECT directory, line_no, symbol, outcome FROM {_CLASSIFIED_LINES}"
)

BUILD_UNIVERSE = f"""
    SELECT symbol AS ticker, exchange, if(flag = 'Y', 'Fund', 'Stock') AS asset_class,
           NULL::VARCHAR AS sector, NULL::VARCHAR AS industry
    FROM {_CLASSIFIED_LINES} WHERE outcome = 'kept'"""

MERGE_UNIVERSE = f"""
    WITH universe AS ({BUILD_UNIVERSE})
    SELECT ticker, coalesce(u.exchange, l.exchange) AS exchange,
           coalesce(u.asset_class, l.asset_class) AS asset_class, l.sector, l.industry,
           CASE WHEN NOT EXISTS (FROM universe) THEN 'unchanged'
                WHEN l.ticker IS NULL THEN 'added'
                WHEN u.ticker IS NULL THEN 'removed'
                WHEN u.exchange <> l.exchange OR u.asset_class <> l.asset_class THEN 'changed'
                ELSE 'unchanged' END AS change_type
    FROM universe u FULL JOIN listings l USING (ticker)"""

PENDING_PROFILES = "SELECT ticker FROM listings WHERE coalesce(sector, '') = ''"


def _profile_value_sql(key: str) -> str:
    return f"""CASE WHEN outcome <> 'ok' THEN 'Error'
                    WHEN list_contains(json_keys(object), '{key}') THEN object ->> '{key}'
                    ELSE 'N/A' END"""


RESOLVE_PROFILES = f"""
    SELECT DISTINCT response_id, ticker,
           CASE WHEN error IS NOT NULL THEN 'failed'
                WHEN json_type(object) = 'OBJECT' THEN 'ok'
                ELSE 'malformed' END AS outcome,
           {_profile_value_sql("sector")} AS sector, {_profile_value_sql("industry")} AS industry
    FROM (SELECT *, if(json_valid(info), info, NULL) AS object FROM profile_responses)"""


def enriched_listings_sql(listings: str) -> str:
    """Return SQL for all listings, with pending ones enriched from their latest responses."""
    update_condition = "coalesce(l.sector, '') = '' AND p.ticker IS NOT NULL"
    return f"""
        SELECT l.ticker, exchange, asset_class, if({update_condition}, p.sector, l.sector) AS sector,
               if({update_condition}, p.industry, l.industry) AS industry
        FROM {listings} l LEFT JOIN (
            FROM ({RESOLVE_PROFILES})
            QUALIFY response_id = max(response_id) OVER (PARTITION BY ticker)
        ) p ON l.ticker = p.ticker"""


ENRICH_LISTINGS = enriched_listings_sql("listings")

RETRY_FAILED_PROFILES = f"""
    WITH resolved AS ({RESOLVE_PROFILES}), succeeded AS (
        FROM resolved WHERE outcome = 'ok'
        QUALIFY response_id = max(response_id) OVER (PARTITION BY ticker)
    )
    SELECT l.ticker, (SELECT count(*) FROM resolved r WHERE r.ticker = l.ticker) AS attempts,
           s.response_id, if(s.ticker IS NULL, l.sector, s.sector) AS sector,
           if(s.ticker IS NULL, l.industry, s.industry) AS industry
    FROM listings l LEFT JOIN succeeded s ON l.ticker = s.ticker
    WHERE l.sector = 'Error'"""

FUND_SECTOR_EXPOSURE = """
    WITH newest AS (
        SELECT ticker, arg_max(held, response_id) AS held
        FROM (SELECT *, json_extract(if(json_valid(info), info, NULL), '$.holdings') AS held
              FROM profile_responses)
        WHERE error IS NULL AND json_type(held) = 'ARRAY'
          AND ticker IN (SELECT ticker FROM listings WHERE asset_class = 'Fund')
        GROUP BY ticker
    ), elements AS (
        SELECT ticker, json_extract_string(element, '$.sector') AS sector,
               try_cast(json_extract_string(element, '$.weight') AS DOUBLE) AS amount
        FROM (SELECT ticker, unnest(json_extract(held, '$[*]')) AS element FROM newest)
        WHERE json_type(element, '$.sector') = 'VARCHAR'
          AND json_type(element, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    )
    SELECT ticker, sector, count(*) AS holdings, sum(amount) AS weight,
           weight / sum(weight) OVER (PARTITION BY ticker) AS share
    FROM elements WHERE sector <> '' AND amount > 0 AND isfinite(amount) GROUP BY ticker, sector"""
