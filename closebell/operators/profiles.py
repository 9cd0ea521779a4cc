"""Extract sectors and industries from company lookup responses.

Responses are parsed map-side and aggregated to one row per ticker before any join, so long
descriptions do not inflate shuffles and frequently requested tickers do not skew them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.json_objects import (
    is_string_field,
    is_object,
    number_member,
    parse_json_strict,
    string_member,
    top_level_array,
    top_level_text,
)
from closebell.schemas import PROFILE_COLUMNS

# Placeholders for a field that the provider omitted and for a failed lookup.
NOT_AVAILABLE = "N/A"
LOOKUP_FAILED = "Error"

IS_PENDING = "(sector IS NULL OR sector = '')"
HAS_FAILED = f"sector = '{LOOKUP_FAILED}'"


def is_known_name(column: str) -> Column:
    """Check that a sector or industry column holds a real name rather than a placeholder."""
    return F.expr(f"{column} NOT IN ('', '{NOT_AVAILABLE}', '{LOOKUP_FAILED}')")


def name_or_unknown(column: str) -> Column:
    """Replace nulls and placeholders in a sector or industry column with ``Unknown``."""
    return (
        F.when(is_known_name(column), F.col(column)).otherwise("Unknown").alias(column)
    )


def ensure_profile_columns(listings: DataFrame) -> DataFrame:
    """Add null ``sector`` and ``industry`` columns if they are missing from the schema."""
    missing_columns = [name for name in PROFILE_COLUMNS if name not in listings.columns]
    return listings.withColumns(
        {name: F.expr("string(NULL)") for name in missing_columns}
    )


def pending_profiles(listings: DataFrame) -> DataFrame:
    """Return the listings that still need a lookup. ``N/A`` and ``Error`` are not pending."""
    return listings.filter(IS_PENDING)


def resolve_profiles(responses: DataFrame) -> DataFrame:
    """Parse each response into an ``outcome`` (``ok``, ``malformed``, ``failed``) and a profile.

    A missing key yields ``N/A``, a JSON null stays null, and any outcome but ``ok`` yields
    ``Error``. Duplicate JSON keys resolve to the last value in a session from
    :func:`closebell.session.create_session_builder`. Under Spark's defaults they make a response
    ``malformed``.
    """
    return _parse_responses(responses).select(
        "response_id",
        "ticker",
        "outcome",
        *(
            F.when(
                F.expr("outcome = 'ok'"), top_level_text("parsed", name, NOT_AVAILABLE)
            )
            .otherwise(LOOKUP_FAILED)
            .alias(name)
            for name in PROFILE_COLUMNS
        ),
    )


def enrich_from_latest_responses(
    listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Enrich each pending listing from its latest response.

    Listings with no response, or whose ``response_id`` already matches the latest, are excluded.
    """
    return _enrich_pending_listings(listings, responses, "max(answer)")


def replay_profile_responses(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich the pending listings as if the responses were applied sequentially.

    The first response that yields a non-empty sector is used, falling back to the latest one.
    """
    first_resolved = f"min(answer) FILTER (WHERE NOT {IS_PENDING})"
    return _enrich_pending_listings(
        listings, responses, f"coalesce({first_resolved}, max(answer))"
    )


def repair_failed_profiles(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the listings marked ``Error``, updated from their latest successful response if any.

    ``response_id`` is null if none succeeded. ``attempts`` counts the ticker's distinct responses.
    """
    profiles = _with_profile_struct(responses).distinct()
    lookup_summary = profiles.groupBy("ticker").agg(
        F.expr("count(*) AS attempts"),
        F.expr("max(answer) FILTER (WHERE outcome = 'ok') AS answer"),
    )
    return (
        listings.filter(HAS_FAILED)
        .join(lookup_summary, "ticker", "left")
        .selectExpr(
            "ticker",
            "exchange",
            "asset_class",
            *(
                f"IF(answer IS NULL, {name}, answer.{name}) AS {name}"
                for name in PROFILE_COLUMNS
            ),
            "answer.response_id",
            "coalesce(attempts, 0) AS attempts",
        )
    )


def get_latest_summaries(responses: DataFrame) -> DataFrame:
    """Return each ticker's latest non-empty business description from a successful response."""
    has_summary = F.expr("outcome = 'ok'") & is_string_field("parsed", "summary")
    return (
        _parse_responses(responses)
        .withColumn("summary", F.when(has_summary, top_level_text("parsed", "summary")))
        .groupBy("ticker")
        .agg(
            F.expr(
                "max_by(summary, response_id) FILTER (WHERE summary != '') AS summary"
            )
        )
        .filter("summary IS NOT NULL")
    )


def compute_fund_exposure(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute each fund's sector exposure from the latest response that lists its holdings.

    A holding is valid if it has a sector and a positive, finite weight. ``share`` is a sector's
    fraction of the total weight of the fund's valid holdings.
    """

    def parse_holding(holding: Column) -> Column:
        sector = string_member(holding, "sector")
        weight = number_member(holding, "weight")
        return F.struct(sector.alias("sector"), weight.alias("weight"))

    raw_holdings = top_level_array("parsed", "holdings")
    parsed_holdings = F.when(
        F.expr("outcome = 'ok'"), F.transform(raw_holdings, parse_holding)
    )
    return (
        _parse_responses(responses)
        .withColumn("held", parsed_holdings)
        .groupBy("ticker")
        .agg(
            F.expr("max_by(held, response_id) FILTER (WHERE held IS NOT NULL) AS held")
        )
        .join(listings.filter("asset_class = 'Fund'").select("ticker"), "ticker")
        .select("ticker", F.inline("held"))
        .filter("sector != '' AND weight > 0 AND weight < double('infinity')")
        .groupBy("ticker", "sector")
        .agg(F.expr("count(*) AS holdings"), F.expr("sum(weight) AS weight"))
        .selectExpr("*", "weight / sum(weight) OVER (PARTITION BY ticker) AS share")
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.isnotnull("error"), "failed")
        .when(is_object("info", "parsed"), "ok")
        .otherwise("malformed")
    )
    return responses.withColumn("parsed", parse_json_strict("info")).withColumn(
        "outcome", outcome
    )


def _with_profile_struct(responses: DataFrame) -> DataFrame:
    """Resolve the responses and add ``answer``, a profile struct that sorts by ``response_id``."""
    return resolve_profiles(responses).withColumn(
        "answer", F.struct("response_id", *PROFILE_COLUMNS)
    )


def _enrich_pending_listings(
    listings: DataFrame, responses: DataFrame, agg_expr: str
) -> DataFrame:
    profiles = (
        _with_profile_struct(responses)
        .groupBy("ticker")
        .agg(F.expr(f"{agg_expr} AS answer"))
    )
    return (
        pending_profiles(listings)
        .join(profiles, "ticker")
        .filter("response_id IS DISTINCT FROM answer.response_id")
        .select("ticker", "exchange", "asset_class", "answer.*")
    )
