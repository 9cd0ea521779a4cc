"""The ticker universe, built from the exchanges' symbol directories.

A directory is a DataFrame of ``line`` text with a ``line_no`` that sorts in file order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.materialize import materialize
from closebell.operators.profiles import ensure_profile_columns
from closebell.schemas import LISTING_COLUMNS, PROFILE_COLUMNS

# The pipe-delimited fields of the two directories, as named in their headers.
PRIMARY_FIELDS = (
    "Symbol",
    "Security Name",
    "Tier",
    "Test Issue",
    "Status",
    "Lot Size",
    "ETF",
)
OTHER_FIELDS = (
    "ACT Symbol",
    "Security Name",
    "Exchange",
    "Tape Symbol",
    "ETF",
    "Lot Size",
    "Test Issue",
)

# Exchange names as used in watchlists. Other codes are excluded from the universe.
PRIMARY_EXCHANGE = "NASDAQ"
EXCHANGE_BY_CODE = {"N": "NYSE", "A": "AMEX", "P": "AMEX"}

# Patterns that identify the file trailer and special symbols (preferred shares, warrants, etc.).
TRAILER_MARKER = "File Creation Time"
SPECIAL_SYMBOL_PATTERN = "[$.]"

_REJECTION_REASON_EXPR = f"""
    CASE WHEN symbol IN ('{PRIMARY_FIELDS[0]}', '{OTHER_FIELDS[0]}') THEN 'header'
         WHEN contains(symbol, '{TRAILER_MARKER}') THEN 'trailer'
         WHEN symbol = '' THEN 'no_symbol'
         WHEN exchange IS NULL THEN 'other_exchange'
         WHEN symbol RLIKE '{SPECIAL_SYMBOL_PATTERN}' THEN 'special_symbol' END"""


def build_universe(primary: DataFrame, other: DataFrame) -> DataFrame:
    """Build one listing per ordinary symbol, with its profile pending lookup.

    Symbols are deduplicated by preferring the primary directory, then the earliest line.
    """
    deduplicated = _deduplicate_symbols(_parse_lines(primary, other))
    return ensure_profile_columns(
        deduplicated.selectExpr("symbol AS ticker", "exchange", "asset_class")
    )


def classify_lines(primary: DataFrame, other: DataFrame) -> DataFrame:
    """Label every directory line with ``kept`` or its rejection reason."""
    lines = _parse_lines(primary, other)
    # Use the line rather than the symbol as the join key to avoid skew from repeated symbols.
    accepted_lines = _deduplicate_symbols(lines).selectExpr(
        "directory", "line_no", "'kept' AS kept"
    )
    return lines.join(accepted_lines, ["directory", "line_no"], "left").selectExpr(
        "directory",
        "line_no",
        "symbol",
        "coalesce(rejection, kept, 'duplicate') AS outcome",
    )


def merge_universe(universe: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge a new universe with the stored listings, preserving existing profiles.

    ``change_type`` is ``added``, ``removed``, ``changed`` or ``unchanged``. An empty universe
    is treated as a failed download rather than a mass delisting, so it changes nothing.
    """
    incoming = materialize(
        universe.selectExpr("ticker", "struct(exchange, asset_class) AS new")
    )
    unmatched_change_type = "removed" if incoming.rows else "unchanged"
    extra_cols = [name for name in listings.columns if name not in LISTING_COLUMNS]
    return incoming.frame.join(listings, "ticker", "full").selectExpr(
        "ticker",
        "coalesce(new.exchange, exchange) AS exchange",
        "coalesce(new.asset_class, asset_class) AS asset_class",
        *PROFILE_COLUMNS,
        *extra_cols,
        f"""CASE WHEN exchange IS NULL THEN 'added'
                 WHEN new IS NULL THEN '{unmatched_change_type}'
                 WHEN new != struct(exchange, asset_class) THEN 'changed'
                 ELSE 'unchanged' END AS change_type""",
    )


def _split_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split lines on pipes, without quote handling or trimming. Missing trailing fields are null."""
    return lines.selectExpr("line_no", r"split(line, r'\|') AS fields").selectExpr(
        "line_no",
        *(f"get(fields, {index}) AS `{name}`" for index, name in enumerate(fields)),
    )


def _parse_lines(primary: DataFrame, other: DataFrame) -> DataFrame:
    exchange_map = F.create_map(
        *(F.lit(text) for pair in EXCHANGE_BY_CODE.items() for text in pair)
    )
    primary_lines = _split_fields(primary, PRIMARY_FIELDS).selectExpr(
        "'primary' AS directory",
        "line_no",
        "Symbol AS symbol",
        f"'{PRIMARY_EXCHANGE}' AS exchange",
        "ETF",
    )
    other_lines = _split_fields(other, OTHER_FIELDS).select(
        F.expr("'other' AS directory"),
        "line_no",
        F.expr("`ACT Symbol` AS symbol"),
        F.try_element_at(exchange_map, "Exchange").alias("exchange"),
        "ETF",
    )
    return primary_lines.unionByName(other_lines).selectExpr(
        "* EXCEPT (ETF)",
        "IF(ETF = 'Y', 'Fund', 'Stock') AS asset_class",
        f"{_REJECTION_REASON_EXPR} AS rejection",
    )


def _deduplicate_symbols(lines: DataFrame) -> DataFrame:
    first_line_expr = "min(struct(directory != 'primary', line_no, directory, exchange, asset_class)) AS line"
    return (
        lines.filter("rejection IS NULL")
        .groupBy("symbol")
        .agg(F.expr(first_line_expr))
        .select(
            "symbol",
            "line.directory",
            "line.line_no",
            "line.exchange",
            "line.asset_class",
        )
    )
