"""The six screening criteria, shared by the screen, the inspection and the settings sweep.

Thresholds are read from columns, so the same SQL predicates work for both a single rule set, which
Catalyst constant-folds, and a table with one rule set per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.config import ScreenRules
from closebell.schemas import SCREEN_SETTINGS

CRITERIA = {
    "price": "close >= min_close",
    "volume": "avg_dollar_volume >= min_dollar_volume",
    "adr": "adr_percent >= min_adr_percent",
    "sector": "array_contains(excluded_sectors, sector) IS NOT TRUE",
    "industry": "array_contains(excluded_industries, industry) IS NOT TRUE",
    # Tickers with too little history for a moving average pass, so new listings are not excluded.
    "trend": "NOT use_trend OR ma200 IS NULL OR close >= ma200",
}
MINIMUMS = ("price", "volume", "adr")
EXCLUSIONS = ("sector", "industry")


def rule_columns(rules: ScreenRules) -> dict[str, Column]:
    """Return the rules as literal columns that match the settings table schema."""
    return {
        name: F.lit(list(value) if isinstance(value, tuple) else value).cast(data_type)
        for name, data_type in SCREEN_SETTINGS.columns.items()
        if (value := getattr(rules, name, None)) is not None
    }


def passes(*names: str) -> Column:
    """Return whether all named criteria hold. Never null: a missing metric fails its minimum."""
    return F.expr(" AND ".join(f"({CRITERIA[name]}) IS TRUE" for name in names))


def first_failure() -> Column:
    """Return the name of the first failing criterion, or null if all pass."""
    cases = " ".join(
        f"WHEN ({expr}) IS NOT TRUE THEN '{name}'" for name, expr in CRITERIA.items()
    )
    return F.expr(f"CASE {cases} END")
