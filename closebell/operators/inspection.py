"""Diagnostics showing which screen criteria each ticker passes or fails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import ScreenRules
from closebell.functions.criteria import CRITERIA, passes, rule_columns
from closebell.operators.snapshots import get_last_bar_metrics
from closebell.schemas import METRIC_COLUMNS, PROFILE_COLUMNS


def inspect_tickers(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Return each ticker's latest bar with a check result per criterion.

    ``status`` is ``ok``, or the reason the ticker cannot be evaluated: ``no_listing``, ``no_bars``,
    or ``too_few_bars`` for the volume window. Passing all six checks makes a ticker a candidate,
    but not necessarily a leader.
    """
    status = f"""CASE WHEN exchange IS NULL THEN 'no_listing'
                      WHEN bar_count IS NULL THEN 'no_bars'
                      WHEN bar_count < {rules.windows.volume_bars} THEN 'too_few_bars'
                      ELSE 'ok' END"""
    checks = {f"{name}_check": _verdict(name, rules) for name in CRITERIA}
    detail_columns = ["bar_count", *PROFILE_COLUMNS, "date", *METRIC_COLUMNS, *checks]
    return (
        get_last_bar_metrics(bars, rules.windows)
        .join(listings, "ticker", "full")
        .withColumns(rule_columns(rules))
        .withColumns({"status": F.expr(status), **checks})
        .selectExpr(
            "ticker",
            "status",
            *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in detail_columns),
        )
    )


def _verdict(criterion: str, rules: ScreenRules) -> Column:
    if criterion == "trend" and not rules.use_trend:
        return F.lit("INACTIVE")
    return F.when(passes(criterion), "PASS").otherwise("FAIL")
