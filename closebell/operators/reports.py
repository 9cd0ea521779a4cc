"""Format screen and inspection results as human-readable reports and a watchlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.criteria import EXCLUSIONS, MINIMUMS
from closebell.functions.formats import (
    csv_field,
    dollars,
    percent,
    watchlist_heading,
    watchlist_symbol,
    whole_dollars,
)
from closebell.schemas import GAIN_COLUMNS, METRIC_COLUMNS, PROFILE_COLUMNS

# Display labels used in the reports.
MISSING_IN_SCREEN = "N/A"
MISSING_IN_INSPECTION = "N/A (Not enough data)"
TREND_VERDICT_LABELS = {
    "PASS": "PASS (Above MA or MA is N/A)",
    "FAIL": "FAIL (Below MA)",
}


def format_results(results: DataFrame) -> DataFrame:
    """Format the screen results for display."""
    metric_columns = ("close", "adr_percent", "avg_dollar_volume", *GAIN_COLUMNS)
    return results.select(
        "ticker",
        "position",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *(_format_metric(name, MISSING_IN_SCREEN) for name in metric_columns),
        *PROFILE_COLUMNS,
    )


def format_inspection(inspection: DataFrame) -> DataFrame:
    """Format the inspection results for display, keeping only tickers with status ``ok``."""
    check_columns = [f"{name}_check" for name in (*MINIMUMS, *EXCLUSIONS)]
    return (
        inspection.filter("status = 'ok'")
        .select(
            "ticker",
            "bar_count",
            *(_format_metric(name, MISSING_IN_INSPECTION) for name in METRIC_COLUMNS),
            F.concat_ws(",", *check_columns).alias("checks"),
            F.expr("trend_check AS trend"),
        )
        .replace(TREND_VERDICT_LABELS, subset=["trend"])
    )


def build_csv_lines(results: DataFrame) -> DataFrame:
    """Render the results as one CSV ``line`` per ``position``, with the header at position 0."""
    report = format_results(results)
    columns = [name for name in report.columns if name != "position"]
    header = results.sparkSession.range(1).select("id", F.lit(",".join(columns)))
    line = F.concat_ws(",", *(csv_field(F.col(name)) for name in columns))
    return report.select("position", line.alias("line")).union(header)


def build_watchlist(results: DataFrame) -> DataFrame:
    """Render the results as one comma-separated line, grouped by asset class and sorted by rank.

    For example ``###Funds,AMEX:FFF,###Stocks,NYSE:BBB,NASDAQ:AAA``. Empty input yields no rows.
    The line is a single value, so it must fit in one task, at about a dozen bytes per ticker.
    """
    symbols = results.select(
        "asset_class", "position", watchlist_symbol().alias("symbol")
    )
    symbol_list = F.expr("listagg(symbol, ',') WITHIN GROUP (ORDER BY position)")
    sections = symbols.groupBy("asset_class").agg(
        F.concat_ws(",", watchlist_heading(), symbol_list).alias("section"),
        F.expr("count(*) AS ticker_count"),
    )
    return sections.agg(
        F.expr(
            "listagg(section, ',') WITHIN GROUP (ORDER BY asset_class) AS watchlist"
        ),
        F.expr("sum(ticker_count) AS ticker_count"),
    ).filter("ticker_count > 0")


def _format_metric(metric: str, null_label: str) -> Column:
    if metric in ("close", "ma200"):
        formatted = dollars(metric)
    elif metric == "avg_dollar_volume":
        formatted = whole_dollars(metric)
    else:
        formatted = percent(metric)
    return F.coalesce(formatted, F.lit(null_label)).alias(metric)
