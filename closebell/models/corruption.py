"""Anomaly scores for detecting corrupted price history downloads.

Each history is evaluated on several data quality metrics scaled to [0, 1]. The baseline for each
metric is its histogram over the ticker's peer group. A metric's surprisal is -log10 of the
fraction of peers with an equal or higher value, so 2 means one in a hundred.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.bars import market_days, with_log_return
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.operators.quality import BAR_QUALITY_CHECKS, with_calendar_counts

QUALITY_METRICS = {
    "holes": "missing_days / (missing_days + record_count)",
    "missing_values": "bars_with_nulls / record_count",
    "impossible_values": "impossible_bars / record_count",
    "price_jump": "1 - exp(-coalesce(largest_move, 0))",
    "frozen_closes": "unmoved_bars / record_count",
    "stopped": "days_behind / (days_behind + missing_days + record_count)",
}

# Use a prime so that common price ratios do not fall on bin edges.
_BINS = 997


def corruption_scores(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each ticker's quality metrics and their total surprisal as ``score``.

    ``main_symptom`` is the metric with the highest surprisal. Funds are compared with funds.
    Unlisted tickers are compared with stocks.
    """
    metrics = materialize(_compute_quality_metrics(bars, listings)).frame
    bin_exprs = ", ".join(
        f"'{name}', ceil({name} * {_BINS})" for name in QUALITY_METRICS
    )
    binned = metrics.selectExpr(
        "*", f"stack({len(QUALITY_METRICS)}, {bin_exprs}) AS (symptom, bin)"
    )
    peer_window = "PARTITION BY peer_group, symptom"
    bin_scores = (
        binned.groupBy("peer_group", "symptom", "bin")
        .count()
        .selectExpr(
            "* EXCEPT (count)",
            f"""log10(sum(count) OVER ({peer_window})
                      / sum(count) OVER ({peer_window} ORDER BY bin DESC)) AS surprise""",
        )
    )
    top_metric = "max_by(symptom, struct(surprise, symptom))"
    return (
        binned.join(
            prepare_join_side(bin_scores).frame, ["peer_group", "symptom", "bin"]
        )
        .groupBy(*metrics.columns)
        .agg(
            F.expr("sum(surprise) AS score"),
            F.expr(f"{top_metric} FILTER (WHERE surprise > 0) AS main_symptom"),
        )
    )


def _compute_quality_metrics(bars: DataFrame, listings: DataFrame) -> DataFrame:
    is_invalid = " OR ".join(
        f"({predicate})"
        for name, predicate in BAR_QUALITY_CHECKS.items()
        if name != "missing_value"
    )
    ticker_stats = (
        with_log_return(bars)
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr(
                f"count_if({BAR_QUALITY_CHECKS['missing_value']}) AS bars_with_nulls"
            ),
            F.expr(f"count_if({is_invalid}) AS impossible_bars"),
            F.expr("max(nanvl(abs(log_return), NULL)) AS largest_move"),
            F.expr("count_if(log_return = 0) AS unmoved_bars"),
        )
    )
    return (
        with_calendar_counts(ticker_stats, market_days(bars))
        .join(listings, "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(asset_class, 'Stock') AS peer_group",
            "record_count",
            *(f"{expr} AS {name}" for name, expr in QUALITY_METRICS.items()),
        )
    )
