"""Detect and adjust for stock splits that happened between two loads.

The load is append-only, so after a split the older stored bars stay on the old share basis while
the provider adjusts its own. A split is detected before a bar when two signals agree: the ratio
of stored to feed prices changes there, and the stored prices jump by the same factor. A crash
shows only the jump and a partly redelivered history only the ratio change, so neither is flagged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.bars import nan_to_null
from closebell.operators.rolling import TICKER_WINDOW_SPEC
from closebell.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS

# A smaller adjustment, such as a stock dividend, is hard to distinguish from an overnight move.
MIN_SPLIT_RATIO = 1.15
# Maximum overnight market move allowed on the day of a split, as a log ratio.
_MAX_OVERNIGHT_MOVE = 0.25
# Tolerance for rounding error in price ratios, since prices are quoted in cents.
_QUOTE_TOLERANCE = 0.02

# Ratio of stored to feed close, for bars that reliably indicate the share basis. Excludes
# mid-session bars (the ratio differs at the open) and price corrections (the volume is unchanged).
_BASIS_EXPR = f"""
    CASE WHEN abs(ln(ratio)) <= {_QUOTE_TOLERANCE} THEN 1D
         WHEN abs(ln(try_divide(open, feed_open) / ratio)) <= {_QUOTE_TOLERANCE}
          AND abs(ln(volume_ratio * ratio)) < abs(ln(volume_ratio)) THEN ratio END"""
_BASIS_CHANGE_EXPR = f"""
    lag(basis) IGNORE NULLS OVER ({TICKER_WINDOW_SPEC})
    / coalesce(basis, lead(basis) IGNORE NULLS OVER ({TICKER_WINDOW_SPEC}))"""
_PRICE_JUMP_EXPR = f"""
    try_divide(lag(IF(close > 0, close, NULL)) IGNORE NULLS OVER ({TICKER_WINDOW_SPEC}),
               IF(open > 0, open, close))"""
_JUMP_MATCHES_BASIS_CHANGE = (
    f"abs(ln(jump / step)) < least({_MAX_OVERNIGHT_MOVE}, abs(ln(jump)))"
)


def find_splits(
    bars: DataFrame,
    latest_feed_bars: DataFrame,
    min_split_ratio: float = MIN_SPLIT_RATIO,
) -> DataFrame:
    """Return one row per split: the first post-split ``date`` and the new shares per old share."""
    return (
        _with_split_ratio(bars, latest_feed_bars, min_split_ratio)
        .filter("split_ratio IS NOT NULL")
        .select(*BAR_KEY, "split_ratio")
    )


def adjust_for_splits(
    bars: DataFrame,
    latest_feed_bars: DataFrame,
    min_split_ratio: float = MIN_SPLIT_RATIO,
) -> DataFrame:
    """Adjust every bar to the share basis of its ticker's last bar.

    Prices are divided, and the volume is multiplied, by ``split_factor``: the product of the
    ratios of all later splits, or 1 if there are none.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    ratio_product = F.product(F.expr("coalesce(split_ratio, 1D)"))
    cumulative_ratio = ratio_product.over(
        ticker_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_ratio = ratio_product.over(
        ticker_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        _with_split_ratio(bars, latest_feed_bars, min_split_ratio)
        .withColumn("split_factor", total_ratio / cumulative_ratio)
        .selectExpr(
            *BAR_KEY,
            *(f"{price} / split_factor AS {price}" for price in PRICE_COLUMNS),
            """IF(split_factor = 1 OR volume < 0, volume,
                  try_cast(rint(volume * split_factor) AS BIGINT)) AS volume""",
            "split_factor",
        )
    )


def _with_split_ratio(
    bars: DataFrame, latest_feed_bars: DataFrame, min_split_ratio: float
) -> DataFrame:
    is_split = (
        f"abs(ln(step)) >= ln({min_split_ratio}) AND {_JUMP_MATCHES_BASIS_CHANGE}"
    )
    feed_values = latest_feed_bars.selectExpr(
        *BAR_KEY, *(f"{name} AS feed_{name}" for name in ("open", "close", "volume"))
    )
    return (
        nan_to_null(bars)
        .join(feed_values, list(BAR_KEY), "left")
        .selectExpr(
            "*",
            "IF(close > 0 AND feed_close > 0, nullif(close / feed_close, 0), NULL) AS ratio",
            "try_divide(volume, feed_volume) AS volume_ratio",
        )
        .selectExpr(*BAR_COLUMNS, f"{_BASIS_EXPR} AS basis")
        .selectExpr(
            *BAR_COLUMNS, f"{_BASIS_CHANGE_EXPR} AS step", f"{_PRICE_JUMP_EXPR} AS jump"
        )
        .selectExpr(
            *BAR_COLUMNS,
            f"IF({is_split}, {_snap_ratio_expr('step')}, NULL) AS split_ratio",
        )
    )


def _snap_ratio_expr(ratio: str) -> str:
    """Build SQL that snaps a measured ratio to one like 3:1, 3:2 or 1:10, if within tolerance."""
    magnitude = f"greatest({ratio}, 1 / {ratio})"
    when_clauses = " ".join(
        f"WHEN abs(rint({magnitude} * {denominator}) / {denominator} / {magnitude} - 1) <= {_QUOTE_TOLERANCE / 2}"
        f" THEN rint({magnitude} * {denominator}) / {denominator}"
        for denominator in (1, 2, 3, 4)
    )
    return f"pow(CASE {when_clauses} ELSE {magnitude} END, sign({ratio} - 1))"
