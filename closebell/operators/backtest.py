"""Point-in-time backtests of the screen and the performance of its selections.

Indicators are computed once. A bar's last known values stay valid until the ticker's next bar, so
the criteria are evaluated per bar, and only passing bars are exploded into the days they cover.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.config import ScreenRules
from closebell.operators.bars import market_days, with_forward_growth
from closebell.operators.indicators import with_indicators
from closebell.operators.ordering import quantile, with_position
from closebell.operators.rolling import TICKER_WINDOW_SPEC
from closebell.operators.screen import find_candidates, screen_by_group
from closebell.schemas import GAIN_COLUMNS, METRIC_COLUMNS

_CUMULATIVE_WINDOW = f"{TICKER_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING"


def screen_history(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Return the ranked leaders for every market day, without look-ahead."""
    calendar = market_days(bars)
    candidates = _daily_candidates(bars, listings, rules, calendar)
    return (
        screen_by_group(candidates, ["day_no"], keep=["date", "close"])
        .ranked_leaders()
        .join(calendar.selectExpr("day_no", "date AS screen_date"), "day_no")
        .select("screen_date", "ticker", "position", "date", "close", *GAIN_COLUMNS)
    )


def leader_streaks(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Return one row per streak of consecutive market days on which a ticker was a leader."""
    calendar = market_days(bars)
    candidates = _daily_candidates(bars, listings, rules, calendar)
    return (
        screen_by_group(candidates, ["day_no"])
        .ranked_leaders()
        .join(calendar, "day_no")
        .selectExpr("*", f"day_no - row_number() OVER ({TICKER_WINDOW_SPEC}) AS streak")
        .groupBy("ticker", "streak")
        .agg(
            F.expr("min(date) AS start_date"),
            F.expr("max(date) AS end_date"),
            F.expr("count(*) AS market_days"),
            F.expr("min(position) AS best_position"),
            F.expr("bool_or(day_no = last_day_no) AS ongoing"),
        )
        .drop("streak")
    )


def forward_returns(
    bars: DataFrame,
    listings: DataFrame,
    rules: ScreenRules = ScreenRules(),
    bars_ahead: int = 21,
) -> DataFrame:
    """Summarise forward returns per market day for selected and unselected candidates."""
    calendar = market_days(bars)
    candidates = _daily_candidates(
        with_forward_growth(bars, bars_ahead), listings, rules, calendar
    )
    # A candidate forward-filled onto a day without a bar has no close to compute a return from.
    with_returns = candidates.selectExpr(
        "*", "IF(day_no = bar_day_no, (growth - 1) * 100, NULL) AS forward_return"
    )
    screens = screen_by_group(with_returns, ["day_no"], keep=["date", "forward_return"])
    cohort_returns = screens.candidates.filter("forward_return IS NOT NULL").selectExpr(
        "date AS screen_date",
        "IF(selected, 'selected', 'passed_over') AS cohort",
        "ticker",
        "forward_return",
    )
    cohort_key = ["screen_date", "cohort"]
    return (
        with_position(
            cohort_returns,
            cohort_key,
            ["forward_return", "ticker"],
            screens.group_bound,
        )
        .groupBy(*cohort_key)
        .agg(
            F.expr("count(*) AS measured"),
            F.expr("count_if(forward_return > 0) AS winners"),
            F.expr("avg(forward_return) AS mean_return"),
            quantile("forward_return", "0.5").alias("median_return"),
        )
    )


def portfolio_history(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Simulate an equal-weight portfolio of each day's leaders, rebalanced at every close.

    For every market day but the first, returns ``holdings``, ``daily_return``, compounded
    ``equity``, ``drawdown`` from the running peak, and ``turnover``, the fraction of the portfolio
    traded at that day's close. The portfolio holds cash when there are no leaders. Positions are
    priced at the latest positive close. Transaction costs are ignored.
    """
    calendar = market_days(bars)
    price_expr = f"last(IF(nanvl(close, 0) > 0, close, NULL)) IGNORE NULLS OVER ({_CUMULATIVE_WINDOW}) AS price"
    priced_bars = bars.selectExpr("*", price_expr).selectExpr(
        "*", f"lead(price) OVER ({TICKER_WINDOW_SPEC}) AS later"
    )
    candidates = _daily_candidates(priced_bars, listings, rules, calendar).selectExpr(
        "*", "IF(day_no = until_day_no, nvl(later / price - 1, 0), 0) AS next_return"
    )
    held_previous_day = (
        "lag(day_no) OVER (PARTITION BY ticker ORDER BY day_no) = day_no - 1"
    )
    selections = (
        screen_by_group(candidates, ["day_no"], keep=["next_return"])
        .candidates.filter("selected")
        .selectExpr("day_no", "next_return", f"{held_previous_day} AS stays")
    )
    # From here on there is one row per market day, so an unpartitioned window is safe.
    daily_stats = (
        selections.unionByName(
            calendar.select("day_no", "date"), allowMissingColumns=True
        )
        .groupBy("day_no")
        .agg(
            F.expr("max(date) AS date"),
            F.expr("count(next_return) AS picks"),
            F.expr("count_if(stays) AS stayed"),
            F.expr("nvl(avg(next_return), 0) AS next_return"),
        )
    )
    day_window = Window.orderBy("day_no")
    return (
        daily_stats.withColumn("holdings", F.lag("picks").over(day_window))
        .withColumn("daily_return", F.lag("next_return").over(day_window))
        .filter("day_no > 0")
        .withColumn("equity", F.product(1 + F.col("daily_return")).over(day_window))
        .selectExpr(
            "date",
            "holdings",
            "daily_return",
            "equity",
            "1 - equity / greatest(max(equity) OVER (ORDER BY day_no), 1) AS drawdown",
            "nvl(1 - try_divide(stayed, greatest(picks, holdings)), 0) AS turnover",
        )
    )


def _daily_candidates(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules, calendar: DataFrame
) -> DataFrame:
    """Return one row per market day (``day_no``) and ticker that was a candidate on that day."""
    panel = with_indicators(bars, rules.windows).join(
        calendar.selectExpr("date", "day_no AS bar_day_no", "last_day_no"), "date"
    )
    snapshots = panel.withColumns(
        {
            **{
                name: F.expr(f"last({name}) IGNORE NULLS OVER ({_CUMULATIVE_WINDOW})")
                for name in METRIC_COLUMNS
            },
            "until_day_no": F.expr(
                f"coalesce(lead(bar_day_no) OVER ({TICKER_WINDOW_SPEC}) - 1, last_day_no)"
            ),
        }
    )
    return find_candidates(snapshots, listings, rules).selectExpr(
        "*", "explode(sequence(bar_day_no, until_day_no)) AS day_no"
    )
