"""Market-wide analytics on the screen's indicators: breadth, rankings and industry summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import ScreenRules, Windows
from closebell.operators.bars import with_bar_number
from closebell.operators.indicators import DOLLAR_VOLUME, with_indicators
from closebell.operators.ordering import (
    get_largest_group_size,
    quantile,
    with_position,
    with_rank,
)
from closebell.operators.profiles import is_known_name, name_or_unknown
from closebell.operators.rolling import TICKER_WINDOW_SPEC
from closebell.operators.snapshots import build_latest_snapshot
from closebell.schemas import GAIN_COLUMNS

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 500


def compute_market_breadth(
    bars: DataFrame, listings: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Count advancers, decliners and tickers at or above their moving average by day and exchange."""
    return (
        with_indicators(bars, windows, ["ma200"])
        .selectExpr("*", f"lag(close) OVER ({TICKER_WINDOW_SPEC}) AS previous_close")
        .join(listings, "ticker")
        .groupBy("date", "exchange")
        .agg(
            F.expr("count(*) AS tickers"),
            F.expr("count(ma200) AS with_average"),
            F.expr("count_if(close >= ma200) AS above_average"),
            F.expr("try_divide(count_if(close >= ma200), count(ma200)) AS share_above"),
            F.expr("count_if(close > previous_close) AS advancers"),
            F.expr("count_if(close < previous_close) AS decliners"),
        )
    )


def find_trend_crossovers(bars: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return the bars where the close crosses its moving average."""
    return (
        with_bar_number(with_indicators(bars, windows, ["ma200"]))
        .selectExpr("*", "close >= ma200 AS above")
        .selectExpr("*", f"lag(above) OVER ({TICKER_WINDOW_SPEC}) AS was_above")
        .filter("above != was_above")
        .selectExpr(
            "ticker",
            "date",
            "IF(above, 'up', 'down') AS direction",
            "close",
            "ma200",
            f"bar_no - lag(bar_no) OVER ({TICKER_WINDOW_SPEC}) AS bars_since_previous",
        )
    )


def compute_relative_strength(
    bars: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compute the percent rank of each ticker's six-month gain within each day."""
    gains = (
        with_indicators(bars, windows, ["gain_6m"])
        .filter("gain_6m IS NOT NULL")
        .select("ticker", "date", "gain_6m")
    )
    ranked = with_rank(
        gains, ["date"], "gain_6m", "ticker", get_largest_group_size(bars, ["date"])
    )
    return ranked.selectExpr(
        *gains.columns,
        "group_size AS peers",
        "(rank - 1) / greatest(group_size - 1, 1) AS strength",
    )


def rank_top_gainers_by_industry(
    bars: DataFrame, listings: DataFrame, top_n: int = 3, windows: Windows = Windows()
) -> DataFrame:
    """Return the ``top_n`` tickers by one-month gain for each day and known industry.

    Spark applies the limit both before and after the shuffle, so large industries stay cheap.
    """
    window_spec = "PARTITION BY date, industry ORDER BY gain_1m DESC, ticker"
    return (
        with_indicators(bars, windows, ["gain_1m"])
        .filter("gain_1m IS NOT NULL")
        .join(listings.filter(is_known_name("industry")), "ticker")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS position")
        .filter(f"position <= {top_n}")
        .selectExpr(
            "date", "industry", "bigint(position) AS position", "ticker", "gain_1m"
        )
    )


def compute_industry_momentum(
    bars: DataFrame, listings: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Roll up the latest three-month gains to the industry, sector and market levels."""
    gains = (
        build_latest_snapshot(bars, windows, ["gain_3m"])
        .filter("gain_3m IS NOT NULL")
        .join(listings, "ticker")
        .select(
            "ticker", "gain_3m", name_or_unknown("sector"), name_or_unknown("industry")
        )
    )
    gains_by_level = gains.selectExpr(
        "ticker",
        "gain_3m",
        """stack(3, 'industry', sector, industry,
                    'sector', sector, 'All',
                    'market', 'All', 'All') AS (level, sector, industry)""",
    )
    group_keys = ["level", "sector", "industry"]
    return (
        with_position(
            gains_by_level, group_keys, [F.desc("gain_3m"), "ticker"], listings.count()
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS tickers"),
            F.expr("avg(gain_3m) AS mean_gain"),
            quantile("gain_3m", "0.5").alias("median_gain"),
            F.expr("max(gain_3m) AS max_gain"),
            F.expr("min_by(ticker, position) AS top_ticker"),
        )
    )


def estimate_daily_thresholds(
    bars: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Estimate daily market-wide gain quantiles, using mergeable sketches to avoid a sort."""
    horizon_structs = ", ".join(
        f"""struct(
            '{horizon}' AS horizon,
            count(gain_{horizon}) AS value_count,
            percentile_approx(gain_{horizon}, {fraction!r}, {SKETCH_ACCURACY}) AS threshold)"""
        for horizon, fraction in rules.quantiles.items()
    )
    return (
        with_indicators(bars, rules.windows, GAIN_COLUMNS)
        .groupBy("date")
        .agg(F.expr(f"array({horizon_structs}) AS horizons"))
        .select("date", F.inline("horizons"))
        .filter("value_count > 0")
    )


def estimate_liquidity_profile(
    bars: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Estimate p10, p50 and p90 of daily dollar volume per month, exchange and asset class."""
    return (
        bars.selectExpr(
            "ticker", "trunc(date, 'MM') AS month_start", f"{DOLLAR_VOLUME} AS traded"
        )
        .filter("traded IS NOT NULL")
        .join(listings, "ticker")
        .groupBy("month_start", "exchange", "asset_class")
        .agg(
            F.expr("count(*) AS value_count"),
            F.count_if(F.col("traded") >= rules.min_dollar_volume).alias("liquid_bars"),
            F.percentile_approx("traded", [0.1, 0.5, 0.9], SKETCH_ACCURACY).alias(
                "deciles"
            ),
        )
        .selectExpr(
            "* EXCEPT (deciles)",
            "deciles[0] AS p10",
            "deciles[1] AS p50",
            "deciles[2] AS p90",
        )
    )
