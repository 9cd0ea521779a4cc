"""Trend, liquidity, range and gain indicators, computed for every bar.

* ``ma200``: the moving average of the close.
* ``avg_dollar_volume``: the moving average of dollar volume.
* ``adr_percent``: the average daily range, as the mean percent by which high exceeds low.
* ``gain_1m``, ``gain_3m``, ``gain_6m``: the percent by which the close exceeds the lowest low.

Windows are measured in bars and include the current bar. An indicator is null if its window is
incomplete or contains nulls, or if it would divide by zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import Windows
from closebell.operators.bars import nan_to_null
from closebell.operators.rolling import (
    TrailingAggregate,
    TrailingMinimum,
    TrailingSum,
    with_trailing_aggregates,
)
from closebell.schemas import INDICATOR_COLUMNS

DOLLAR_VOLUME = "nanvl(close * volume, NULL)"
# The epsilon prevents a null range when the low is zero.
DAILY_RANGE_FACTOR = "nanvl(try_divide(high, low + 1e-9), NULL)"

_MEAN_TEMPLATE = "{aggregate} / {bars}"
_GAIN_TEMPLATE = "(try_divide({close}, {aggregate}) - 1) * 100"
_ADR_TEMPLATE = "({aggregate} / {bars} - 1) * 100"
# A constant close must equal its moving average despite floating-point error in the sum.
_MEAN_CLOSE_TEMPLATE = f"IF(abs({_MEAN_TEMPLATE} - {{close}}) <= 1e-14 * abs({{close}}), {{close}}, {_MEAN_TEMPLATE})"


@dataclass(frozen=True)
class Indicator:
    """A SQL formula over a bar's close, a trailing window aggregate and the window length."""

    window: TrailingAggregate
    formula: str

    def sql(self, close: str, aggregate: str, bars: int | str) -> str:
        """Render the formula as a SQL expression, mapping NaN to null."""
        return f"nanvl({self.formula.format(close=close, aggregate=aggregate, bars=bars)}, NULL)"


def define_indicators(windows: Windows) -> dict[str, Indicator]:
    """Return the six indicator definitions, keyed by column name."""
    return {
        "ma200": Indicator(
            TrailingSum("close", windows.average_bars), _MEAN_CLOSE_TEMPLATE
        ),
        "avg_dollar_volume": Indicator(
            TrailingSum("dollar_volume", windows.volume_bars), _MEAN_TEMPLATE
        ),
        "adr_percent": Indicator(
            TrailingSum("daily_range_factor", windows.adr_bars), _ADR_TEMPLATE
        ),
        "gain_1m": Indicator(
            TrailingMinimum("low", windows.gain_1m_bars), _GAIN_TEMPLATE
        ),
        "gain_3m": Indicator(
            TrailingMinimum("low", windows.gain_3m_bars), _GAIN_TEMPLATE
        ),
        "gain_6m": Indicator(
            TrailingMinimum("low", windows.gain_6m_bars), _GAIN_TEMPLATE
        ),
    }


def with_indicator_inputs(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null and add per-bar ``dollar_volume`` and ``daily_range_factor``."""
    return nan_to_null(bars).selectExpr(
        "*",
        f"{DOLLAR_VOLUME} AS dollar_volume",
        f"{DAILY_RANGE_FACTOR} AS daily_range_factor",
    )


def with_indicators(
    bars: DataFrame,
    windows: Windows = Windows(),
    names: Sequence[str] = INDICATOR_COLUMNS,
) -> DataFrame:
    """Add the named indicators and their input columns to every bar."""
    indicators = {
        name: indicator
        for name, indicator in define_indicators(windows).items()
        if name in names
    }
    aggregated = with_trailing_aggregates(
        with_indicator_inputs(bars),
        {name: indicator.window for name, indicator in indicators.items()},
    )
    return aggregated.withColumns(
        {
            name: F.expr(indicator.sql("close", name, indicator.window.bars))
            for name, indicator in indicators.items()
        }
    )


def compute_liquidity(
    bars: DataFrame, window_bars: int, min_dollar_volume: float
) -> DataFrame:
    """Flag whether each bar's daily and average dollar volume meet ``min_dollar_volume``."""
    panel = with_indicators(
        bars, Windows(volume_bars=window_bars), ["avg_dollar_volume"]
    )
    return panel.select(
        "ticker",
        "date",
        "dollar_volume",
        "avg_dollar_volume",
        (F.col("dollar_volume") >= min_dollar_volume).alias("liquid_today"),
        (F.col("avg_dollar_volume") >= min_dollar_volume).alias("liquid_on_average"),
    ).fillna(False)
