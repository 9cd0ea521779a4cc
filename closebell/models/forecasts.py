"""Forecasts of next month's return and average daily range (ADR) from current indicators."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import Windows
from closebell.models.linear import fit_linear
from closebell.operators.bars import with_forward_growth, nan_to_null
from closebell.operators.indicators import define_indicators, with_indicator_inputs
from closebell.operators.rolling import (
    TICKER_WINDOW_SPEC,
    TrailingMinimum,
    TrailingSum,
    with_trailing_aggregates,
)
from closebell.schemas import GAIN_COLUMNS

# The baseline forecast is the one-month mean daily range, adjusted towards these other averages.
_RECENT_RANGES = {"range_5": 5, "range_10": 10, "range_20": 20}
_RANGE_SPREADS = {f"lean_{span}": f"range_{span} - range_20" for span in (5, 10, "all")}
# This cap only prevents sums and exponentials from overflowing a double.
_MAX_LOG = 700


def forward_return_regression(
    bars: DataFrame, horizon_bars: int = 21, windows: Windows = Windows()
) -> DataFrame:
    """Regress the forward log return on the 1-, 3- and 6-month gains, each as a log ratio."""
    lookbacks = (windows.gain_1m_bars, windows.gain_3m_bars, windows.gain_6m_bars)
    trailing_lows = with_trailing_aggregates(
        with_forward_growth(bars, horizon_bars).withColumn(
            "low", F.expr("IF(low > 0, low, NULL)")
        ),
        {
            name: TrailingMinimum("low", length)
            for name, length in zip(GAIN_COLUMNS, lookbacks)
        },
    )
    examples = trailing_lows.selectExpr(
        *(f"ln(close / {name}) AS {name}" for name in GAIN_COLUMNS),
        "ln(growth) AS target",
    )
    fit = fit_linear(examples, GAIN_COLUMNS, "target")
    terms = {"intercept": fit.intercept, **fit.slopes}
    coefficients = pa.table({"term": list(terms), "coefficient": list(terms.values())})
    return bars.sparkSession.createDataFrame(coefficients).withColumns(
        {
            "examples": F.lit(fit.examples).cast("bigint"),
            "r_squared": F.lit(fit.r_squared).cast("double"),
        }
    )


def forecast_adr(
    bars: DataFrame,
    cutoff: date,
    windows: Windows = Windows(),
    bad_tick_factor: float = 8.0,
    prior_examples: int = 20_000,
) -> DataFrame:
    """Forecast the ADR of the next window for each bar on or after ``cutoff``.

    The model is a log-linear combination of short- and long-term range averages, trained only on
    bars before ``cutoff``. It is relative to each ticker's own baseline, so it handles ranges of
    any magnitude. ``actual_adr`` is the realized value, where available.

    In those averages, each daily range is capped at ``bad_tick_factor`` times the ticker's trailing
    one-month geometric mean. Coefficients are shrunk towards an equal-weight prior that counts as
    ``prior_examples`` examples. Their windows overlap, so the default is an effective sample size
    of about 1,000.
    """
    history = _range_features(
        bars.filter(F.col("date") < cutoff), windows, bad_tick_factor
    )
    examples = history.withColumn("target", F.expr("log1p(actual_adr) - range_20"))
    fit = fit_linear(examples, list(_RANGE_SPREADS), "target")
    fit_weight = fit.examples / max(fit.examples + prior_examples, 1)
    log_adr = F.col("range_20") + fit_weight * fit.intercept
    for name, slope in fit.slopes.items():
        log_adr += F.col(name) * (
            fit_weight * slope + (1 - fit_weight) / (len(_RANGE_SPREADS) + 1)
        )
    predicted = F.greatest(F.expm1(F.least(log_adr, F.lit(_MAX_LOG))), F.lit(0.0))
    return (
        _range_features(bars, windows, bad_tick_factor)
        .filter(F.col("date") >= cutoff)
        .select(
            "ticker",
            "date",
            "adr_percent",
            "actual_adr",
            predicted.alias("predicted_adr"),
        )
    )


def _range_features(
    bars: DataFrame, windows: Windows, bad_tick_factor: float
) -> DataFrame:
    cleaned = nan_to_null(bars).withColumn(
        "low", F.expr("IF(high >= low AND low > 0, low, NULL)")
    )
    log_range = f"least(log1p(greatest((daily_range_factor - 1) * 100, 0)), {_MAX_LOG})"
    baseline = f"avg(log_range) OVER ({TICKER_WINDOW_SPEC} ROWS {_RECENT_RANGES['range_20'] - 1} PRECEDING)"
    excess = f"greatest(log_range - {baseline} - ln({bad_tick_factor}), 0)"
    adr = define_indicators(windows)["adr_percent"]
    range_sums = {
        name: TrailingSum("day_range", length)
        for name, length in _RECENT_RANGES.items()
    }
    ranges = (
        with_indicator_inputs(cleaned)
        .withColumn("log_range", F.expr(f"nvl2(daily_range_factor, {log_range}, NULL)"))
        .withColumn("day_range", F.expr(f"expm1(log_range - {excess})"))
    )
    return (
        with_trailing_aggregates(ranges, {"adr_total": adr.window, **range_sums})
        .withColumn(
            "adr_percent", F.expr(adr.sql("close", "adr_total", adr.window.bars))
        )
        .selectExpr(
            "ticker",
            "date",
            "adr_percent",
            f"lead(adr_percent, {adr.window.bars}) OVER ({TICKER_WINDOW_SPEC}) AS actual_adr",
            f"log1p(avg(day_range) OVER ({TICKER_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)) AS range_all",
            *(
                f"log1p({name} / {length}) AS {name}"
                for name, length in _RECENT_RANGES.items()
            ),
        )
        .filter("adr_percent IS NOT NULL")
        .withColumns({name: F.expr(spread) for name, spread in _RANGE_SPREADS.items()})
    )
