"""Snapshots with one row of metrics per ticker.

A snapshot needs only one window per ticker and indicator, so computing all of them is wasteful.
Each ticker's bars, at most one per calendar day, are collected into the array ``history``, newest
first, and the indicators are evaluated on slices of it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import Windows
from closebell.operators.indicators import (
    Indicator,
    define_indicators,
    with_indicator_inputs,
)
from closebell.operators.rolling import TrailingSum
from closebell.schemas import METRIC_COLUMNS, RECENT_BAR

_CLOSE_INDICATOR = Indicator(TrailingSum("close", 1), "{close}")
_LAST_DATE = "history[0].date"


def aggregate_histories(
    bars: DataFrame, columns: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Collect a ``history`` array per ticker with the inputs for the given metrics or bar columns."""
    metrics = _define_metrics(Windows())
    input_cols = (
        metrics[name].window.column if name in metrics else name for name in columns
    )
    fields = ", ".join(dict.fromkeys(["date", "close", *input_cols]))
    # collect_list does not reduce the data, so repartition first to avoid map-side aggregation.
    return (
        with_indicator_inputs(bars)
        .repartition("ticker")
        .groupBy("ticker")
        .agg(F.expr(f"sort_array(collect_list(struct({fields})), false) AS history"))
    )


def merge_histories(
    histories: DataFrame, incoming_bars: DataFrame, max_bars: int
) -> DataFrame:
    """Upsert ``incoming_bars`` into their tickers' ``history``, keeping the latest ``max_bars`` bars.

    ``incoming_bars`` has one row per ticker and date, and only its tickers are returned. Dates
    that already exist are deduplicated by keeping the higher ``download_id``.
    """
    fields = ", ".join(RECENT_BAR.columns)
    dedup_predicate = "(bar, i) -> bar.date IS DISTINCT FROM get(versions, i - 1).date"
    return (
        with_indicator_inputs(incoming_bars)
        .repartition("ticker")
        .groupBy("ticker")
        .agg(F.expr(f"collect_list(struct({fields})) AS fresh"))
        .join(histories, "ticker", "left")
        .selectExpr(
            "ticker",
            "sort_array(fresh || coalesce(history, array()), false) AS versions",
        )
        .selectExpr(
            "ticker",
            f"slice(filter(versions, {dedup_predicate}), 1, {max_bars}) AS history",
        )
    )


def build_latest_snapshot(
    bars: DataFrame,
    windows: Windows = Windows(),
    columns: Sequence[str] = METRIC_COLUMNS,
) -> DataFrame:
    """Return each ticker's last date and the last known value of each column, regardless of age.

    This is the input to the screen. One row can mix values from different dates.
    """
    return aggregate_histories(bars, columns).selectExpr(
        "ticker", *snapshot_exprs(windows, columns)
    )


def snapshot_exprs(
    windows: Windows, columns: Sequence[str] = METRIC_COLUMNS
) -> list[str]:
    """Build the SQL expressions for :func:`build_latest_snapshot`. Requires a non-empty history."""
    metrics = _define_metrics(windows)
    column_exprs = {
        name: (
            last_known_expr(metrics[name])
            if name in metrics
            else _last_known_field_expr(name)
        )
        for name in columns
    }
    return [
        f"{_LAST_DATE} AS date",
        *(f"{sql} AS {name}" for name, sql in column_exprs.items()),
    ]


def last_known_expr(indicator: Indicator, bars: str | None = None) -> str:
    """Build SQL for an indicator's latest non-null value. ``bars`` can name a window length column."""
    window_length = bars or indicator.window.bars
    return f"coalesce({_value_at_offset_expr(indicator, 0, window_length)}, {_lookback_expr(indicator, window_length)}.value)"


def get_last_bar_metrics(bars: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return each ticker's ``bar_count`` and the metrics of its last bar, including nulls."""
    return aggregate_histories(bars).selectExpr(
        "ticker", "bigint(size(history)) AS bar_count", *last_bar_exprs(windows)
    )


def last_bar_exprs(windows: Windows) -> list[str]:
    """Build SQL for the date and metrics of the last bar. Requires a non-empty history."""
    metrics = _define_metrics(windows).items()
    metric_exprs = (
        f"{_value_at_offset_expr(metric, 0, metric.window.bars)} AS {name}"
        for name, metric in metrics
    )
    return [f"{_LAST_DATE} AS date", *metric_exprs]


def find_stale_values(bars: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Find the metrics that the snapshot forward-fills because they are null on the last bar."""
    lookback_entries = ", ".join(
        f"""'{name}', IF({_value_at_offset_expr(metric, 0, metric.window.bars)} IS NULL,
                         {_lookback_expr(metric, metric.window.bars)}, NULL)"""
        for name, metric in _define_metrics(windows).items()
    )
    return (
        aggregate_histories(bars)
        .selectExpr("*", f"explode(map({lookback_entries})) AS (metric, found)")
        .filter("found.value IS NOT NULL")
        .selectExpr(
            "ticker",
            "metric",
            f"{_LAST_DATE} AS last_date",
            "history[found.age].date AS value_date",
            "found.value",
            "bigint(found.age) AS bars_back",
        )
    )


def _define_metrics(windows: Windows) -> dict[str, Indicator]:
    return {"close": _CLOSE_INDICATOR, **define_indicators(windows)}


def _last_known_field_expr(name: str) -> str:
    return f"coalesce(history[0].{name}, get(array_compact(history.{name}), 0))"


def _value_at_offset_expr(
    indicator: Indicator, offset: int | str, bars: int | str
) -> str:
    """Build SQL for the indicator's value ``offset`` bars before the last bar."""
    close_expr = f"history[{offset}].close"
    slice_expr = f"slice(history, {offset} + 1, {bars}).{indicator.window.column}"
    value_expr = indicator.sql(close_expr, indicator.window.of_array(slice_expr), bars)
    return f"IF({bars} <= size(history) - ({offset}), {value_expr}, NULL)"


def _lookback_expr(indicator: Indicator, bars: int | str) -> str:
    """Build SQL for a struct of the indicator's latest non-null ``value`` and its ``age`` in bars.

    The window slides back in time, and ``run`` counts consecutive non-null inputs at its oldest
    end. The indicator is evaluated only on complete windows, and only until it is non-null.
    """
    value_expr = _value_at_offset_expr(indicator, "state.age + 1", bars)
    return f"""aggregate(
        history.{indicator.window.column},
        struct(-{bars} AS age, 0 AS run, double(NULL) AS value),
        (state, oldest) -> IF(state.value IS NOT NULL, state, struct(
            state.age + 1 AS age,
            IF(oldest IS NULL, 0, state.run + 1) AS run,
            IF(oldest IS NOT NULL AND state.run + 1 >= {bars}, {value_expr}, NULL) AS value)))"""
