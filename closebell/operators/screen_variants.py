"""Grouped variants of the screen: per sector, per set of settings and per cut-off date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import ScreenRules, Windows
from closebell.functions.criteria import CRITERIA, passes
from closebell.operators.indicators import define_indicators
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.operators.profiles import name_or_unknown
from closebell.operators.screen import (
    QUANTILE_COLUMNS,
    find_candidates,
    screen_by_group,
)
from closebell.operators.snapshots import (
    last_known_expr,
    aggregate_histories,
    snapshot_exprs,
)
from closebell.schemas import GAIN_COLUMNS, METRIC_COLUMNS

_VALID_SETTING = " AND ".join(
    [
        "volume_bars >= 1",
        "NOT (isnan(min_dollar_volume) OR isnan(min_adr_percent) OR isnan(min_close))",
        *(f"{name} BETWEEN 0 AND 1" for name in QUANTILE_COLUMNS),
    ]
)


def select_sector_leaders(candidates: DataFrame) -> DataFrame:
    """Select and rank leaders within each sector, so that no sector dominates the results."""
    sector_candidates = materialize(
        candidates.select(
            "ticker", name_or_unknown("sector"), *GAIN_COLUMNS, *QUANTILE_COLUMNS
        )
    ).frame
    sector_counts = prepare_join_side(
        sector_candidates.groupBy("sector").agg(F.expr("count(*) AS sector_candidates"))
    )
    return (
        screen_by_group(sector_candidates, ["sector"])
        .ranked_leaders()
        .join(sector_counts.frame, "sector")
        .select("ticker", "sector", "position", "sector_candidates", *GAIN_COLUMNS)
    )


def sweep_settings(
    bars: DataFrame,
    listings: DataFrame,
    settings: DataFrame,
    windows: Windows = Windows(),
) -> DataFrame:
    """Run the screen for every row of ``settings`` with a single pass over the bars.

    Settings with a NaN, a quantile outside 0 to 1 or an empty volume window produce no rows.
    """
    typed_settings = settings.withColumn(
        "volume_bars", F.expr("try_cast(volume_bars AS INT)")
    )
    valid_settings = typed_settings.filter(_VALID_SETTING)
    shared_metrics = [name for name in METRIC_COLUMNS if name != "avg_dollar_volume"]
    dollar_volume_expr = last_known_expr(
        define_indicators(windows)["avg_dollar_volume"], bars="volume_bars"
    )
    # Compute one row per ticker and distinct volume window, then join the settings on that window.
    candidates = (
        aggregate_histories(bars)
        .selectExpr("*", *snapshot_exprs(windows, shared_metrics))
        .withColumn(
            "lengths", valid_settings.agg(F.collect_set("volume_bars")).scalar()
        )
        .withColumn("volume_bars", F.explode("lengths"))
        .selectExpr(
            "ticker",
            *shared_metrics,
            "volume_bars",
            f"{dollar_volume_expr} AS avg_dollar_volume",
        )
        .join(listings, "ticker")
        .join(prepare_join_side(valid_settings).frame, "volume_bars")
        .filter(passes(*CRITERIA))
    )
    output_metrics = ("close", "avg_dollar_volume", "adr_percent")
    return (
        screen_by_group(candidates, ["setting_id"], keep=output_metrics)
        .ranked_leaders()
        .select("setting_id", "ticker", "position", *output_metrics, *GAIN_COLUMNS)
    )


def diff_watchlists(
    bars: DataFrame,
    listings: DataFrame,
    old_date: date,
    new_date: date,
    rules: ScreenRules = ScreenRules(),
) -> DataFrame:
    """Compare the screen results as of ``old_date`` with those as of ``new_date``."""
    cutoffs = F.create_map(F.lit("old"), F.lit(old_date), F.lit("new"), F.lit(new_date))
    snapshots = (
        aggregate_histories(bars)
        .select("*", F.explode(cutoffs).alias("list", "cutoff"))
        .filter("element_at(history, -1).date <= cutoff")
        .withColumn("history", F.expr("filter(history, bar -> bar.date <= cutoff)"))
        .selectExpr("ticker", "list", *snapshot_exprs(rules.windows))
    )
    candidates = find_candidates(snapshots, listings, rules)
    pivot_exprs = {
        f"{version}_{column}": f"max({column}) FILTER (WHERE list = '{version}')"
        for column in ("position", "gain_1m")
        for version in ("old", "new")
    }
    return (
        screen_by_group(candidates, ["list"])
        .ranked_leaders()
        .groupBy("ticker")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in pivot_exprs.items()))
        .selectExpr(
            "ticker",
            """CASE WHEN old_position IS NULL THEN 'entered'
                    WHEN new_position IS NULL THEN 'left'
                    ELSE 'stayed' END AS change_type""",
            *pivot_exprs,
        )
    )
