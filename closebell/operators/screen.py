"""The momentum screen.

Tickers that pass the six criteria are *candidates*. Each horizon's *threshold* is an exact
quantile of the candidates' gains, and a candidate that reaches any threshold is a *leader*.
All functions start from a snapshot, which holds one row of metrics per ticker.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import HORIZONS, ScreenRules
from closebell.functions.criteria import (
    CRITERIA,
    EXCLUSIONS,
    MINIMUMS,
    first_failure,
    passes,
    rule_columns,
)
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.operators.ordering import (
    get_group_size_bound,
    with_global_position,
    quantile,
    with_position,
)
from closebell.schemas import (
    GAIN_COLUMNS,
    LISTING_VALUE_COLUMNS,
    METRIC_COLUMNS,
    SCREEN_RESULTS,
)

CANDIDATE_COLUMNS = ("ticker", "date", *METRIC_COLUMNS, *LISTING_VALUE_COLUMNS)
QUANTILE_COLUMNS = tuple(f"quantile_{horizon}" for horizon in HORIZONS)

_IS_LEADER_BY_HORIZON = {
    horizon: f"((gain_{horizon} >= threshold_{horizon}) IS TRUE)"
    for horizon in HORIZONS
}
_IS_LEADER = " OR ".join(_IS_LEADER_BY_HORIZON.values())


@dataclass(frozen=True)
class ScreenResult:
    """The ranked leaders and summary statistics of a screen run."""

    results: DataFrame
    thresholds: dict[str, float | None]
    excluded: int
    found: int


@dataclass(frozen=True)
class GroupedScreenResult:
    """The candidates of a per-group screen, with ``selected`` flagging the leaders."""

    candidates: DataFrame
    by: Sequence[str]
    group_bound: int

    def ranked_leaders(self) -> DataFrame:
        """Return the leaders with their ``position`` within each group."""
        leaders = self.candidates.filter("selected")
        return with_position(leaders, self.by, _rank_order(), self.group_bound)


def join_listings(
    snapshot: DataFrame, listings: DataFrame, rules: ScreenRules
) -> DataFrame:
    """Add the listing and rule columns used by the criteria, dropping tickers with no listing."""
    return snapshot.join(listings, "ticker").withColumns(rule_columns(rules))


def find_candidates(
    snapshot: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Return the listed tickers that pass all six criteria."""
    return join_listings(snapshot, listings, rules).filter(passes(*CRITERIA))


def run_momentum_screen(
    snapshot: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> ScreenResult:
    """Select the leaders and rank them by one-month gain."""
    tradable = materialize(
        join_listings(snapshot, listings, rules)
        .filter(passes(*MINIMUMS))
        .select(
            *CANDIDATE_COLUMNS,
            *QUANTILE_COLUMNS,
            passes(*CRITERIA).alias("is_candidate"),
        ),
        candidates=F.count_if("is_candidate"),
    )
    candidates = tradable.frame.filter("is_candidate")
    thresholds = _collect_market_thresholds(candidates, tradable.metrics["candidates"])
    leaders = with_global_position(
        _with_constants(candidates, thresholds).filter(_IS_LEADER), _rank_order()
    )
    return ScreenResult(
        results=leaders.frame.select(*SCREEN_RESULTS.columns),
        thresholds=thresholds,
        excluded=tradable.rows - tradable.metrics["candidates"],
        found=leaders.rows,
    )


def screen_by_group(
    candidates: DataFrame, group_cols: Sequence[str], keep: Sequence[str] = ()
) -> GroupedScreenResult:
    """Compute thresholds and flag leaders separately in each group.

    The result holds the group columns, the ticker, its gains and the columns named in ``keep``.
    """
    materialized = materialize(
        candidates.select(
            *group_cols, "ticker", *GAIN_COLUMNS, *QUANTILE_COLUMNS, *keep
        )
    )
    group_size_bound = get_group_size_bound(materialized, group_cols)
    thresholds = prepare_join_side(
        _compute_thresholds(materialized.frame, group_cols, group_size_bound)
    )
    with_thresholds = materialized.frame.drop(*QUANTILE_COLUMNS).join(
        thresholds.frame, list(group_cols), "left"
    )
    return GroupedScreenResult(
        with_thresholds.withColumn("selected", F.expr(_IS_LEADER)),
        group_cols,
        group_size_bound,
    )


def compute_gain_thresholds(
    candidates: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Return one row per horizon with its threshold, non-null gain count and leader count."""
    with_thresholds, _ = _with_market_thresholds(candidates)
    horizon_structs = ", ".join(
        f"""struct(
            '{horizon}' AS horizon,
            double({fraction!r}) AS quantile,
            count(gain_{horizon}) AS value_count,
            max(threshold_{horizon}) AS threshold,
            count_if({_IS_LEADER_BY_HORIZON[horizon]}) AS leaders)"""
        for horizon, fraction in rules.quantiles.items()
    )
    return with_thresholds.selectExpr(f"inline(array({horizon_structs}))")


def rank_leaders_by_horizon(candidates: DataFrame) -> DataFrame:
    """Rank the leaders of each horizon by that horizon's gain."""
    with_thresholds, candidate_count = _with_market_thresholds(candidates)
    horizons_led_expr = " + ".join(
        f"int({is_leader})" for is_leader in _IS_LEADER_BY_HORIZON.values()
    )
    leaders = with_thresholds.select(
        "ticker",
        _unpivot_horizons("gain", "threshold"),
        F.expr(f"{horizons_led_expr} AS horizons_led"),
    ).filter("gain >= threshold")
    return with_position(
        leaders, ["horizon"], [F.desc("gain"), "ticker"], candidate_count
    ).select("horizon", "ticker", "gain", "threshold", "position", "horizons_led")


def classify_screen_outcomes(
    snapshot: DataFrame, listings: DataFrame, rules: ScreenRules = ScreenRules()
) -> DataFrame:
    """Label every known ticker with the first stage it failed, or ``selected``.

    ``shortfall`` is a rejected candidate's smallest gap to any threshold, in percentage points.
    """
    all_tickers = snapshot.join(listings, "ticker", "full").withColumns(
        rule_columns(rules)
    )
    failed_stage = F.coalesce(
        F.expr(
            "CASE WHEN date IS NULL THEN 'no_bars' WHEN exchange IS NULL THEN 'no_listing' END"
        ),
        first_failure(),
    )
    classified = materialize(
        all_tickers.select(
            "ticker", *GAIN_COLUMNS, *QUANTILE_COLUMNS, failed_stage.alias("stage")
        )
    )
    thresholds = _collect_market_thresholds(
        classified.frame.filter("stage IS NULL"), classified.rows
    )
    outcome_expr = f"""CASE WHEN stage IS NOT NULL THEN stage
                       WHEN {_IS_LEADER} THEN 'selected'
                       WHEN coalesce({", ".join(GAIN_COLUMNS)}) IS NULL THEN 'no_gain'
                       ELSE 'below_thresholds' END"""
    threshold_gaps = ", ".join(
        f"threshold_{horizon} - gain_{horizon}" for horizon in HORIZONS
    )
    return (
        _with_constants(classified.frame, thresholds)
        .withColumn("outcome", F.expr(outcome_expr))
        .selectExpr(
            "ticker",
            "outcome",
            f"IF(outcome = 'below_thresholds', least({threshold_gaps}), NULL) AS shortfall",
        )
    )


def build_screen_funnel(outcomes: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`classify_screen_outcomes` into one row of per-stage pass counts."""
    rejections_by_stage = {
        "with_bars": ("no_bars",),
        "listed": ("no_listing",),
        "past_minimums": MINIMUMS,
        "past_exclusions": EXCLUSIONS,
        "past_trend": ("trend",),
        "selected": ("no_gain", "below_thresholds"),
    }
    cumulative_rejections: list[str] = []
    pass_counts = []
    for stage, rejections in rejections_by_stage.items():
        cumulative_rejections.extend(rejections)
        pass_counts.append(
            F.count_if(~F.col("outcome").isin(cumulative_rejections)).alias(stage)
        )
    return outcomes.agg(*pass_counts).selectExpr(
        "*", "past_minimums - past_trend AS removed"
    )


def _rank_order() -> list[Column]:
    return [F.desc_nulls_last("gain_1m"), F.asc("ticker")]


def _unpivot_horizons(*prefixes: str) -> Column:
    """Unpivot columns like ``gain_1m`` and ``gain_3m`` into rows of ``horizon`` and ``gain``."""
    stack_args = ", ".join(
        ", ".join([f"'{horizon}'", *(f"{prefix}_{horizon}" for prefix in prefixes)])
        for horizon in HORIZONS
    )
    return F.expr(
        f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, {', '.join(prefixes)})"
    )


def _compute_thresholds(
    candidates: DataFrame, group_cols: Sequence[str], group_size_bound: int
) -> DataFrame:
    gains = candidates.select(
        *group_cols, "ticker", _unpivot_horizons("gain", "quantile")
    )
    ranked_gains = with_position(
        gains.filter("gain IS NOT NULL"),
        [*group_cols, "horizon"],
        ["gain", "ticker"],
        group_size_bound,
    )
    return ranked_gains.groupBy(*group_cols).agg(
        *(
            quantile("gain", "quantile", f"horizon = '{horizon}'").alias(
                f"threshold_{horizon}"
            )
            for horizon in HORIZONS
        )
    )


def _collect_market_thresholds(
    candidates: DataFrame, row_count_bound: int
) -> dict[str, float | None]:
    return _compute_thresholds(candidates, [], row_count_bound).first().asDict()


def _with_market_thresholds(candidates: DataFrame) -> tuple[DataFrame, int]:
    materialized = materialize(
        candidates.select("ticker", *GAIN_COLUMNS, *QUANTILE_COLUMNS)
    )
    return (
        _with_constants(
            materialized.frame,
            _collect_market_thresholds(materialized.frame, materialized.rows),
        ),
        materialized.rows,
    )


def _with_constants(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    return df.withColumns(
        {name: F.lit(value).cast("double") for name, value in values.items()}
    )
