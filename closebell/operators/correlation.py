"""Pairwise return correlation between tickers in the same industry.

The Pearson correlation of two tickers is computed over their common dates only. No sketch gives an
upper bound for it, so the search is exhaustive within an industry, tile by tile. Two optimisations
reduce the work without missing any pair: tickers with identical returns (*clones*) are deduplicated
first, and all sums except the cross products are computed per distinct calendar, not per ticker.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.bars import filter_tickers
from closebell.operators.components import (
    connected_components,
    local_connected_components,
)
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.operators.profiles import is_known_name
from closebell.operators.returns import flatten, build_return_series
from closebell.operators.tiles import BLOCK_ROWS, TILE_KEY, Tile, assign_tiles

# Below this fraction of the sum of squares, catastrophic cancellation makes a variance unreliable.
_CANCELLATION_TOLERANCE = 1e-4
_PAIRS_PER_BATCH = 256
_ROWS_PER_CHUNK = 128

_PAIRS_SCHEMA = "ticker_a string, ticker_b string, industry string, common_dates long, correlation double"
_FOREST_SCHEMA = "ticker string, root string, links long"


@dataclass(frozen=True)
class CorrelationRules:
    """Minimum correlation and number of common dates required to link two tickers."""

    min_correlation: float = 0.8
    min_common_dates: int = 126
    block_rows: int = BLOCK_ROWS


@dataclass(frozen=True)
class _DeduplicatedSeries:
    """Return series after deduplication.

    ``distinct`` holds each unique series, keyed by its smallest ticker. ``clones`` maps that ticker
    to every ticker sharing the series, for duplicated series only.
    """

    distinct: DataFrame
    clones: DataFrame


@dataclass(frozen=True)
class _Side:
    """One side of a tile as series-by-day matrices. ``values`` are the mean-centred ``returns``."""

    returns: np.ndarray
    present: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    calendars: np.ndarray
    calendar_of: np.ndarray

    @classmethod
    def of(cls, series: pa.Table, days: np.ndarray) -> "_Side":
        flat = flatten(series)
        shape = (series.num_rows, len(days))
        indices = flat.row, days.searchsorted(flat.day)
        returns = np.zeros(shape)
        present = np.zeros(shape, bool)
        returns[indices], present[indices] = flat.value, True
        # Correlation is shift-invariant, and centring reduces precision loss in the sums.
        values = (
            returns - present * (returns.sum(axis=1) / present.sum(axis=1))[:, None]
        )
        packed = np.packbits(present, axis=1)
        bitmasks = packed.view(f"V{packed.shape[1]}").ravel()
        _, first_indices, calendar_of = np.unique(
            bitmasks, return_index=True, return_inverse=True
        )
        calendars = present[first_indices].T.astype(float)
        return cls(returns, present, values, values**2, calendars, calendar_of)

    def sum_over_dates(self, terms: np.ndarray) -> np.ndarray:
        """Sum each row of ``terms`` over the dates present in each series on this side."""
        return (terms @ self.calendars).take(self.calendar_of, axis=1)


def correlated_pairs(
    bars: DataFrame, listings: DataFrame, rules: CorrelationRules = CorrelationRules()
) -> DataFrame:
    """Return all ticker pairs in the same known industry that meet the correlation rules."""

    def emit_pairs(table: pa.Table) -> pa.Table:
        tile = Tile.of(table)
        linked, common_dates, correlation = _correlate_tile(tile, rules)
        return pa.table(
            {
                **tile.pair_tickers(linked),
                "industry": pa.repeat(table["industry"][0], int(linked.sum())),
                "common_dates": common_dates.astype(np.int64),
                "correlation": correlation,
            }
        )

    series = _deduplicate_series(bars, listings, rules)
    clone_links = series.distinct.filter("copies > 1").selectExpr(
        "ticker", "ticker", "industry", "size(days)", "1D"
    )
    links = _apply_per_tile(series.distinct, rules, emit_pairs, _PAIRS_SCHEMA).union(
        clone_links
    )
    for side in "ab":
        clones = series.clones.toDF(f"ticker_{side}", side)
        links = links.join(clones, f"ticker_{side}", "left")
        links = links.withColumn(side, F.coalesce(side, f"ticker_{side}"))
        if side == "a":
            # Repartition to avoid skew when a large set of clones is expanded into pairs.
            links = links.repartition(
                bars.sparkSession.sparkContext.defaultParallelism, "a"
            )
    return links.filter("ticker_a != ticker_b OR a < b").selectExpr(
        "least(a, b) AS ticker_a",
        "greatest(a, b) AS ticker_b",
        "industry",
        "common_dates",
        "correlation",
    )


def comovement_groups(
    bars: DataFrame, listings: DataFrame, rules: CorrelationRules = CorrelationRules()
) -> DataFrame:
    """Assign every linked ticker to its connected component in the correlation graph.

    Each tile emits one edge per ticker, to the root of its component within the tile, so even a
    fully connected industry produces few rows. Links to clones are counted but not expanded.
    """

    def emit_forest(table: pa.Table) -> pa.Table:
        tile = Tile.of(table)
        src, dst = tile.pairs(_correlate_tile(tile, rules)[0])
        copies = np.asarray(tile.members["copies"])[np.concatenate([dst, src])]
        degrees = np.bincount(
            np.concatenate([src, dst]), copies, table.num_rows
        ).astype(np.int64)
        tickers = tile.members["ticker"]
        roots = tickers.take(local_connected_components(table.num_rows, src, dst))
        return pa.table({"ticker": tickers, "root": roots, "links": degrees}).filter(
            degrees > 0
        )

    series = _deduplicate_series(bars, listings, rules)
    clone_links = series.distinct.filter("copies > 1").selectExpr(
        "ticker", "ticker", "copies - 1"
    )
    forest = materialize(
        _apply_per_tile(series.distinct, rules, emit_forest, _FOREST_SCHEMA).union(
            clone_links
        )
    ).frame
    groups = connected_components(forest.select("ticker", "root")).toDF(
        "first", "group_ticker"
    )
    members = materialize(
        forest.groupBy(F.col("ticker").alias("first"))
        .agg(F.expr("sum(links) AS links"))
        .join(groups, "first", "left")
        .join(series.clones, "first", "left")
        .withColumns(
            {name: F.coalesce(name, "first") for name in ("ticker", "group_ticker")}
        )
    ).frame
    sizes = prepare_join_side(
        members.groupBy("group_ticker").agg(F.expr("count(*) AS group_size"))
    )
    return members.join(sizes.frame, "group_ticker").select(
        "ticker", "group_ticker", "group_size", "links"
    )


def _deduplicate_series(
    bars: DataFrame, listings: DataFrame, rules: CorrelationRules
) -> _DeduplicatedSeries:
    ticker_industries = listings.filter(is_known_name("industry")).select(
        "ticker", "industry"
    )
    digest = (
        "struct(xxhash64(industry, days, returns), xxhash64(returns, days, industry))"
    )
    series = materialize(
        build_return_series(filter_tickers(bars, ticker_industries))
        .filter(f"size(days) >= {rules.min_common_dates}")
        .filter("array_min(returns) < array_max(returns)")
        .join(ticker_industries, "ticker")
        .withColumn("digest", F.expr(digest))
    ).frame
    duplicates = series.groupBy("digest").agg(
        F.expr("min(ticker) first"), F.expr("count(*) copies")
    )
    duplicates = prepare_join_side(duplicates.filter("copies > 1"))
    flagged_series = series.join(duplicates.frame, "digest", "left").drop("digest")
    return _DeduplicatedSeries(
        flagged_series.filter("nvl(first, ticker) = ticker")
        .drop("first")
        .fillna(1, ["copies"]),
        flagged_series.filter("first IS NOT NULL").select("first", "ticker"),
    )


def _apply_per_tile(
    series: DataFrame,
    rules: CorrelationRules,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    tiles = assign_tiles(series, ["industry"], rules.block_rows)
    return tiles.groupBy("industry", *TILE_KEY).applyInArrow(func, schema)


def _correlate_tile(tile: Tile, rules: CorrelationRules) -> tuple[np.ndarray, ...]:
    """Return a left-by-right mask of linked pairs, with their common date counts and correlations.

    The left side is processed in chunks to avoid allocating intermediate sums for the whole tile.
    """
    if not tile.wanted.any():
        return tile.wanted, np.empty(0), np.empty(0)
    days = np.sort(pc.unique(pc.list_flatten(tile.members["days"])))
    right = _Side.of(tile.members.take(tile.right), days)
    chunk_results = []
    for start in range(0, len(tile.left), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        left = _Side.of(tile.members.take(tile.left[chunk]), days)
        chunk_results.append(_correlate_chunk(left, right, tile.wanted[chunk], rules))
    return tuple(map(np.concatenate, zip(*chunk_results)))


def _correlate_chunk(
    left: _Side, right: _Side, pair_mask: np.ndarray, rules: CorrelationRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    common_dates, sum_x, sum_xx = map(
        right.sum_over_dates, (left.present, left.values, left.squares)
    )
    sum_y, sum_yy = (
        left.sum_over_dates(terms).T for terms in (right.values, right.squares)
    )
    eligible = (
        pair_mask
        & (common_dates >= rules.min_common_dates)
        & (sum_xx > 0)
        & (sum_yy > 0)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        m2_x = sum_xx - sum_x**2 / common_dates
        m2_y = sum_yy - sum_y**2 / common_dates
        comoment = left.values @ right.values.T - sum_x * sum_y / common_dates
        correlation = comoment / np.sqrt(m2_x * m2_y)
        unstable = (m2_x < _CANCELLATION_TOLERANCE * sum_xx) | (
            m2_y < _CANCELLATION_TOLERANCE * sum_yy
        )
        unstable_pairs = np.argwhere(eligible & unstable)
        for start in range(0, len(unstable_pairs), _PAIRS_PER_BATCH):
            i, j = unstable_pairs[start : start + _PAIRS_PER_BATCH].T
            overlap = left.present[i] & right.present[j]
            x, y = _center_rows(left.returns[i], overlap), _center_rows(
                right.returns[j], overlap
            )
            correlation[i, j] = np.vecdot(x, y) / np.sqrt(
                np.vecdot(x, x) * np.vecdot(y, y)
            )
    linked = eligible & (correlation >= rules.min_correlation)
    return linked, common_dates[linked], np.minimum(correlation[linked], 1)


def _center_rows(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre each row over the dates in ``mask``. Rows constant on them become exact zeros."""
    shifted = (
        rows - np.take_along_axis(rows, mask.argmax(axis=1)[:, None], axis=1)
    ) * mask
    return shifted - mask * (shifted.sum(axis=1) / mask.sum(axis=1))[:, None]
