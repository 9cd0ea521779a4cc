"""Test correlation, similarity search and connected components against brute-force results."""

import tracemalloc
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from closebell.operators import correlation
from closebell.operators.components import (
    connected_components,
    local_connected_components,
)
from closebell.operators.correlation import (
    CorrelationRules,
    comovement_groups,
    correlated_pairs,
)
from closebell.operators.similarity import find_similar_tickers
from closebell.operators.tiles import BLOCK_ROWS, Tile
from closebell.queries import market, market_sql
from closebell.queries.dataset import read_market
from closebell.schemas import TableSchema
from tests.builders import (
    PLAIN_BARS,
    PLAIN_LISTINGS,
    frame,
    history,
    listing,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql, compute_normalized_returns


def make_bars_from_returns(spark, returns: dict):
    closes = {
        ticker: np.exp(np.cumsum([0, *series])).tolist()
        for ticker, series in returns.items()
    }
    return frame(
        spark, PLAIN_BARS, [row for item in closes.items() for row in history(*item)]
    )


@pytest.mark.parametrize(
    ("search", "statement"),
    [
        (correlated_pairs, market_sql.CORRELATED_PAIRS),
        (comovement_groups, market_sql.COMOVEMENT_GROUPS),
    ],
    ids=["pairs", "groups"],
)
def test_tiled_correlation_matches_reference_sql(spark, odd_dir, search, statement):
    actual_df = search(*read_market(spark, odd_dir), CorrelationRules(block_rows=4))
    assert_same_rows(actual_df, run_sql(statement, odd_dir))


def test_full_tile_correlation_is_exact_with_bounded_memory():
    rng = np.random.default_rng(0)
    num_tickers = 2 * BLOCK_ROWS
    factors = rng.normal(0, 2, (50, 250))
    returns = factors[np.arange(num_tickers) % 50] + rng.normal(
        0, 1, (num_tickers, 250)
    )
    columns = {
        "ticker": [f"T{i:04d}" for i in range(num_tickers)],
        "days": [np.arange(250, dtype=np.int32)] * num_tickers,
        "returns": list(returns),
        "block": np.arange(num_tickers) // BLOCK_ROWS,
        "low_block": [0] * num_tickers,
        "high_block": [1] * num_tickers,
    }
    tile = Tile.of(pa.table(columns))
    tracemalloc.start()
    try:
        pair_mask, common_dates, correlations = correlation._correlate_tile(
            tile, CorrelationRules()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * 1024 * 1024
    expected = np.corrcoef(returns)[:BLOCK_ROWS, BLOCK_ROWS:]
    assert (pair_mask == (expected >= 0.8)).all() and set(common_dates) == {250}
    assert correlations == pytest.approx(expected[pair_mask])


def test_near_constant_returns_correlate_only_with_shared_noise(spark):
    shared_noise, independent_noise = np.random.default_rng(1).normal(
        0, 1e-10, (2, 130)
    )
    returns = {
        "A": 0.01 + shared_noise,
        "B": 0.02 + shared_noise,
        "C": 0.01 + independent_noise,
    }
    doubling_closes = [3.0, *(2.0**power for power in range(131))]
    bars = make_bars_from_returns(spark, returns).union(
        frame(spark, PLAIN_BARS, history("D", doubling_closes))
    )
    listings = frame(
        spark, PLAIN_LISTINGS, [listing(ticker, None, "Bonds") for ticker in "ABCD"]
    )
    assert collect_sorted_rows(correlated_pairs(bars, listings)) == [
        ("A", "B", "Bonds", 130, pytest.approx(1))
    ]


def test_ragged_duplicate_and_near_constant_series_match_brute_force(spark, any_size):
    rng, bars = np.random.default_rng(3), []
    factor = rng.normal(0, 0.02, 200)
    noise = rng.normal(0, 1e-9, 200)
    for i in range(24):
        log_returns = factor + rng.normal(0, 0.004 * (1 + i % 4), 200)
        if i % 6 == 0:
            log_returns = np.concatenate([factor[:20], 0.01 + noise[20:] * (i > 0)])
        closes = np.exp(np.cumsum(log_returns)).tolist()[i * 3 :]
        for copy_index in range(1 + 3 * (i % 5 == 0)):
            bars += [
                row for row in history(f"T{i}-{copy_index}", closes) if row[1].day != i
            ]

    closes = pd.DataFrame(bars).set_index([0, 1])[5]
    returns = np.log(closes / closes.groupby(level=0).shift()).unstack(0)
    correlations = returns.corr(min_periods=126)
    expected = []
    for a, b in combinations(returns.columns, 2):
        if correlations[a][b] >= 0.8:
            common_dates = len(returns[[a, b]].dropna())
            expected.append(
                (a, b, "Oil", common_dates, pytest.approx(correlations[a][b]))
            )
    listings = frame(
        spark, PLAIN_LISTINGS, [listing(ticker, None, "Oil") for ticker in returns]
    )
    inputs = (frame(spark, PLAIN_BARS, bars), listings, CorrelationRules(block_rows=8))
    assert collect_sorted_rows(correlated_pairs(*inputs)) == expected
    link_counts = Counter(ticker for pair in expected for ticker in pair[:2])
    assert (
        dict(collect_sorted_rows(comovement_groups(*inputs), "ticker", "links"))
        == link_counts
    )


def test_similar_tickers_has_high_recall_and_no_false_positives(spark, data_dir):
    vectors = compute_normalized_returns(data_dir)
    cosines = np.triu(vectors.to_numpy() @ vectors.to_numpy().T, k=1)
    tickers = vectors.index
    expected = {
        (tickers[a], tickers[b]): cosines[a, b]
        for a, b in zip(*np.nonzero(cosines >= 0.85))
    }
    actual = collect_sorted_rows(market.similar_tickers(spark, data_dir))
    assert len(actual) == len({row[:2] for row in actual}) >= 0.98 * len(expected)
    assert actual == [(a, b, pytest.approx(expected[a, b])) for a, b, _ in actual]


def test_finds_near_threshold_pairs_and_all_duplicate_series(spark):
    rng, returns = np.random.default_rng(2), {}
    for i in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(60, 2)))[0].T
        returns[f"{i}a"] = base / 10
        returns[f"{i}b"] = (0.851 * base + np.sqrt(1 - 0.851**2) * orthogonal) / 10
    duplicates = dict.fromkeys(
        (f"copy{i:03d}" for i in range(200)), rng.normal(size=60)
    )
    actual = collect_sorted_rows(
        find_similar_tickers(
            make_bars_from_returns(spark, returns | duplicates), block_rows=32
        )
    )
    assert [row[:2] for row in actual if row[0] in duplicates] == list(
        combinations(duplicates, 2)
    )
    assert sum(a[:-1] == b[:-1] for a, b, _ in actual if a not in duplicates) >= 196


def test_connected_components_handles_long_chains(spark):
    nodes = Random(5).sample(range(130), 130)
    groups = [nodes[:100], nodes[100:102], nodes[102:]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        groups[1],
        groups[1],
        *combinations(groups[2], 2),
    ]
    expected = sorted((node, min(group)) for group in groups for node in group)

    edges_df = frame(
        spark,
        TableSchema("edges", {"a": "bigint", "b": "bigint"}),
        [*edges, (999, 999)],
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected
    assert (
        list(enumerate(local_connected_components(130, *np.array(edges).T))) == expected
    )
