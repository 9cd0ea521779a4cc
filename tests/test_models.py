"""Tests that validate fitted models against NumPy reference solutions and held-out data."""

import json
from datetime import date

import numpy as np
import pytest

from closebell.models.corruption import corruption_scores
from closebell.models.factor import market_factor
from closebell.models.forecasts import forecast_adr
from closebell.models.sectors import predict_sectors
from closebell.models.styles import STYLE_FEATURES, refine_clusters, style_clusters
from closebell.queries import models, models_sql
from closebell.queries.dataset import read_bars
from closebell.schemas import PROFILE_RESPONSES
from tests.builders import (
    PLAIN_BARS,
    PLAIN_LISTINGS,
    frame,
    history,
    listing,
    response,
    collect_sorted_rows,
)
from tests.comparison import (
    assert_same_rows,
    run_sql,
    fetch_sql_rows,
    compute_normalized_returns,
)

parametrize_nonempty_datasets = pytest.mark.parametrize(
    "data_dir", ["large_sample_dir", "odd_dir"], indirect=True
)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (models.forward_return_regression, 4),
        (models.adr_forecast, 0),
        (models.market_factor, 0),
        (models.ticker_style_clusters, 0),
        (models.sector_from_summary, 0),
    ],
)
def test_models_handle_empty_tables(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows


@parametrize_nonempty_datasets
def test_regression_matches_least_squares_fit(spark, data_dir):
    examples = fetch_sql_rows(models_sql.REGRESSION_EXAMPLES, data_dir)
    features = np.array(examples)[:, :4]
    target = np.array(examples)[:, 4]
    coefficients, (residual,), *_ = np.linalg.lstsq(features, target)
    r_squared = pytest.approx(1 - residual / len(target) / target.var())
    assert collect_sorted_rows(models.forward_return_regression(spark, data_dir)) == [
        (term, pytest.approx(value, rel=1e-9), len(target), r_squared)
        for term, value in sorted(
            zip(["intercept", "gain_1m", "gain_3m", "gain_6m"], coefficients)
        )
    ]


@parametrize_nonempty_datasets
def test_market_factor_matches_leading_singular_vector(spark, data_dir):
    returns = compute_normalized_returns(data_dir)
    _, singular_values, vh = np.linalg.svd(returns, full_matrices=False)
    days, factor, variance_ratios = zip(
        *collect_sorted_rows(models.market_factor(spark, data_dir))
    )
    assert list(days) == list(returns.columns)
    np.testing.assert_allclose(factor, vh[0] * np.sign(max(vh[0], key=abs)), atol=1e-9)
    np.testing.assert_allclose(variance_ratios, singular_values[0] ** 2 / len(returns))


def test_market_factor_is_unchanged_when_date_count_exceeds_basis_size(spark, odd_dir):
    bars_df = read_bars(spark, odd_dir)
    assert collect_sorted_rows(market_factor(bars_df, basis_cells=6000)) == [
        (day, pytest.approx(factor, abs=1e-9), pytest.approx(variance_ratio))
        for day, factor, variance_ratio in collect_sorted_rows(market_factor(bars_df))
    ]


@parametrize_nonempty_datasets
def test_adr_forecast_beats_naive_baseline_on_held_out_bars(spark, data_dir):
    expected = run_sql(models_sql.ADR_OUTCOMES, data_dir)
    forecast = models.adr_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecast.drop_columns("predicted_adr"), expected)
    forecast_pdf = forecast.to_pandas()
    mae = (
        forecast_pdf[["predicted_adr", "adr_percent"]]
        .sub(forecast_pdf.actual_adr, axis=0)
        .abs()
        .mean()
    )
    assert np.isfinite(forecast_pdf.predicted_adr).all()
    assert mae.predicted_adr < mae.adr_percent


@pytest.mark.parametrize("data_dir", ["sample_dir", "large_sample_dir"], indirect=True)
def test_adr_forecast_tracks_volatile_ticker_and_is_robust_to_outlier(spark, data_dir):
    volatile_bars = [
        (*row[:2], 0.02, 0.03, 0.01, 0.02, 100) for row in history("penny", [1.0] * 500)
    ]
    bad_tick_bars = history("ticked", [8.0] * 500)
    # Inject an outlier: one high price is 100x too large.
    bad_tick_bars[-60] = (*bad_tick_bars[-60][:3], 900.0, *bad_tick_bars[-60][4:])
    bars_df = read_bars(spark, data_dir).union(
        frame(spark, PLAIN_BARS, volatile_bars + bad_tick_bars)
    )
    forecast_pdf = forecast_adr(bars_df, date(2025, 1, 1)).toPandas()
    errors = (
        forecast_pdf[["predicted_adr", "adr_percent"]]
        .sub(forecast_pdf.actual_adr, axis=0)
        .abs()
    )
    for error_subset in (errors, errors[forecast_pdf.ticker != "ticked"]):
        assert error_subset.predicted_adr.mean() < error_subset.adr_percent.mean()
    assert (
        forecast_pdf.predicted_adr[forecast_pdf.ticker == "penny"]
        .between(180, 220)
        .all()
    )
    assert forecast_pdf.predicted_adr[forecast_pdf.ticker == "ticked"].max() < 30


def test_adr_forecast_has_no_lookahead_bias(spark, sample_dir):
    bars_df = read_bars(spark, sample_dir)
    cutoff = date(2025, 1, 1)
    date_filter = "date < '2025-01-15'"
    assert_same_rows(
        forecast_adr(bars_df.where(date_filter), cutoff).drop("actual_adr"),
        forecast_adr(bars_df, cutoff).where(date_filter).drop("actual_adr"),
    )


def test_adr_forecast_handles_empty_training_set(spark):
    forecast_df = forecast_adr(
        frame(spark, PLAIN_BARS, history("A", [8.0] * 20)), date(2025, 1, 1)
    )
    assert collect_sorted_rows(forecast_df, "predicted_adr") == [(pytest.approx(12.5),)]


@parametrize_nonempty_datasets
def test_style_clusters_converge_with_low_inertia(spark, data_dir):
    expected = run_sql(models_sql.TICKER_TRAITS, data_dir)
    clustered = models.ticker_style_clusters(spark, data_dir).toArrow()
    assert_same_rows(clustered.drop_columns("cluster_id"), expected)

    features = np.column_stack([clustered[name] for name in STYLE_FEATURES])
    labels = np.array(clustered["cluster_id"])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "prices", [[4.0], [1.0, 4.0, 4.0, 4.0], [1.0] * 30 + [2.0, 3.0, 4.0, 5.0, 6.0]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, prices):
    bars = [
        row for i, price in enumerate(prices) for row in history(str(i), [price] * 20)
    ]
    assignments = collect_sorted_rows(
        style_clusters(frame(spark, PLAIN_BARS, bars)), "log_price", "cluster_id"
    )
    assert [cluster_id for _, cluster_id in assignments] == [
        sorted(set(prices)).index(p) for p in prices
    ]


def test_poor_initial_centroids_converge_without_empty_clusters(spark):
    points_df = spark.range(40).selectExpr(
        "array(pow(10, id % 4) + id / 1000) AS point"
    )
    centroids = refine_clusters(points_df, [[-5.0], [-6.0], [-6.0]], clusters=4)
    assert np.ravel(centroids) == pytest.approx([1, 10, 100, 1000], rel=0.5, abs=5)


@parametrize_nonempty_datasets
def test_sector_examples_are_split_by_ticker_order(spark, data_dir):
    expected = run_sql(models_sql.SECTOR_EXAMPLES, data_dir)
    predictions = models.sector_from_summary(spark, data_dir).toArrow()
    assert_same_rows(predictions.drop_columns("predicted_sector"), expected)
    predictions_pdf = predictions.to_pandas()
    assert set(predictions_pdf.predicted_sector) <= set(
        predictions_pdf.label[predictions_pdf.split == "train"]
    )


def test_sector_prediction_beats_majority_baseline_on_train_and_test(
    spark, large_sample_dir
):
    predictions_pdf = models.sector_from_summary(spark, large_sample_dir).toPandas()
    majority_label = predictions_pdf.label[predictions_pdf.split == "train"].mode()[0]
    for split in ("train", "test"):
        split_pdf = predictions_pdf[predictions_pdf.split == split]
        accuracy = (split_pdf.label == split_pdf.predicted_sector).mean()
        assert accuracy > max(0.8, (split_pdf.label == majority_label).mean() + 0.2)


def test_sector_prediction_uses_rare_terms_in_large_vocabulary(spark):
    # Synthetic company summaries.
    filler = " ".join(f"w{i}" for i in range(270_000))
    summaries = {"A": f"{filler} oil", "B": f"{filler} chips", "C": "oil", "D": "chips"}
    responses = [
        response(ord(ticker), ticker, json.dumps({"summary": summaries[ticker]}))
        for ticker in summaries
    ]
    listings = [
        listing("A", "Energy"),
        listing("B", "Tech"),
        listing("C"),
        listing("D"),
    ]
    predictions_df = predict_sectors(
        frame(spark, PLAIN_LISTINGS, listings),
        frame(spark, PROFILE_RESPONSES, responses),
    )
    assert collect_sorted_rows(predictions_df, "ticker", "predicted_sector")[2:] == [
        ("C", "Energy"),
        ("D", "Tech"),
    ]


@pytest.mark.parametrize(
    ("sectors", "summary", "expected"),
    [
        ([None, "N/A"], "oil", None),
        (["Energy", None], "oil", "Energy"),
        (["A", "B"], "?!", "A"),
    ],
    ids=["no labels", "one label", "no words"],
)
def test_sector_prediction_handles_degenerate_training_data(
    spark, sectors, summary, expected
):
    listings = [listing(str(i), sector) for i, sector in enumerate(sectors)]
    # Synthetic company summaries.
    responses = [response(i, str(i), json.dumps({"summary": summary})) for i in (0, 1)]
    predictions_df = predict_sectors(
        frame(spark, PLAIN_LISTINGS, listings),
        frame(spark, PROFILE_RESPONSES, responses),
    )
    assert collect_sorted_rows(predictions_df, "predicted_sector") == [(expected,)] * 2


def test_corrupted_histories_score_highest(spark):
    closes = [10.0 + i % 3 for i in range(60)]
    corrupted_histories = {
        "holes": history("holes", closes)[::-2],
        "stopped": history("stopped", closes)[:30],
        "price_jump": history("price_jump", [*closes[:30], 1000.0, *closes[31:]]),
        "frozen_closes": history("frozen_closes", [10.0] * 60),
        "missing_values": [
            (*row[:6], None) for row in history("missing_values", closes)
        ],
        "impossible_values": [
            (*row[:6], -1) for row in history("impossible_values", closes)
        ],
    }
    histories = [
        *corrupted_histories.values(),
        *(history(f"sound{i}", closes) for i in range(40)),
    ]
    bars_df = frame(spark, PLAIN_BARS, [row for rows in histories for row in rows])
    scores_df = corruption_scores(bars_df, frame(spark, PLAIN_LISTINGS, []))
    flagged_rows = collect_sorted_rows(
        scores_df.where("score > 1"), "ticker", "main_symptom"
    )
    assert flagged_rows == [(name, name) for name in sorted(corrupted_histories)]
