"""Tests for projection-based nearest neighbour search, checked against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.llm import neighbours, queries
from closebell.llm.kd_tree import Cursor, KdCells, KdTree
from closebell.llm.neighbours import (
    ProjectedIndex,
    Projection,
    SearchRules,
    chi_square_quantile,
    nearest_neighbours,
)
from closebell.llm.vectors import unit_rows
from tests.builders import NAN, collect_sorted_rows
from tests.llm.corpus import make_embeddings_df


def compute_recall(result_df, vectors: np.ndarray) -> float:
    """Return recall@20, asserting that the reported ranks and scores are correct."""
    rows = result_df.orderBy("query_id", "rank").toPandas()
    hits = []
    for query_id in range(0, len(vectors), 20):
        top_k = rows[rows.query_id == query_id]
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert (
            top_k["rank"].tolist() == list(range(1, 21))
            and top_k.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(top_k.score, scores[top_k.vec_id], rtol=1e-12)
        hits.append(np.isin(np.argsort(-scores)[:20], top_k.vec_id))
    return np.mean(hits)


def make_clustered_vectors() -> np.ndarray:
    """Generate 100 clusters of 50 unit vectors, ordered by cluster."""
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(100, 64)), 50, axis=0)
    return unit_rows(centres + rng.normal(0, 0.2, centres.shape))


def test_recall_on_sample_data(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(queries.projected_neighbours(spark, large_sample_dir), vectors)
        >= 0.95
    )


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24)) * rng.lognormal(size=(1500, 1))
    rules = SearchRules(shard_rows=400, query_rows=30)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    result_df = nearest_neighbours(embeddings_df, F.expr("vec_id % 20 = 0"), rules)
    assert compute_recall(result_df, vectors) >= 0.95


def test_cursor_returns_each_point_once_as_radius_grows():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(777, 4))
    query = rng.normal(size=4)
    squared_distances = ((points - query) ** 2).sum(axis=1)
    cursor = Cursor(KdTree(points, leaf_rows=10), query)
    for lower, upper in [(-1, 0.5), (0.5, 2), (2, 2), (2, np.inf)]:
        expected = np.flatnonzero(
            (lower < squared_distances) & (squared_distances <= upper)
        )
        assert sorted(cursor.advance(upper)) == expected.tolist()
    assert cursor.remaining == 0


@pytest.mark.parametrize("sample_rows", [0, 3, 500])
def test_range_query_cells_cover_all_points_within_radius(sample_rows):
    points = np.random.default_rng(3).normal(size=(2000, 4)).round(1)
    cells = KdCells(points[:sample_rows], depth=5)
    for query in points[:50]:
        nearby_points = points[((points - query) ** 2).sum(axis=1) <= 0.505]
        assert np.isin(cells.locate(nearby_points), cells.within(query, 0.505)).all()


def test_clustered_queries_prune_shards(spark, monkeypatch):
    visit_ratios = []
    original_visits = neighbours._visits

    def spy_visits(searched_df, shards_df):
        visits_df = original_visits(searched_df, shards_df)
        visit_ratios.append(
            visits_df.count()
            / searched_df.count()
            / shards_df.agg(F.sum("parts")).first()[0]
        )
        return visits_df

    monkeypatch.setattr(neighbours, "_visits", spy_visits)
    vectors = make_clustered_vectors()
    rules = SearchRules(shard_rows=80)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    assert (
        compute_recall(
            nearest_neighbours(embeddings_df, F.expr("vec_id % 20 = 0"), rules), vectors
        )
        >= 0.95
    )
    assert visit_ratios[0] < 0.75


def test_bound_from_another_shard_prunes_candidates():
    vectors = make_clustered_vectors()
    projection = Projection(64, 1, SearchRules())
    local_index = ProjectedIndex(np.arange(50), vectors[:50], projection, 20)
    other_index = ProjectedIndex(np.arange(50, 5000), vectors[50:], projection, 20)
    *_, bound = local_index.search(vectors[0], 0)
    assert (
        len(other_index.search(vectors[0], 0, bound)[0]) == 0
        and other_index.verified < 50
    )


def test_search_stops_early_on_clustered_vectors():
    vectors = make_clustered_vectors()
    index = ProjectedIndex(
        np.arange(5000), vectors, Projection(64, 1, SearchRules()), 20
    )
    for query_id in range(0, 5000, 50):
        assert (index.search(vectors[query_id], query_id)[0] // 50).tolist() == [
            query_id // 50
        ] * 20
    assert index.verified < 0.05 * 100 * 5000


def test_chi_square_quantiles():
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    duplicates_df = make_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(600)]
    )
    result_df = nearest_neighbours(
        duplicates_df, F.expr("vec_id = 1"), SearchRules(3, shard_rows=200)
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_breaks_ties_between_distinct_vectors_across_shards_by_smallest_id(spark):
    # The projection cannot separate vectors this close, so their cell is hash-partitioned into shards.
    tied_df = make_embeddings_df(
        spark, [(vec_id, [1.0, (vec_id - 1) * 1e-30]) for vec_id in range(600)]
    )
    result_df = nearest_neighbours(
        tied_df, F.expr("vec_id = 1"), SearchRules(3, shard_rows=200)
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_deduplicates_vectors_before_search_and_returns_exact_results(
    spark, any_size, monkeypatch
):
    indexed_counts = []
    original_search = neighbours._search

    def spy_search(entries, *args):
        indexed_counts.extend([entries.rows, entries.frame.count()])
        return original_search(entries, *args)

    monkeypatch.setattr(neighbours, "_search", spy_search)
    rng = np.random.default_rng(4)
    distinct_vectors = 9 * np.eye(6) + rng.integers(-2, 3, (6, 6))
    vectors = rng.permutation(np.repeat(distinct_vectors, [1, 3, 4, 5, 6, 900], axis=0))
    rules = SearchRules(3, confidence=1 - 1e-9, shard_rows=8)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    result_df = nearest_neighbours(embeddings_df, F.expr("vec_id % 3 > 0"), rules)

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert set(collect_sorted_rows(result_df)) == {
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id in np.flatnonzero(np.arange(len(vectors)) % 3)
        for rank, vec_id in enumerate(
            np.argsort(-scores[query_id], kind="stable")[:3], start=1
        )
    }
    assert result_df.count() == 3 * 612 and indexed_counts == [20, 20]


@pytest.mark.parametrize("scale", [1e-160, 1e150])
def test_preserves_ranking_with_extreme_vector_norms(spark, scale):
    rows = [
        (0, [1.0, 0.0]),
        *((vec_id, [vec_id * scale, 1e9 * scale]) for vec_id in range(1, 9)),
    ]
    rules = SearchRules(8, shard_rows=3)
    result_df = nearest_neighbours(
        make_embeddings_df(spark, rows), F.expr("vec_id = 0"), rules
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (rank, 9 - rank) for rank in range(1, 9)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (13, [0.0, 4.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_vectors)
    result_df = nearest_neighbours(
        make_embeddings_df(spark, rows), F.expr("vec_id < 11")
    )
    assert collect_sorted_rows(result_df) == [(10, 1, 13, 8.0), (10, 2, 11, -3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_neighbours(make_embeddings_df(spark, rows), F.lit(True)).collect() == []
    )
