"""Tests for embedding deduplication with lattice hashing, checked against brute force."""

import numpy as np
import pytest

from closebell.llm import queries
from closebell.llm.embedding_dedup import LinkRules, embedding_components
from closebell.llm.lattice import ROOTS, LatticeTables, nearest_e8, share_a_cell
from closebell.llm.tiles import NO_CLIQUE, compare_within_buckets
from closebell.llm.vectors import unit_rows
from tests.builders import NAN, collect_sorted_rows
from tests.llm.corpus import make_embeddings_df, find_component_ids


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to have the given cosine similarity to the original."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    assert len(ROOTS) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        np.ptp(decoded % 1, axis=1) == 0
    ).all()
    assert ((points - decoded) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("cells", [100, 20_000])
def test_hash_tables_have_low_miss_and_collision_rates(cells):
    rng = np.random.default_rng(1)
    unit_vectors = unit_rows(rng.normal(size=(2000, 64)))
    tables = LatticeTables.design(64, cells, 0.9, miss_rate=0.02, probes=3, seed=0)
    original_cells, rotated_cells = (
        np.stack([tables.cells(vectors, table) for table in range(len(tables))])
        for vectors in (unit_vectors, rotate_to_cosine(unit_vectors, 0.9, rng))
    )
    assert (
        np.any(list(map(share_a_cell, original_cells, rotated_cells)), axis=0).mean()
        > 0.96
    )
    _, cell_sizes = np.unique(original_cells[:, :, 0], return_counts=True)
    assert (cell_sizes * (cell_sizes - 1)).sum() / (
        len(tables) * 2000 * 1999
    ) < 3 / cells


@pytest.mark.parametrize("rules", [LinkRules(), LinkRules(cell_rows=32, block_rows=48)])
def test_degrees_and_components_match_brute_force(spark, rules):
    rng = np.random.default_rng(2)
    base = unit_rows(rng.normal(size=(300, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.92, rng))
    vectors = np.vstack(
        [
            base,
            *chain,
            rotate_to_cosine(base[:60], 0.9001, rng) * 5,
            rotate_to_cosine(base[60:120], 0.8999, rng),
            rotate_to_cosine(base[[200] * 200], 0.995, rng),
            rotate_to_cosine(base[[200] * 80], 0.94, rng),
            base[[200] * 50],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = unit_rows(vectors) @ unit_rows(vectors).T >= 0.9
    components = find_component_ids(ids, adjacency)
    expected = zip(
        ids, adjacency.sum(axis=1) - 1, components, np.equal(ids, components)
    )
    result_df = embedding_components(
        make_embeddings_df(spark, zip(ids, vectors)), rules
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_skewed_bucket_is_tiled_and_skips_pairs_within_clique(spark):
    def measure_tile(tile):
        shape = len(tile.members["node"][tile.left]), len(
            tile.members["node"][tile.right]
        )
        return {
            "node": [max(shape)],
            "pairs": [len(tile.pairs(np.ones(shape, bool))[0])],
        }

    rows = [(0, node, NO_CLIQUE if node < 30 else 4) for node in range(1030)]
    members_df = spark.createDataFrame(rows, "bucket long, node long, clique int")
    tiles = compare_within_buckets(
        members_df, measure_tile, "node long, pairs long", 20
    ).toPandas()
    assert tiles.node.max() < 40 and tiles.pairs.sum() == 30 * 29 // 2 + 30 * 1000


def test_handles_edge_case_vectors(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ]
    rows = [(10, [1.0, 0.0]), (10, [1.0, 0.0]), (11, [1e300, 1e299]), (12, [1e-300])]
    rows += [
        (13, [0.0, 1.0]),
        (13, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
    ]
    assert collect_sorted_rows(
        embedding_components(make_embeddings_df(spark, rows))
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(6)),
        *[(10, 3, 10, True)] * 2,
        *[(11, 3, 10, False), (12, 3, 10, False)],
        *[(13, 0, 13, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(make_embeddings_df(spark, [])).collect() == []


def test_sample_data_has_no_near_duplicates(spark, sample_dir):
    rows = collect_sorted_rows(queries.lattice_embedding_dedup(spark, sample_dir))
    assert rows == [(vec_id, 0, vec_id, True) for vec_id in range(500)]
