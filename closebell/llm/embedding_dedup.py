"""Near-duplicate embedding detection using lattice LSH and cosine similarity verification.

Pairs are never materialised as rows. Exact duplicates collapse into one weighted node. A pair that
collides in several cells is counted only in the first. Very large near-duplicate groups are treated
as *cliques*, clusters so tight that all pairs match, and are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import label_components
from closebell.llm.lattice import LatticeTables, share_a_cell
from closebell.llm.tiles import (
    NO_CLIQUE,
    Columns,
    Tile,
    compare_within_buckets,
    to_numpy,
)
from closebell.llm.vectors import VECTOR_DIGEST, validate_vectors, unit_rows
from closebell.operators.materialize import prepare_join_side, materialize

_ROWS_PER_STEP = 1024
_SAMPLES_PER_CLIQUE = 8


@dataclass(frozen=True)
class LinkRules:
    """Similarity threshold and LSH search settings.

    ``miss_rate`` is the false negative rate for a pair at exactly ``min_cosine``. Each vector is
    assigned to ``probes`` cells per table, and cells are sized for ``cell_rows`` unrelated vectors.
    Cliques are detected in a sample of ``clique_sample`` vectors; they reduce comparisons without
    adding false positives.
    """

    min_cosine: float = 0.9
    miss_rate: float = 1e-4
    probes: int = 3
    cell_rows: int = 1024
    block_rows: int = 2048
    clique_sample: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")


def embedding_components(
    embeddings: DataFrame, rules: LinkRules = LinkRules()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every input row.

    ``n_links`` counts the other rows found with similarity of at least ``min_cosine`` in double
    precision, including duplicate rows. ``component_id`` is the minimum id in the connected
    component, and rows with that id are kept. A row has no links if its id is null, or its vector
    is null, zero, or has a null or non-finite element. Short vectors are zero-padded. Empty input
    produces empty output.
    """
    validated = validate_vectors(embeddings)
    distinct = materialize(
        validated.frame.filter("vector IS NOT NULL")
        .selectExpr("*", *VECTOR_DIGEST)
        .groupBy("digest_a", "digest_b", "vector")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .sortWithinPartitions("digest_a", "digest_b")
        .withColumn("node", F.monotonically_increasing_id())
    )
    tables = LatticeTables.design(
        validated.metrics["dimensions"],
        distinct.rows * rules.probes / rules.cell_rows,
        rules.min_cosine,
        rules.miss_rate,
        rules.probes,
        rules.seed,
    )
    nodes = materialize(_assign_cells_and_cliques(distinct.frame, tables, rules)).frame
    members = nodes.selectExpr(
        "explode(cells) AS bucket", "node", "clique", "copies", "vector"
    )
    verified = compare_within_buckets(
        members,
        lambda tile: _verify(tile, tables, rules.min_cosine),
        "node long, root long, links long",
        rules.block_rows,
    )
    edges = materialize(verified.unionByName(_clique_links(nodes))).frame

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labels = (
        label_components(nodes.drop("vector", "cells"), edges.select("node", "root"))
        .join(degrees, "node", "left")
        .selectExpr(
            "digest_a",
            "digest_b",
            "component_id",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    return (
        validated.frame.selectExpr("vec_id", *VECTOR_DIGEST)
        .join(prepare_join_side(labels).frame, ["digest_a", "digest_b"], "left")
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .selectExpr("vec_id", "nvl(n_links, 0) AS n_links", "component_id")
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _assign_cells_and_cliques(
    nodes: DataFrame, tables: LatticeTables, rules: LinkRules
) -> DataFrame:
    """Add each vector's ``cells`` across all LSH tables, and its ``clique``."""
    # Two vectors within half the threshold angle of a centre are within the threshold of each other.
    min_centre_cosine = math.cos(math.acos(rules.min_cosine) / 2) + 1e-9
    centres = _clique_centres(nodes, min_centre_cosine, rules.clique_sample)

    def assign_in_batches(vectors: np.ndarray) -> Iterator[pa.StructArray]:
        for start in range(0, len(vectors), _ROWS_PER_STEP):
            unit_vectors = unit_rows(vectors[start : start + _ROWS_PER_STEP])
            cliques = np.full(len(unit_vectors), NO_CLIQUE, np.int32)
            for clique_id, centre in enumerate(centres):
                is_near = np.einsum("nd,d", unit_vectors, centre) >= min_centre_cosine
                cliques[is_near & (cliques == NO_CLIQUE)] = clique_id
            cells = np.hstack(
                [tables.cells(unit_vectors, table) for table in range(len(tables))]
            )
            yield pa.StructArray.from_arrays(
                [list(cells), cliques], ["cells", "clique"]
            )

    @F.arrow_udf("cells array<long>, clique int")
    def assign(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(assign_in_batches(to_numpy(vectors))))

    return nodes.withColumn("place", assign("vector")).select(*nodes.columns, "place.*")


def _clique_centres(
    nodes: DataFrame, min_centre_cosine: float, sample_size: int
) -> list[np.ndarray]:
    """Return the centres of dense clusters in a sample of the vectors, densest first."""
    sample = nodes.orderBy("digest_a").limit(sample_size).select("vector").collect()
    if not sample:
        return []
    unit_vectors = unit_rows(np.array([row.vector for row in sample]))
    is_near = unit_vectors @ unit_vectors.T >= min_centre_cosine
    centres = []
    while (
        in_cluster := is_near[is_near.sum(axis=1).argmax()].copy()
    ).sum() >= _SAMPLES_PER_CLIQUE:
        centres.append(
            unit_rows(unit_vectors[in_cluster].sum(axis=0, keepdims=True))[0]
        )
        is_near[:, in_cluster | (unit_vectors @ centres[-1] >= min_centre_cosine)] = (
            False
        )
    return centres


def _clique_links(nodes: DataFrame) -> DataFrame:
    """Link all members within each clique. The sample size bounds the number of cliques."""
    members = nodes.filter(f"clique != {NO_CLIQUE}").select("clique", "node", "copies")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "root", "n - copies AS links"
    )


def _verify(tile: Tile, tables: LatticeTables, min_cosine: float) -> Columns | None:
    """Verify pairs that first collide in this tile; return a root and link count per linked node."""
    members = tile.members
    vectors = unit_rows(members["vector"])
    cliques = members["clique"]
    copies = members["copies"]
    is_near = vectors[tile.left] @ vectors[tile.right].T >= min_cosine
    for clique in np.unique(cliques[cliques != NO_CLIQUE]):
        is_near[cliques[tile.left] == clique] &= cliques[tile.right] != clique
    a, b = tile.pairs(is_near)
    a, b = _drop_seen_pairs(a, b, vectors, int(members["bucket"][0]), tables)
    if not len(a):
        return None
    links = np.bincount(a, copies[b], len(vectors)) + np.bincount(
        b, copies[a], len(vectors)
    )
    columns = {
        "node": members["node"],
        "root": tile.forest(a, b),
        "links": links.astype(np.int64),
    }
    return {name: column[links > 0] for name, column in columns.items()}


def _drop_seen_pairs(
    a: np.ndarray,
    b: np.ndarray,
    unit_vectors: np.ndarray,
    cell: int,
    tables: LatticeTables,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collide in an earlier table, or in a lower-keyed cell of the current one."""
    current_table = cell % len(tables)
    keys = np.empty((len(unit_vectors), tables.probes), np.int64)
    for table in range(current_table + 1):
        if not len(a):
            break
        is_paired = np.zeros(len(unit_vectors), bool)
        is_paired[a] = is_paired[b] = True
        keys[is_paired] = tables.cells(unit_vectors[is_paired], table)
        seen = (
            keys
            if table < current_table
            else np.where(keys < cell, keys, np.iinfo(np.int64).min)
        )
        is_new = ~share_a_cell(seen[a], keys[b])
        a, b = a[is_new], b[is_new]
    return a, b
