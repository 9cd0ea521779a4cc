"""Approximate maximum inner product search (MIPS) using stable random projections.

A Gaussian projection to ``m`` dimensions scales a squared distance by a chi-square variable with
``m`` degrees of freedom. Each query searches a kd-tree of the projected vectors with an expanding
radius and scores the candidates exactly. It stops once any vector closer than its k-th neighbour
would already have been found with the configured confidence. See Sun et al., "SRS: Solving
c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with a Tiny Index"
(2014).

The top levels of the tree partition the table into cells, and oversized cells are hash-partitioned
into shards of bounded size. A query searches its local shard first. The resulting stopping radius
determines which other cells to probe, and each probe returns only rows that can still be top-k.

Identical vectors have equal scores and ties are broken by smaller id, so only the first k + 1
duplicates can appear in a result. The last of these represents all later duplicates, both in the
index and as a query.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.kd_tree import Cursor, KdCells, KdTree
from closebell.llm.tiles import to_numpy
from closebell.llm.vectors import VECTOR_DIGEST, validate_vectors, unit_rows
from closebell.operators.materialize import Materialized, prepare_join_side, materialize

_RADIUS_GROWTH = 1.6
# Squared distances below this are rounding noise.
_LEAST_RADIUS = 1e-9
# Smaller norms underflow when squared.
_LEAST_LENGTH = 1e-150
_SAMPLES_PER_CELL = 32
_SHARD = ["cell", "part"]
_FIRST_RESULTS = pa.schema(
    {
        "vec_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
        "least_score": pa.float64(),
        "radius": pa.float64(),
        "cells": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SearchRules:
    """Configuration for finding ``neighbours`` results, each with probability >= ``confidence``.

    The index covers every row and uses an even number of ``projections``. Its cells are fitted on a
    sample of about ``sample_rows`` rows. Each task handles about ``shard_rows`` vectors and
    ``query_rows`` queries from other shards.
    """

    neighbours: int = 20
    confidence: float = 0.95
    projections: int = 12
    shard_rows: int = 16384
    query_rows: int = 2048
    sample_rows: int = 131072
    seed: int = 0

    def __post_init__(self) -> None:
        if self.neighbours < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "a search needs a neighbour and a confidence between 0 and 1"
            )
        if self.projections < 2 or self.projections % 2:
            raise ValueError("the number of projections must be even")


class Bound(NamedTuple):
    """A query's current k-th best score and the corresponding stopping radius."""

    least_score: float = -math.inf
    radius: float = math.inf


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, rules: SearchRules = SearchRules()
) -> DataFrame:
    """Find the top-k other rows by inner product for each ``vec_id`` matching ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product of the original vectors. Ties are broken by smaller id. A row is excluded if its id is
    null, or its vector is null, zero, or has a null or non-finite component. Rows are deduplicated
    by id, keeping the greatest vector. Short vectors are zero-padded. Empty input returns an empty
    DataFrame.
    """
    validated = validate_vectors(embeddings)
    usable = materialize(
        validated.frame.where("vector IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("is_query", is_query.eqNullSafe(True)),
        longest=F.expr(
            "sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)))"
        ),
    )
    projection = Projection(
        validated.metrics["dimensions"], usable.metrics["longest"] or 0, rules
    )
    entries, queries = _select_representatives(usable, rules.neighbours)
    results = materialize(_search(entries, projection, rules)).frame
    return queries.join(results, "searched_id").drop("searched_id")


class Projection:
    """Gaussian random projection for queries and for vectors with norm at most ``longest``.

    Vectors are first augmented with an extra coordinate that puts them on the unit sphere, where a
    larger inner product with a query corresponds to a smaller distance.
    """

    def __init__(self, dimensions: int, longest: float, rules: SearchRules) -> None:
        shape = (dimensions + 1, rules.projections)
        self._matrix = np.random.default_rng(rules.seed).standard_normal(shape)
        self._longest = max(longest, _LEAST_LENGTH)
        self._stretch = chi_square_quantile(rules.confidence, rules.projections)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Project each row. The result does not depend on the other rows in the batch."""
        scaled = vectors.astype(np.float64) / self._longest
        extra_coords = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))
        return np.einsum(
            "nd,dm->nm", np.column_stack([scaled, extra_coords]), self._matrix
        )

    def of_queries(self, unit_queries: np.ndarray) -> np.ndarray:
        """Project one or more unit-norm queries."""
        return unit_queries @ self._matrix[:-1]

    def stopping_radius(self, unit_query: np.ndarray, vector: np.ndarray) -> float:
        """Return the squared radius at which the search can stop.

        A row that outscores ``vector`` lies within it with the configured confidence.
        """
        squared_distance = max(2 - 2 * float(unit_query @ (vector / self._longest)), 0)
        return self._stretch * squared_distance + _LEAST_RADIUS


class ProjectedIndex:
    """A kd-tree index of a shard's projected vectors. ``verified`` counts exact inner products."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projection: Projection,
        neighbours: int,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._wanted = neighbours
        self._projection = projection
        self._tree = KdTree(projection.of_vectors(vectors))
        self.verified = 0

    def search(
        self, query: np.ndarray, query_id: int, bound: Bound = Bound()
    ) -> tuple[np.ndarray, np.ndarray, Bound]:
        """Return the top-k ids and scores in descending score order, and the updated bound.

        Excludes ``query_id`` and any rows that do not satisfy the ``bound`` from another shard.
        """
        [unit_query] = unit_rows(query[None])
        cursor = Cursor(self._tree, self._projection.of_queries(unit_query))
        top_k, scores = np.empty(0, int), np.empty(0)
        radius = bound.radius / _RADIUS_GROWTH
        if radius == math.inf:
            radius = max(cursor.first_radius(self._wanted), _LEAST_RADIUS)
        while cursor.remaining:
            candidates = cursor.advance(radius)
            candidates = candidates[self._ids[candidates] != query_id]
            self.verified += len(candidates)
            # Unlike a blocked matmul, einsum scores identical vectors equally at any row position.
            exact_scores = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            mask = ~(exact_scores < bound.least_score)
            top_k, scores = self._best(
                np.append(top_k, candidates[mask]),
                np.append(scores, exact_scores[mask]),
            )
            if len(top_k) == self._wanted:
                stop_radius = self._projection.stopping_radius(
                    unit_query, self._vectors[top_k[-1]]
                )
                bound = Bound(float(scores[-1]), stop_radius)
            if radius >= bound.radius:
                break
            radius = min(radius * _RADIUS_GROWTH, bound.radius)
        return self._ids[top_k], scores, bound

    def _best(
        self, rows: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > self._wanted:
            top_k_mask = ~(scores < np.partition(scores, -self._wanted)[-self._wanted])
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        order = np.lexsort((self._ids[rows], -scores))[: self._wanted]
        return rows[order], scores[order]


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the quantile for even degrees of freedom, where the tail is a finite Poisson sum."""
    low, high = 0.0, 100.0 + 4 * degrees
    while high - low > 1e-9:
        mean = (low + high) / 4
        log_terms = (
            n * math.log(mean) - mean - math.lgamma(n + 1) for n in range(degrees // 2)
        )
        tail = sum(map(math.exp, log_terms))
        low, high = (2 * mean, high) if 1 - tail < probability else (low, 2 * mean)
    return high


def _select_representatives(
    usable: Materialized, neighbours: int
) -> tuple[Materialized, DataFrame]:
    """Return the index entries and each ``query_id`` with its representative ``searched_id``."""
    digest_cols = ["digest_a", "digest_b"]
    rows = usable.frame.selectExpr("*", *VECTOR_DIGEST)
    rank = F.row_number().over(Window.partitionBy(*digest_cols).orderBy("vec_id"))
    ranked = rows.select(
        *digest_cols, F.col("vec_id").alias("stand_in"), rank.alias("place")
    )
    duplicate_groups = prepare_join_side(
        rows.groupBy(*digest_cols)
        .agg(
            F.count("*").alias("copies"),
            F.expr("max(vec_id) FILTER (WHERE is_query) last_query"),
        )
        .where(f"copies > {neighbours + 1}")
        .join(ranked.where(f"place = {neighbours + 1}"), digest_cols),
        represented=F.expr("nvl(sum(copies - place), 0)"),
    )
    with_representative = rows.join(
        duplicate_groups.frame, digest_cols, "left"
    ).withColumn("searched_id", F.least("vec_id", "stand_in"))
    entries = with_representative.where("vec_id = searched_id").selectExpr(
        "vec_id",
        "vector",
        "is_query OR (vec_id = stand_in AND vec_id < last_query) IS TRUE AS is_query",
    )
    queries = with_representative.where("is_query").selectExpr(
        "vec_id AS query_id", "searched_id"
    )
    return (
        Materialized(
            entries, usable.rows - duplicate_groups.metrics["represented"], {}
        ),
        queries,
    )


def _search(
    entries: Materialized, projection: Projection, rules: SearchRules
) -> DataFrame:
    """Return the ranked neighbours of each query entry, keyed by ``searched_id``."""
    cells = _fit_cells(entries, projection, rules)
    shards, rows = _assign_shards(entries.frame, projection, cells, rules)
    queries = materialize(_search_local_shards(rows, projection, cells, rules)).frame
    local_results = queries.selectExpr(
        "vec_id AS query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
    )
    remote_results = _search_remote_shards(
        rows, _visits(queries, shards), projection, rules
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        local_results.unionByName(remote_results)
        .select(
            F.col("query_id").alias("searched_id"),
            rank.alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= rules.neighbours)
    )


def _fit_cells(
    usable: Materialized, projection: Projection, rules: SearchRules
) -> KdCells:
    """Fit cells of about one shard each, with the cell count limited by the sample size."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list(projection.of_vectors(to_numpy(vectors))))

    target_cells = min(
        usable.rows / rules.shard_rows, rules.sample_rows / _SAMPLES_PER_CELL
    )
    if target_cells <= 1:
        return KdCells(np.empty((0, rules.projections)), depth=0)
    step = math.ceil(usable.rows / rules.sample_rows)
    sample = usable.frame.where(f"pmod(xxhash64(vec_id), {step}) = 0").select(
        project("vector")
    )
    points = sample.toArrow()[0].combine_chunks().flatten().to_numpy()
    return KdCells(
        points.reshape(-1, rules.projections), math.ceil(math.log2(target_cells))
    )


def _assign_shards(
    usable: DataFrame, projection: Projection, cells: KdCells, rules: SearchRules
) -> tuple[DataFrame, DataFrame]:
    """Return the ``parts`` count per non-empty ``cell``, and the rows with their cell and part."""

    @F.arrow_udf("int")
    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.locate(projection.of_vectors(to_numpy(vectors))))

    with_cell = materialize(usable.withColumn("cell", locate("vector"))).frame
    num_parts = F.expr(f"int(ceil(count(*) / {rules.shard_rows})) AS parts")
    shards = prepare_join_side(with_cell.groupBy("cell").agg(num_parts)).frame
    part_sql = "pmod(hash(vec_id), parts) AS part"
    return shards, with_cell.join(shards, "cell").selectExpr(
        *with_cell.columns, part_sql
    )


def _search_local_shards(
    rows: DataFrame, projection: Projection, cells: KdCells, rules: SearchRules
) -> DataFrame:
    """Search each query's local shard and return its results, bound and the cells to probe."""
    passthrough_schema = rows.select("vector", *_SHARD).schema

    def search(shard: pa.Table) -> pa.Table:
        queries = shard.filter(shard["is_query"]).sort_by("vec_id")
        results = []
        if queries.num_rows:
            index = _build_index(shard, projection, rules)
            vectors = _vectors(queries["vector"])
            points = projection.of_queries(unit_rows(vectors))
            for query_id, query, point in zip(
                queries["vec_id"].to_pylist(), vectors, points
            ):
                ids, scores, bound = index.search(query, query_id)
                cells_to_probe = cells.within(point, bound.radius).astype(np.int32)
                results.append((query_id, ids, scores, *bound, cells_to_probe))
        result_columns = pa.array(results, pa.struct(_FIRST_RESULTS)).flatten()
        columns = result_columns + queries.select(passthrough_schema.names).columns
        return pa.table(columns, _FIRST_RESULTS.names + passthrough_schema.names)

    schema = from_arrow_schema(_FIRST_RESULTS)
    for field in passthrough_schema:
        schema.add(field.name, field.dataType)
    return rows.groupBy(*_SHARD).applyInArrow(search, schema)


def _visits(queries: DataFrame, shards: DataFrame) -> DataFrame:
    """Return one row per (query, shard) pair to probe, excluding the query's local shard."""
    return (
        queries.selectExpr(
            "vec_id AS query_id",
            "vector AS query",
            *Bound._fields,
            "struct(cell, part) AS own",
            "explode(cells) AS cell",
        )
        .join(shards, "cell")
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .where("struct(cell, part) != own")
        .drop("own", "parts")
    )


def _search_remote_shards(
    rows: DataFrame, probes: DataFrame, projection: Projection, rules: SearchRules
) -> DataFrame:
    """Return the probe results. Only probed shards are shuffled, once per block of queries."""

    def search(shard: pa.Table, probe_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and probe_block.num_rows:
            index = _build_index(shard, projection, rules)
            queries = _vectors(probe_block["query"])
            bounds = map(
                Bound, *(probe_block[name].to_pylist() for name in Bound._fields)
            )
            for query_id, query, bound in zip(
                probe_block["query_id"].to_pylist(), queries, bounds
            ):
                ids, scores, _ = index.search(query, query_id, bound)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    num_blocks = F.expr(f"int(ceil(count(*) / {rules.query_rows})) AS blocks")
    block_counts = prepare_join_side(probes.groupBy(*_SHARD).agg(num_blocks)).frame

    def group_by_block(df: DataFrame, block_sql: str, *columns: str) -> GroupedData:
        # Alias the keys to avoid ambiguous references, since both sides share the same lineage.
        keys = (*(f"{name} AS {name}" for name in _SHARD), f"{block_sql} AS block")
        return (
            df.join(block_counts, _SHARD)
            .selectExpr(*keys, *columns)
            .groupBy(*_SHARD, "block")
        )

    return (
        group_by_block(rows, "explode(sequence(0, blocks - 1))", "vec_id", "vector")
        .cogroup(
            group_by_block(
                probes,
                "pmod(hash(query_id), blocks)",
                "query_id",
                "query",
                *Bound._fields,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )


def _build_index(
    shard: pa.Table, projection: Projection, rules: SearchRules
) -> ProjectedIndex:
    sorted_shard = shard.sort_by("vec_id")
    ids = sorted_shard["vec_id"].to_numpy()
    vectors = _vectors(sorted_shard["vector"])
    return ProjectedIndex(ids, vectors, projection, rules.neighbours)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return to_numpy(column.combine_chunks()).astype(np.float64)
