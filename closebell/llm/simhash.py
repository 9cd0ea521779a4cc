"""Detect near-duplicate documents using SimHash and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
Distinct fingerprints are indexed by byte position and value. Within each posting list, pairs with
enough matching bytes become candidates and are then verified by exact Hamming distance.

A single byte gives only 256 posting lists per position, so large corpora are indexed on several
positions at once. In both cases a near-duplicate pair shares the list for its first matching
positions, so there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebell.llm.frames import nest_columns, label_components, unnest_columns, row_key
from closebell.llm.memory import release_free_pages, limit_arrow_batch_size
from closebell.llm.tiles import NO_CLIQUE, Columns, Tile, compare_within_buckets
from closebell.operators.materialize import prepare_join_side, materialize

_BYTES = 8
_SHINGLES_PER_STEP = 32768


@dataclass(frozen=True)
class SimHashRules:
    """Near-duplicate matching settings. ``list_rows`` caps the postings compared at once."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    list_rows: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < _BYTES:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 7"
            )

    @property
    def min_shared_bytes(self) -> int:
        """The number of bytes guaranteed to match between near-duplicate fingerprints."""
        return _BYTES - self.max_distance


def fingerprint(text: bytes, rules: SimHashRules) -> int:
    """Compute the SimHash fingerprint of ``text`` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is tokenized on
    ASCII whitespace, with ASCII letters lowercased. Text shorter than a shingle is treated as a
    single shingle, and text with no words returns zero.
    """
    words = text.lower().split()
    shingle_size = min(rules.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(rules.seed)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash_components(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the minimum id in the row's connected component. Null, empty and blank
    texts have fingerprint zero and are matched like any other text. Duplicate rows are preserved.
    Rows with null ids are matched too, but ``component_id`` is null only if every id in the
    component is null. Empty input returns an empty result.
    """
    return _assign_components(docs.select("doc_id", "text"), rules).selectExpr(
        "key.id AS doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per :func:`simhash_components` component.

    Keeps the row with the minimum id, breaking ties by row hash.
    """
    min_keys_df = (
        _assign_components(docs, rules)
        .filter("key.id <=> component_id")
        .groupBy("component")
        .agg(F.min("key").alias("key"), F.expr("count(*) > 1 AS is_tied"))
    )
    canonical_keys = prepare_join_side(
        min_keys_df.select("key.id", "key.digest", "is_tied"),
        ties=F.count_if("is_tied"),
    )
    join_condition = F.expr("key.id <=> id AND key.digest = digest")
    canonical_df = nest_columns(docs, row_key(docs).alias("key")).join(
        canonical_keys.frame, join_condition
    )
    return unnest_columns(
        canonical_df.dropDuplicates(["key"])
        if canonical_keys.metrics["ties"]
        else canonical_df
    )


def link_fingerprints(
    nodes_df: DataFrame, num_nodes: int, rules: SimHashRules
) -> DataFrame:
    """Return edges spanning the near-duplicate components of ``num_nodes`` distinct fingerprints."""

    def compare_tile(tile: Tile) -> Columns | None:
        fingerprints = tile.members["node"].view(np.uint64)
        bytes_by_position = fingerprints.view(np.uint8).reshape(-1, _BYTES).T.copy()
        shared_bytes = np.zeros(
            (len(fingerprints[tile.left]), len(fingerprints[tile.right])), np.uint8
        )
        for values in bytes_by_position:
            shared_bytes += (values[tile.left, None] == values[tile.right]).view(
                np.uint8
            )
        left, right = tile.pairs(shared_bytes >= rules.min_shared_bytes)
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= rules.max_distance
        )
        if not is_match.any():
            return None
        nodes = tile.members["node"]
        roots = tile.forest(left[is_match], right[is_match])
        return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}

    bucket_exprs = ", ".join(
        f"xxhash64({mask}L, node & {mask}L)"
        for mask in _position_masks(num_nodes, rules)
    )
    postings_df = nodes_df.selectExpr(
        f"explode(array({bucket_exprs})) AS bucket", "node", f"{NO_CLIQUE} AS clique"
    )
    return compare_within_buckets(
        postings_df, compare_tile, "node long, root long", rules.list_rows
    )


def _position_masks(num_nodes: int, rules: SimHashRules) -> Iterator[int]:
    """Yield masks of the byte positions to index on, wide enough to keep posting lists short.

    The first ``width`` matching bytes of a near-duplicate pair always fall within the first
    ``width + max_distance`` positions.
    """
    width = 1
    while width < rules.min_shared_bytes and num_nodes > rules.list_rows * 256**width:
        width += 1
    for positions in combinations(range(width + rules.max_distance), width):
        mask = bytes(255 * (position in positions) for position in range(_BYTES))
        yield int.from_bytes(mask, "little", signed=True)


def _assign_components(docs: DataFrame, rules: SimHashRules) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component`` and ``component_id`` for every row."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        release_free_pages()
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [fingerprint(text.as_py() or b"", rules) for text in encoded], pa.int64()
        )

    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints_df = materialize(
            docs.select(
                row_key(docs).alias("key"), fingerprint_udf("text").alias("fingerprint")
            )
        ).frame
    nodes = materialize(
        fingerprints_df.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("key.id").alias("least_id"), F.count("*").alias("copies")
        )
    )
    edges_df = link_fingerprints(nodes.frame, nodes.rows, rules)
    labels_df = label_components(nodes.frame, edges_df).select(
        "node", "component", "component_id"
    )
    return fingerprints_df.join(
        prepare_join_side(labels_df).frame, F.expr("fingerprint = node"), "left"
    ).selectExpr(
        "key",
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "IF(node IS NULL, key.id, component_id) AS component_id",
    )
