"""Test SimHash connected components against a brute-force reference."""

import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebell.llm import queries
from closebell.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_document_table,
    documents,
    find_component_ids,
    sort_rows,
    load_sample_documents,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def links(fingerprints) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= 3


def test_sample_with_near_duplicates_matches_brute_force(spark, sample_dir, tmp_path):
    rows = [row[:2] for row in load_sample_documents(sample_dir)]
    rows += [(-doc_id, f"{text} one more") for doc_id, text in rows[1:200]]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    doc_ids, texts = zip(*rows)
    fingerprints = list(map(plain_fingerprint, texts))
    components = find_component_ids(doc_ids, links(fingerprints))
    assert len(set(components)) < len(set(fingerprints)) < len(fingerprints)
    expected = zip(doc_ids, map("{:016x}".format, fingerprints), components)
    assert collect_sorted_rows(queries.simhash_dedup(spark, str(tmp_path))) == sorted(
        expected
    )


@pytest.mark.parametrize("positions", range(1, 6))
def test_components_match_brute_force_across_index_widths_with_skew(spark, positions):
    rng = Random(positions)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    bases = [rng.getrandbits(64) for _ in range(400)]
    dense_cluster = [flip_bits(0, 2) for _ in range(150)]
    fingerprints = list(
        {
            *bases,
            *dense_cluster,
            *(flip_bits(base, bits) for base in bases for bits in (3, 4)),
        }
    )
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    adjacency = np.eye(len(nodes), dtype=bool)
    node_index = {node: i for i, node in enumerate(nodes)}
    for a, b in link_fingerprints(
        nodes_df, 32 * 256**positions, SimHashRules(list_rows=32)
    ).collect():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = True
    assert find_component_ids(nodes, adjacency) == find_component_ids(
        nodes, links(fingerprints)
    )


def test_handles_edge_case_rows(spark, as_if_large):
    components = [1, 1, 1, 4, 5, 6, 6, 6, 7, None, 1, -(2**63), 2**63 - 1]
    actual = simhash_components(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert sort_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == sort_rows(
        (doc_id, plain_fingerprint(text), component)
        for (doc_id, text, *_), component in zip(
            EDGE_CASE_DOCUMENTS, components, strict=True
        )
    )


def test_keeps_exactly_one_row_per_component(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = drop_near_duplicates(docs_df)
    assert [row[0] for row in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        2**63 - 1,
    ]
    assert deduped_df.dtypes == docs_df.dtypes
    assert_columns_preserved(deduped_df)


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    [row] = simhash_components(documents(spark, [(1, " Two\tWords ")])).collect()
    assert (
        row.fingerprint
        == spark.range(1).select(F.xxhash64(F.lit("two words"))).first()[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).collect() == []
