"""Test histogram splitters against a full sort, and check shard invariants."""

from random import Random
from zlib import crc32

import pytest

from closebell.llm import queries
from closebell.llm.sharding import SplitTarget, find_splitters, shard_by_bytes
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    load_sample_documents,
)


def assert_balanced(pdf, num_shards: int) -> None:
    target_bytes = pdf["size"].sum() / num_shards
    for shard in range(num_shards):
        shard_pdf = pdf[pdf.shard == shard]
        assert sorted(shard_pdf.slot) == list(range(len(shard_pdf)))
        assert abs(shard_pdf["size"].sum() - target_bytes) <= max(
            0.005 * target_bytes, pdf["size"].max()
        )
    assert pdf.shard.between(0, num_shards - 1).all()


def test_sample_shards_are_balanced_and_duplicates_are_colocated(
    spark, large_sample_dir
):
    pdf = queries.histogram_shards(spark, large_sample_dir).toPandas()
    assert_balanced(pdf, 8)
    assert sort_rows(pdf[["doc_id", "size", "text_crc32"]].values) == sorted(
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text, *_ in load_sample_documents(large_sample_dir)
    )
    assert pdf.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    assert set(pdf.law) == {"bytes"} and pdf.grown_shard.isna().all()


def test_splitters_are_optimal_with_zero_tolerance(spark):
    rng = Random(0)
    keys = [rng.getrandbits(rng.choice([8, 30, 60])) for _ in range(500)]
    rows = [(key, rng.randint(1, 99)) for key in keys]
    total_bytes = sum(size for _, size in rows)
    targets = [SplitTarget(total_bytes * i / 7, 0) for i in range(1, 7)]
    cumulative_bytes = [
        sum(size for key, size in rows if key <= limit) for limit in keys
    ]
    splitters = find_splitters(
        spark.createDataFrame(rows, "key long, size long"), targets
    )
    for target, boundary in zip(targets, splitters, strict=True):
        sizes_below = [size for key, size in rows if key < boundary.key]
        assert (boundary.bytes, boundary.rows) == (sum(sizes_below), len(sizes_below))
        assert abs(boundary.bytes - target.bytes) == min(
            abs(b - target.bytes) for b in cumulative_bytes
        )


def test_splits_large_duplicate_group_with_single_shuffle(spark, capsys):
    docs_df = documents(
        spark, [(n, generate_text(n % 2 and n, 20)) for n in range(3000)]
    )
    sharded_df = shard_by_bytes(docs_df, 5, part_bytes=20_000)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    columns = ("doc_id", "size", "shard", "slot")
    assert_balanced(sharded_df.select(*columns).toPandas(), 5)
    resharded_df = shard_by_bytes(docs_df.repartition(3), 5, part_bytes=20_000)
    assert collect_sorted_rows(sharded_df, *columns) == collect_sorted_rows(
        resharded_df, *columns
    )


def test_splits_large_group_of_identical_rows(spark):
    docs_df = documents(
        spark, [(None, "same")] * 900 + [(n, generate_text(n, 2)) for n in range(300)]
    )
    assert_balanced(
        shard_by_bytes(docs_df, 8).select("size", "shard", "slot").toPandas(), 8
    )


@pytest.mark.parametrize("shards", [1, 3, 20])
def test_handles_edge_case_rows(spark, shards):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).withColumnRenamed("lang", "SIZE")
    sharded_df = shard_by_bytes(docs_df, shards)
    assert_balanced(sharded_df.select("size", "shard", "slot").toPandas(), shards)
    expected_sizes = sort_rows(
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "size") == expected_sizes
    assert_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert shard_by_bytes(documents(spark, []), 8).collect() == []
