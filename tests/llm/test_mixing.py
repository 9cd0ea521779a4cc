"""Tests for mix targets (checked with exact arithmetic) and the splitting tree's distribution."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import comb

import pytest
from pyspark.sql import functions as F

from closebell.llm import mixing, queries
from closebell.llm.mixing import Mix, MixRules, named_weights, cyclic_weights
from closebell.llm.splitting_tree import allocate_quotas, hypergeometric
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    load_sample_documents,
)


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_exact_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(rows, ledger_df) -> None:
    entries = {row.doc_id: row for row in ledger_df.collect()}
    by_source = defaultdict(list)
    for doc_id, text, _, source in rows:
        assert entries[doc_id].size == count_words(text)
        by_source[source].append(entries[doc_id])
    sizes = {
        source: sum(entry.size for entry in group)
        for source, group in by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        group, full_epochs = by_source[source], target // sizes[source]
        for entry in group:
            assert entry.source_size == sizes[source]
            assert entry.target == pytest.approx(float(target))
            assert entry.taken in (
                full_epochs * entry.size,
                min(full_epochs + 1, 2) * entry.size,
            )
        assert (
            abs(sum(e.taken for e in group) - target) <= max(e.size for e in group) / 2
        )


def test_sample_data_meets_targets_without_python_udfs(spark, sample_dir, capsys):
    ledger_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(load_sample_documents(sample_dir), ledger_df)
    ledger_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_skewed_mix_is_deterministic_across_bands_and_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCKS_PER_BAND", 4)
    monkeypatch.setattr(mixing, "_LANES", 3)
    sources = cycle(["hot", "Z", "hot", "é", "hot", None, "a", "b"])
    rows = [
        (n, generate_text(n, 1 + n % 17), None, source)
        for n, source in zip(range(800), sources)
    ]
    rules = MixRules(budget=1.5, block_documents=3, shard_words=2200)
    first_mix, second_mix = (
        Mix(docs_df, cyclic_weights(3, 1, 2), rules)
        for docs_df in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(5),
        )
    )
    assert_meets_targets(rows, first_mix.ledger())

    columns = ("shard", "slot", "doc_id")
    assignments = collect_sorted_rows(first_mix.documents(), *columns)
    assert assignments == collect_sorted_rows(second_mix.documents(), *columns)
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (s, n) for s in range(5) for n in range(shard_sizes[s])
    ]
    assert max(shard_sizes.values()) < 1.4 * min(shard_sizes.values())
    doc_counts = Counter(doc_id for _, _, doc_id in assignments)
    assert all(
        row.taken == row.size * doc_counts[row.doc_id]
        for row in first_mix.ledger().collect()
    )


def test_handles_edge_case_documents(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(mixing, "_COPIES_PER_STEP", 16)
    rows = EDGE_CASE_DOCUMENTS + [(50, "one two", None, "copies")] * 40
    weights = named_weights({None: 100, "copies": 1, "": 100})
    total_words = sum(count_words(text) for _, text, *_ in rows)
    mix = Mix(
        documents(spark, rows), weights, MixRules(budget=(120 + 2 + 30) / total_words)
    )
    assert collect_sorted_rows(mix.ledger(), "doc_id", "size") == sort_rows(
        (r[0], count_words(r[1])) for r in rows
    )
    doc_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert doc_counts == {6: 4, 2: 2, None: 2, 4: 2, 50: 15}
    assert_columns_preserved(mix.documents())


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = queries.training_mix(documents(spark, rows))
    assert collect_sorted_rows(mix.ledger()) == [(1, 0, 0, 0, 0)] * len(rows)
    assert mix.documents().collect() == []


@pytest.mark.parametrize(
    ("marked", "total", "draws"), [(7, 12, 8), (0, 5, 3), (600, 2000, 900)]
)
def test_draws_follow_hypergeometric_distribution(spark, marked, total, draws):
    param_cols = (F.lit(value).cast("long") for value in (marked, total, draws))
    observed = (
        spark.range(5000)
        .select(hypergeometric(*param_cols, F.col("id")).alias("n"))
        .toPandas()
        .n
    )
    expected_cdf = 0
    for count in range(min(marked, draws) + 1):
        combinations = comb(marked, count) * comb(total - marked, draws - count)
        expected_cdf += combinations / comb(total, draws)
        assert (observed <= count).mean() == pytest.approx(expected_cdf, abs=0.025)


def test_tree_assigns_each_item_once_to_balanced_shards_with_expected_variance(spark):
    quotas = {0: 8000, 1: 3999, 2: 0, 5: 8}
    quotas_df = spark.createDataFrame(list(quotas.items()), "lane long, quota long")
    assignments = allocate_quotas(quotas_df, shards=300, seed=1).toPandas()
    expected = [(lane, item) for lane, quota in quotas.items() for item in range(quota)]
    assert sort_rows(assignments[["lane", "item"]].values) == expected
    assert assignments.groupby("shard").size().tolist() == [41] * 7 + [40] * 293
    variance = assignments[assignments.lane == 0].groupby("shard").size().var()
    assert variance == pytest.approx(40 * 2 / 3 * 1 / 3, rel=0.25)
