"""Tests for batched passage search steps, checked against brute force. All words are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm import first_holders, surroundings
from closebell.llm.chaining import merge_seeds
from closebell.llm.frames import stored
from closebell.llm.passage_rules import PassageRules
from closebell.llm.seeds import NO_WORD, SeedShape, sample_seeds
from closebell.llm.word_runs import find_candidate_run_pairs

RULES = [PassageRules(), PassageRules(15), PassageRules(20, 0.45, max_gap_edits=3)]


def find_aligned_pairs(monkeypatch, words, pairs, rules) -> set[tuple[int, int]]:
    """Align all given row pairs without prefiltering and return those that share a passage."""
    monkeypatch.setattr(surroundings, "_plausible_pairs", lambda *_: [pairs])
    passages = surroundings.find_seeded_passages(
        words, [], rules, np.arange(len(words))
    )
    return {(target, source) for target, source, *_ in passages}


@pytest.mark.parametrize("rules", RULES)
def test_ngram_filter_has_no_false_negatives(monkeypatch, rules):
    rng = np.random.default_rng(1)
    width = 2 * rules.reach + rules.seed_length
    words = rng.integers(1, 256, (600, width), np.uint8)
    for source, copy in zip(words[::2], words[1::2]):
        copy_mask = rng.random(width) > rng.uniform(0.5, 2.5) * (1 - rules.min_identity)
        copy[copy_mask] = source[copy_mask]
        offset = rng.integers(1, rules.reach)
        copy[-offset:], copy[:offset] = np.roll(copy[-offset:], 1), np.roll(
            copy[:offset], 1
        )
    words[:, rules.reach : -rules.reach] = 1
    words[::3, : rules.reach - 7] = words[::5, 20 - rules.reach :] = NO_WORD
    row_ids = np.arange(len(words))
    pairs = row_ids[1::2], row_ids[::2]
    expected = {
        target for target, _ in find_aligned_pairs(monkeypatch, words, pairs, rules)
    }

    ngram_filter = surroundings.NgramFilter(rules)
    (candidates,) = {
        tuple(ngram_filter.passing(words, row_ids // 2, row_ids, *pairs))
        for _ in range(120)
    }
    assert expected <= set(candidates) and len(expected) > 30


def test_ngram_filter_prunes_occurrences_sharing_only_a_line():
    rules, row_ids = PassageRules(), np.arange(1000)
    words = np.random.default_rng(2).integers(1, 256, (1000, 220), np.uint8)
    words[:, rules.reach :][:, :12] = np.arange(1, 13)
    words[900, rules.reach :][:50] = words[100, rules.reach :][:50]
    ngram_filter = surroundings.NgramFilter(rules)
    assert ngram_filter.passing(
        words, 0 * row_ids, row_ids, row_ids, row_ids
    ).tolist() == [900]


@pytest.mark.parametrize("rules", RULES)
def test_run_filter_has_no_false_negatives_at_any_offset(monkeypatch, rules):
    rng = np.random.default_rng(3)
    reach = rules.reach
    seed_length = rules.seed_length
    run_lengths, runs, occurrences = (
        rng.integers(seed_length, rules.min_words // 2 + 2, 18),
        [],
        [],
    )
    for run_id, words in enumerate(run_lengths):
        word_ids, repeat_limit = (
            2 * rng.integers(5, size=(2, reach)) + 1,
            rules.min_words // 2,
        )
        before, after = (
            side.repeat(rng.integers(1, repeat_limit, reach))[:reach]
            for side in word_ids
        )
        before[rng.integers(reach) :] = after[rng.integers(reach) :] = NO_WORD
        text = np.concatenate([before[::-1], np.ones(words, int), after])
        runs.append(np.delete(text, slice(reach + seed_length, reach + words)))
        occurrences += [
            (run_id, text[offset:][: len(runs[0])])
            for offset in range(words - seed_length + 1)
        ]
    run_ids, words = (np.array(column, np.int32) for column in zip(*occurrences))
    aligned_pairs = find_aligned_pairs(
        monkeypatch, words, np.nonzero(run_ids[:, None] > run_ids), rules
    )
    expected = {(run_ids[target], run_ids[source]) for target, source in aligned_pairs}

    candidates = [(run, np.arange(run)) for run in range(1, len(runs))]
    batches = find_candidate_run_pairs(
        np.array(runs, np.int32), run_lengths, candidates, rules
    )
    filtered_pairs = {pair for batch in batches for pair in zip(*batch)}
    assert expected and expected <= filtered_pairs and len(filtered_pairs) < 18 * 17 / 2


def test_bundled_seed_matching_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(first_holders, "_SEEDS_PER_BUNDLE", 150)
    monkeypatch.setattr(first_holders, "_SEEDS_PER_BUCKET", 200)
    rng = np.random.default_rng(4)
    shapes = [SeedShape(4, 6), SeedShape(6, 10, True)]
    seeds = []
    for version, doc_id in enumerate(rng.integers(-10, 10, 30).tolist()):
        text = " ".join(rng.choice(list("aaabc"), 80))
        row = {"doc_id": [doc_id], "version": np.int32([version]), "text": [text]}
        seeds += sample_seeds(pa.record_batch(row), shapes)
    occurrences = defaultdict(list)
    contexts = defaultdict(set)
    for row in pa.Table.from_batches(seeds).to_pylist():
        *doc_key, start, length, seed, words_before, width, context = row.values()
        occurrences[seed].append((tuple(doc_key), start, length))
        if context is not None:
            occurrences[context].append((tuple(doc_key), start - words_before, width))
            contexts[seed].add(context)
    conflicting_contexts = set().union(
        *(group for group in contexts.values() if len(group) > 1)
    )
    expected = defaultdict(list)
    expected_starts = set()
    for seed, group in occurrences.items():
        source_key = min(group)[0]
        source_starts = [start for doc_key, start, _ in group if doc_key == source_key]
        for doc_key, start, length in group:
            if doc_key[0] > source_key[0]:
                expected[source_key + doc_key] += [
                    (start, offset, length)
                    for offset in (min(source_starts), max(source_starts))
                ]
            elif seed in conflicting_contexts:
                expected_starts |= {
                    (doc_key, offset) for offset in range(start, start + length - 9)
                }

    bundles_df = spark.createDataFrame(
        pa.Table.from_batches(first_holders.bundle_seeds(seeds))
    )
    rows = first_holders.match_first_occurrences(bundles_df, 10, stored).collect()
    actual = defaultdict(list)
    for row in filter(lambda row: row.matches, rows):
        actual[row[:4]] += np.reshape(row.matches, (-1, 3)).tolist()
    assert actual.keys() == expected.keys() and len(expected) > 100
    assert all(
        merge_seeds(actual[pair]) == merge_seeds(expected[pair]) for pair in expected
    )
    assert (
        {(row[2:4], offset) for row in rows for offset in row.starts or ()}
        == expected_starts
        != set()
    )
