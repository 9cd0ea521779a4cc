"""Test chaining and alignment against dynamic programming, and passage dedup against brute force."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm import queries, surroundings
from closebell.llm.chaining import Match, collinear_chains, edit_distance, merge_seeds
from closebell.llm.passages import PassageRules, drop_repeated_passages
from closebell.llm.seeds import SeedShape, sample_seeds
from tests.builders import collect_sorted_rows, settings, stage_totals
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    load_sample_documents,
)


def compute_reference_edit_distance(a, b) -> int:
    costs = list(range(len(b) + 1))
    for i, word_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, word_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (word_a != word_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def find_exact_duplicate_positions(
    words_by_doc: dict[int, list], min_words: int = 50
) -> dict[int, set[int]]:
    """Map each document to the word positions in n-grams that also occur under a lower doc_id."""
    first_doc_ids = {}
    duplicate_positions = defaultdict(set)
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + min_words])), doc_id
                )
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + min_words))
    return duplicate_positions


def find_near_duplicate_spans(
    target: list, source: list, min_words: int
) -> list[range]:
    """Return spans that match a source span's first and last words and have at most 20% edits."""
    matches = [
        (i, j) for i, a in enumerate(target) for j, b in enumerate(source) if a == b
    ]
    return [
        range(start, last + 1)
        for (start, source_start), (last, source_last) in combinations(matches, 2)
        if (n := last + 1 - start) >= min_words
        and edit_distance(
            target[start : last + 1], source[source_start : source_last + 1], n // 5
        )
        <= n // 5
    ]


def get_removed_positions(row) -> set[int]:
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


def run_passage_dedup(spark, *texts):
    return (
        drop_repeated_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def inject_typos(words: list[str], positions) -> str:
    """Return the text with the words at the given positions replaced by synthetic typos."""
    return " ".join(
        f"typo{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def inject_edits(words: list[str], num_edits: int, rng: Random) -> str:
    """Return the text with synthetic substitutions, deletions or insertions at interior words."""
    edited = list(words)
    for pos in rng.sample(range(1, len(words) - 1), num_edits):
        edited[pos] = rng.choice([f"typo{pos}", "", f"{words[pos]} extra{pos}"])
    return " ".join(edited)


def test_wavefront_edit_distance_matches_reference():
    rng = Random(0)
    for _ in range(300):
        a, b = (rng.choices([b"x", b"y", b"z"], k=rng.randrange(12)) for _ in range(2))
        assert edit_distance(a, b, limit=7) == min(
            compute_reference_edit_distance(a, b), 8
        )


def test_first_chain_has_highest_score():
    def gap_penalty(a, b):
        target_gap = b.start - a.end
        source_gap = b.source_start - a.source_end
        return (
            0.1 * (target_gap + source_gap)
            if min(target_gap, source_gap) >= 0
            else float("inf")
        )

    rng = Random(1)
    for _ in range(100):
        seeds = [(*rng.choices(range(200), k=2), rng.randint(1, 9)) for _ in range(40)]
        matches, best_scores = merge_seeds(seeds), {}
        for match in matches:
            best_scores[match] = match.length + max(
                [0, *(best_scores[m] - gap_penalty(m, match) for m in best_scores)]
            )
        first_chain, *other_chains = collinear_chains(matches, 0.1)
        score = sum(match.length for match in first_chain) - sum(
            map(gap_penalty, first_chain, first_chain[1:])
        )
        assert score == pytest.approx(max(best_scores.values()))
        assert sorted(sum(other_chains, first_chain)) == matches


def test_merges_only_adjacent_or_overlapping_seeds_on_same_diagonal():
    seeds = [(0, 10, 8), (8, 18, 8), (3, 13, 2), (17, 27, 8), (4, 15, 8)]
    assert merge_seeds(seeds) == [Match(0, 10, 16), Match(4, 15, 8), Match(17, 27, 8)]


def test_documents_with_shared_span_share_a_sampled_seed():
    span = generate_text(0, 22)
    spans = enumerate([span, span.upper(), span, span, span] * 7)
    texts = [
        f"{generate_text(n, n % 7)} {shared}\n{generate_text(-n, n % 5)}"
        for n, shared in spans
    ]
    batch = pa.record_batch({"doc_id": range(35), "version": [0] * 35, "text": texts})
    seeds = pa.Table.from_batches(sample_seeds(batch, [SeedShape(8, 22)]))
    assert seeds.to_pandas().groupby("seed").doc_id.nunique().max() == 35


def test_removes_all_exact_duplicates_from_sample_without_false_positives(
    spark, large_sample_dir
):
    words_by_doc = {
        row[0]: row[1].encode().lower().split()
        for row in load_sample_documents(large_sample_dir)
    }
    duplicate_positions = find_exact_duplicate_positions(words_by_doc)

    rows = drop_repeated_passages(
        queries.read_documents(spark, large_sample_dir)
    ).collect()
    assert len(rows) == len(words_by_doc) and len(duplicate_positions) > 1000
    for row in rows:
        words = words_by_doc[row.doc_id]
        removed = get_removed_positions(row)
        assert (
            removed >= duplicate_positions[row.doc_id]
            and len(removed) == row.removed_words
        )
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        assert row.text.encode().lower().split() == remaining_words
        for source_id, start, end, source_start, source_end, edits in row.passages:
            assert source_id < row.doc_id and end - start >= max(50, 5 * edits)
            source_words = words_by_doc[source_id][source_start:source_end]
            assert edit_distance(words[start:end], source_words, edits) <= edits


def test_removes_only_passages_of_at_least_fifty_words(spark):
    long = generate_text(1, 50)
    short = generate_text(2, 49)
    texts = [f"a {long} b {short} c", f" Dé\n{long.upper()}\n\nf  g", f"h {short} i"]
    assert [row.text for row in run_passage_dedup(spark, *texts)] == [
        texts[0],
        " Dé\nf  g",
        texts[2],
    ]


def test_passage_spans_small_edits_but_splits_at_long_insertion(spark):
    original = generate_text(3, 200).split()
    # Deliberate edits: one substitution, two deletions and one insertion.
    edited = [
        *original[:40],
        "typo",
        *original[41:80],
        *original[82:120],
        "x",
        *original[120:160],
    ]
    with_insertion = [*original[:100], generate_text(4, 30), *original[100:]]
    _, fuzzy_row, split_row = run_passage_dedup(
        spark, *map(" ".join, (original, edited, with_insertion))
    )
    assert [tuple(passage) for passage in fuzzy_row.passages] == [
        (0, 0, 159, 0, 160, 4)
    ]
    assert (split_row.text, len(split_row.passages)) == (generate_text(4, 30) + " ", 2)


def test_seed_length_is_derived_from_rules():
    rule_sets = [
        PassageRules(),
        PassageRules(15),
        PassageRules(50, 0.9),
        PassageRules(50, 1),
    ]
    assert [rules.seed_length for rules in rule_sets] == [4, 3, 8, 50]


def test_detects_passage_with_evenly_spaced_edits(spark):
    originals = {step: generate_text(step, 401).split() for step in (5, 8, 10)}
    copies = [
        inject_typos(words, range(step - 1, 400, step))
        for step, words in originals.items()
    ]
    rows = run_passage_dedup(spark, *map(" ".join, originals.values()), *copies)
    assert [row.removed_words for row in rows] == [0] * 3 + [401] * 3


def test_fifty_word_passage_allows_at_most_ten_edits(spark):
    rng = Random(2)
    passages = [generate_text(200 + n, 50).split() for n in range(100)]
    sources = [inject_edits(words, 10, rng) for words in passages[:80]]
    sources += [
        inject_typos(words, rng.sample(range(1, 49), 11)) for words in passages[80:]
    ]
    rows = run_passage_dedup(
        spark, *sources, *(f"a {' '.join(words)} b" for words in passages)
    )
    assert [row.removed_words for row in rows] == [0] * 100 + [50] * 80 + [0] * 20


def test_passage_extends_far_beyond_sampled_seeds(spark):
    original = generate_text(8, 1500).split()
    typo_positions = [*range(6, 700, 7), *range(800, 1494, 7)]
    _, copy_row = run_passage_dedup(
        spark, " ".join(original), inject_typos(original, typo_positions)
    )
    assert [tuple(passage) for passage in copy_row.passages] == [
        (0, 0, 1500, 0, 1500, len(typo_positions))
    ]


def test_preserves_long_insertion_between_heavily_edited_halves(spark):
    original = generate_text(9, 160).split()
    first, second = (
        inject_typos(half, range(5, 75, 6)) for half in (original[:80], original[80:])
    )
    _, copy_row = run_passage_dedup(
        spark, " ".join(original), f"{first} {generate_text(10, 13)} {second}"
    )
    assert copy_row.text == generate_text(10, 13) + " "


def test_detects_passage_when_all_phrases_occur_in_earlier_documents(spark):
    passage = generate_text(5, 60).split()
    phrases = [" ".join(passage[start : start + 24]) for start in range(37)]
    rows = run_passage_dedup(spark, *phrases, " ".join(passage), " ".join(passage))
    assert [row.removed_words for row in rows] == [0] * 38 + [60]


def test_detects_passage_when_interior_occurs_in_earlier_document(spark):
    passages = [generate_text(100 + n, 50).split() for n in range(20)]
    partial_texts = [f"c d {' '.join(passage[1:-1])} e f" for passage in passages]
    full_texts = [
        f"a{i} {' '.join(passage)} b{i}" for i in range(2) for passage in passages
    ]
    assert [
        row.removed_words
        for row in run_passage_dedup(spark, *partial_texts, *full_texts)
    ] == [0] * 40 + [50] * 20


@pytest.mark.parametrize("block_places", [2, 2048])
def test_detects_edited_passage_when_all_seeds_occur_in_earlier_documents(
    spark, monkeypatch, block_places
):
    monkeypatch.setattr("closebell.llm.edited_passages._BLOCK_PLACES", block_places)
    passages = [generate_text(300 + n, 50).split() for n in range(20)]
    partial_texts = [
        " ".join(part)
        for words in passages
        for part in (words[1:-1], words[:30], words[20:])
    ]
    copies = [inject_typos(words, [25]) for words in passages]
    rows = run_passage_dedup(spark, *partial_texts, *map(" ".join, passages), *copies)
    actual = [[tuple(passage) for passage in row.passages] for row in rows]
    assert actual == [[]] * 80 + [[(60 + n, 0, 50, 0, 50, 1)] for n in range(20)]


def test_detects_all_near_duplicates_in_overlapping_texts(spark):
    rng = Random(3)
    base_words = generate_text(11, 300).split()
    texts = []
    for start in rng.choices(range(270), k=200):
        excerpt = base_words[start : start + rng.randint(10, 24)]
        texts.append(inject_edits(excerpt, rng.randrange(5), rng))
    words_by_doc = [text.split() for text in texts]
    rules = PassageRules(min_words=15)
    rows = drop_repeated_passages(documents(spark, enumerate(texts)), rules).collect()
    assert len(rows) == 200 and sum(bool(row.passages) for row in rows) > 30
    for row in rows:
        words, removed = words_by_doc[row.doc_id], get_removed_positions(row)
        spans_by_source = [
            find_near_duplicate_spans(words, source, 15)
            for source in words_by_doc[: row.doc_id]
        ]
        assert all(
            removed.intersection(span) for spans in spans_by_source for span in spans
        )
        assert all(
            range(p.start, p.end) in spans_by_source[p.source_doc_id]
            for p in row.passages
        )


@pytest.mark.parametrize("min_words", [15, 50])
def test_removes_all_exact_duplicates_in_overlapping_and_periodic_texts(
    spark, min_words
):
    rng = Random(min_words)
    base_texts = [
        generate_text(7, 40 * min_words).split(),
        rng.choices("xy", [15, 1], k=10 * min_words),
    ]
    base_texts += [
        generate_text(period, period).split() * 3 * min_words
        for period in (1, 2, 3, 7, 30)
    ]

    def sample_excerpt() -> list[str]:
        (text,) = rng.choices(base_texts, [6, 3, 1, 1, 1, 1, 1])
        start = rng.randrange(len(text) - min_words)
        return text[start : start + min_words + rng.randint(-8, 3)]

    words_by_doc = {
        doc_id: sample_excerpt() + sample_excerpt() + sample_excerpt()
        for doc_id in range(400)
    }
    duplicate_positions = find_exact_duplicate_positions(words_by_doc, min_words)
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    )
    rows = drop_repeated_passages(docs_df, PassageRules(min_words=min_words)).collect()
    assert len(rows) == len(words_by_doc) and len(duplicate_positions) > 100
    assert not [
        row.doc_id
        for row in rows
        if duplicate_positions[row.doc_id] - get_removed_positions(row)
    ]


def test_deduplicates_high_frequency_passage_and_repetitive_text(spark, as_if_large):
    texts = [f"a{n} b{n} {generate_text(6, 70)} c{n} d{n}" for n in range(300)]
    rows = run_passage_dedup(spark, *texts, "spam " * 1000, "spam " * 1000)
    assert [row.removed_words for row in rows] == [0] + [70] * 299 + [0, 1000]


def test_word_repeated_fifty_times_is_a_source_despite_earlier_shorter_run(spark):
    rows = run_passage_dedup(spark, *(f"a{n} {'the ' * n}b{n}" for n in (40, 50, 60)))
    assert [row.removed_words for row in rows] == [0, 0, 60]


def test_unique_seeds_are_not_shuffled_as_individual_rows(spark, event_log_dir):
    texts = [generate_text(400 + n, 2000) for n in range(20)]
    with stage_totals(spark, event_log_dir) as metrics:
        assert [row.removed_words for row in run_passage_dedup(spark, *texts)] == [
            0
        ] * 20
    assert metrics["shuffle.write.recordsWritten"] < 20 * 2000 / 2


@pytest.mark.parametrize(("repeats", "is_passage"), [(8, False), (60, True)])
def test_long_single_word_run_is_aligned_only_with_another_long_run(
    monkeypatch, repeats, is_passage
):
    rules = PassageRules()
    align_calls = []
    original_align = surroundings._edits
    words = np.arange(3, 883, 2, dtype=np.int32).reshape(2, -1)
    words[0, rules.reach :][:repeats] = words[1, rules.reach :][:60] = 1
    monkeypatch.setattr(
        surroundings,
        "_edits",
        lambda *args: align_calls.append(1) or original_align(*args),
    )
    actual = list(surroundings.find_seeded_passages(words, [(1, np.array([0]))], rules))
    assert actual == [(1, 0, 0, 60, 0, 60, 0)] * is_passage
    assert bool(align_calls) == is_passage


def test_candidate_pruning_does_not_change_passages(monkeypatch):
    rng = np.random.default_rng(5)
    rules = PassageRules()
    base_words = 2 * rng.zipf(1.3, 220) + 1
    noise = 2 * rng.zipf(1.3, (120, 220)) + 1
    words = np.where(rng.random(noise.shape) < 0.22, noise, base_words).astype(np.int32)
    words[::3, :90] = words[::4, 140:] = surroundings.NO_WORD

    def find_passages() -> list[tuple]:
        pairs = [(target, np.array([target - 1])) for target in range(1, len(words))]
        return list(surroundings.find_seeded_passages(words, pairs, rules))

    actual = find_passages()
    all_pairs = [(np.arange(1, 120), np.arange(119))]
    monkeypatch.setattr(surroundings, "_plausible_pairs", lambda *_: all_pairs)
    assert actual == find_passages() and 10 < len(actual) < 110


@pytest.mark.parametrize(
    ("rules", "parts_strangers"),
    [
        (PassageRules(), True),
        (PassageRules(15), True),
        # Unrelated pairs cannot be pruned in these two cases: in the first, the seed alone is a
        # passage; in the second, the sketch is too short to exceed the edit limit.
        (PassageRules(50, 1), False),
        (PassageRules(110, 0.7), False),
    ],
)
def test_sketch_filter_has_no_false_negatives(monkeypatch, rules, parts_strangers):
    rng = np.random.default_rng(6)
    width = 2 * rules.reach + rules.seed_length
    base_words = 2 * rng.zipf(1.2, width) + 1
    noise = 2 * rng.zipf(1.2, (60, width)) + 1
    edit_rates = (
        rng.uniform(0, 1 - rules.min_identity, (60, 1)) + (np.arange(60) >= 40)[:, None]
    )
    words = np.where(rng.random(noise.shape) < edit_rates, noise, base_words).astype(
        np.int32
    )
    for row, offset in zip(words[::2], rng.integers(1, rules.reach, 30)):
        row[-offset:], row[:offset] = np.roll(row[-offset:], 2), np.roll(
            row[:offset], 1
        )
    words[::3, : rules.reach - 7] = words[::4, 20 - rules.reach :] = (
        surroundings.NO_WORD
    )

    pair_blocks = [(np.array([target]), np.arange(target)) for target in range(1, 60)]
    pairs = {
        pair
        for batch in surroundings.find_candidate_pairs(words, pair_blocks, rules)
        for pair in zip(*batch)
    }
    candidates = [(target, np.array([source])) for target, source in pairs]
    group_ids = np.arange(60)
    actual = sorted(
        surroundings.find_seeded_passages(words, candidates, rules, group_ids)
    )
    monkeypatch.setattr(
        surroundings, "_plausible_pairs", lambda *_: [np.tril_indices(60, -1)]
    )
    assert actual == sorted(
        surroundings.find_seeded_passages(words, [], rules, group_ids)
    )
    assert (
        len(actual) > 100
        and (sum(target >= 40 for target, _ in pairs) < 500) == parts_strangers
    )


def test_context_is_not_shuffled_for_occurrences_sharing_only_a_phrase(
    spark, event_log_dir
):
    phrases = [generate_text(500 + n, 4) for n in range(200)]
    texts = [
        " ".join(
            f"{generate_text(1000 * i + n, 12)} {phrase}"
            for n, phrase in enumerate(phrases)
        )
        for i in range(1, 21)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        with stage_totals(spark, event_log_dir) as metrics:
            assert [row.removed_words for row in run_passage_dedup(spark, *texts)] == [
                0
            ] * 20
    assert metrics["shuffle.write.bytesWritten"] < 5 * sum(map(len, texts))


def test_cleans_up_intermediate_files_except_passages(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "closebell.llm.frames.shared_folder", lambda _: tmp_path.as_uri()
    )
    original = generate_text(12, 101).split()
    rows = run_passage_dedup(
        spark, " ".join(original), inject_typos(original, range(4, 100, 5))
    )
    assert [row.removed_words for row in rows] == [0, 101]
    assert len(list(tmp_path.iterdir())) == 1


def test_handles_edge_case_rows(spark):
    duplicates = [
        (8, generate_text(2, 60)),
        (8, generate_text(2, 60)),
        (9, generate_text(4, 40_000)),
    ]
    unchanged = [
        *(row[:2] for row in EDGE_CASE_DOCUMENTS),
        (None, generate_text(2, 60)),
    ]
    result_df = drop_repeated_passages(documents(spark, unchanged + duplicates))
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        [*unchanged, (8, ""), (8, ""), (9, "")]
    )
    assert_columns_preserved(result_df)


def test_query_reports_source_doc_ids(spark, sample_dir):
    rows = queries.chained_passage_dedup(spark, sample_dir).collect()
    assert len(rows) == 1000 and sum(bool(row.removed_words) for row in rows) > 100
    assert all(bool(row.removed_words) == bool(row.source_doc_ids) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark) == []
