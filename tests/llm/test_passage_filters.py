"""Tests that the passage search filters prune candidates without missing any passages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm import chaining, edited_passages, surroundings
from closebell.llm.passage_rules import PassageRules
from closebell.llm.seed_sieve import seed_tags
from closebell.llm.seeds import NO_WORD, enumerate_seeds, hash_texts, in_dense_region
from tests.llm.corpus import generate_text


def find_candidate_starts(text: str, source: str) -> list[int]:
    """Return the start offsets in ``text`` of candidate seeds shared with ``source``."""
    rules = PassageRules()
    ((_, word_hashes),) = hash_texts(pa.array([source]))
    tags = seed_tags(enumerate_seeds(word_hashes, rules.seed_length)[2])
    row = {
        "doc_id": [1],
        "version": [0],
        "text": [text],
        "passages": [None],
        "tags": [tags],
    }
    (occurrences,) = edited_passages._extract_occurrences([pa.record_batch(row)], rules)
    return occurrences["start"].filter(occurrences["is_open"]).tolist()


def test_skips_isolated_phrase_but_keeps_passage_with_minimum_seeds():
    source = generate_text(1, 50).split()
    assert (
        find_candidate_starts(
            f"{generate_text(2, 80)} {' '.join(source[:9])} {generate_text(3, 80)}",
            generate_text(1, 50),
        )
        == []
    )
    # Inject ten synthetic typos, each of which invalidates four seeds.
    edited = [
        f"typo{i}" if i in range(3, 40, 4) else word for i, word in enumerate(source)
    ]
    assert find_candidate_starts(" ".join(edited), generate_text(1, 50)) == list(
        range(40, 47)
    )


@pytest.mark.parametrize(
    ("window", "reach", "share"), [(6, 5, 0.5), (1, 0, 1), (9, 20, 0.25)]
)
def test_dense_regions_match_brute_force(window, reach, share):
    rng = np.random.default_rng(0)
    expected = np.zeros(600, bool)
    is_shared = rng.random(600) < share / 2
    row_ids = np.sort(rng.integers(30, size=600))
    for start in range(600 - window + 1):
        expected[start : start + window] |= any(
            is_shared[low:high].sum() >= share * (high - low) - 0.5
            for low in range(max(start - reach, 0), start + 1)
            for high in range(start + window, min(start + window + reach, 600) + 1)
            if row_ids[low] == row_ids[high - 1]
        )
    assert 0 < expected.sum() < 600
    assert (
        in_dense_region(is_shared, row_ids, window, reach, share, 0.5) == expected
    ).all()


@pytest.mark.parametrize(("line_words", "is_close"), [(30, False), (40, True)])
def test_shared_line_is_candidate_only_with_enough_matching_words(line_words, is_close):
    rules = PassageRules()
    words = np.full((2, 2 * rules.reach + rules.seed_length), NO_WORD, np.int32)
    words[1, rules.reach :][:50] = np.arange(3, 103, 2)
    words[0, rules.reach :][:line_words] = words[1, rules.reach :][:line_words]
    candidate_pairs = list(
        surroundings.find_candidate_pairs(
            words, [(np.array([1]), np.array([0]))], rules
        )
    )
    assert bool(candidate_pairs) == is_close


def test_alignment_skips_edits_without_nearby_matching_words(monkeypatch):
    monkeypatch.setattr(
        chaining, "_edited", lambda *_: pytest.fail("an edit was tried")
    )
    shared_words = [b"same%d" % n for n in range(60)]
    target, source = ([word] * 20 + shared_words + [word] * 20 for word in (b"a", b"b"))
    alignments = chaining.align_chain(
        target, source, [chaining.Match(30, 30, 8)], 0.8, 12
    )
    assert list(alignments) == [(20, 80, 20, 80, 0)]


def test_lookahead_does_not_change_extensions(monkeypatch):
    rng, cases = Random(0), []
    for _ in range(3000):
        a, b = (rng.choices(range(25), k=40) for _ in range(2))
        a[20:30] = b[(offset := rng.randint(14, 26)) : offset + 10]
        cost = rng.choice([1.25, 2, 2.5, 5, 10]) - 1e-9
        step = rng.choice([-1, 1])
        cases.append((a, b, *rng.choices(range(40), k=2), step, cost))
    extensions = [chaining._extend(*case) for case in cases]
    monkeypatch.setattr(chaining, "_next_words", lambda *_: [b"near"])
    assert extensions == [chaining._extend(*case) for case in cases]
    assert sum(edits > 0 for *_, edits in extensions) > 100


def test_word_hashes_match_if_and_only_if_words_match():
    texts = [
        b"x" * size + bytes([byte]) + b"y"
        for size in (0, 7, 8, 30)
        for byte in range(256)
    ]
    chunks = hash_texts(pa.array([*texts, b"", None]))
    hashes = [word_hash for _, chunk in chunks for word_hash in chunk.values.tolist()]
    words = [word for text in texts for word in text.lower().split()]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
