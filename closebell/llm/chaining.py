"""Collinear chaining of exact matches between two texts, and alignment along a chain.

Positions are word offsets. A chain scores one point per matched word, minus ``gap_cost`` for each
word skipped in either text. The gap penalty decomposes into one term per match, so a Fenwick tree
can find the best predecessor. See Abouelhoda and Ohlebusch, "Chaining Algorithms for Multiple
Genome Comparison" (2005), and for end extension Zhang et al., "A Greedy Algorithm for Aligning DNA
Sequences" (2000).
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

Words = Sequence[bytes]

_NO_CHAIN = (float("-inf"), -1)
# X-drop threshold: stop extending once the score falls this many edits below the best score.
_DROP_EDITS = 3
# If the edit budget allows, also extend an alignment over ends where half of the words match.
_END_EDIT_COST = 2 - 1e-9


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end offset in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end offset in the source."""
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A text span aligned to a source span with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxima:
    """A Fenwick tree for prefix maximum queries. Slot values can only increase."""

    def __init__(self, num_slots: int) -> None:
        self._nodes = [_NO_CHAIN] * (num_slots + 1)

    def offer(self, slot: int, value: tuple[float, int]) -> None:
        """Update a slot to ``value`` if that exceeds its current value."""
        node = slot + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def below(self, end: int) -> tuple[float, int]:
        """Return the maximum value in slots ``[0, end)``."""
        best = _NO_CHAIN
        while end:
            best = max(best, self._nodes[end])
            end &= end - 1
        return best


def merge_seeds(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge adjacent or overlapping seed matches on the same diagonal."""
    merged: list[list[int]] = []
    for diagonal, start, end in sorted(
        (src_pos - pos, pos, pos + n) for pos, src_pos, n in seeds
    ):
        if merged and merged[-1][0] == diagonal and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([diagonal, start, end])
    return sorted(
        Match(start, start + diagonal, end - start) for diagonal, start, end in merged
    )


def collinear_chains(matches: list[Match], gap_cost: float) -> list[list[Match]]:
    """Partition sorted matches into chains that advance in both texts, best chain first."""
    if len(matches) == 1:
        return [matches]
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    score_tree = PrefixMaxima(len(source_ends))
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            prior_match = matches[idx := pending.pop()]
            priority = scores[idx] + gap_cost * (
                prior_match.end + prior_match.source_end
            )
            score_tree.offer(
                bisect_left(source_ends, prior_match.source_end), (priority, idx)
            )
        priority, idx = score_tree.below(bisect_right(source_ends, match.source_start))
        gain = priority - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else None)

    chains, unassigned = [], set(range(len(matches)))
    for idx in sorted(unassigned, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Words,
    source: Words,
    chain: list[Match],
    min_identity: float,
    max_gap_edits: int,
) -> Iterator[Alignment]:
    """Align a chain's gaps and extend its ends, yielding alignments of at least ``min_identity``.

    The chain is repeatedly split at the gap with the most edits while that gap exceeds
    ``max_gap_edits`` or the identity (one minus the edits per word) is too low. Matches are
    verified against the words first.
    """
    chain = [
        m
        for m in chain
        if words[m.start : m.end] == source[m.source_start : m.source_end]
    ]
    gap_edits = [
        edit_distance(
            words[a.end : b.start], source[a.source_end : b.source_start], max_gap_edits
        )
        for a, b in pairwise(chain)
    ]
    edit_cost = 1 / max(1 - min_identity, 1e-9) - 1e-9
    pending = [(0, len(chain) - 1)] if chain else []
    while pending:
        low, high = pending.pop()
        first = chain[low]
        last = chain[high]
        span_edits = gap_edits[low:high]
        worst_gap_edits = max(span_edits, default=0)
        if (
            worst_gap_edits > max_gap_edits
            or sum(span_edits) * edit_cost > last.end - first.start
        ):
            split_idx = low + span_edits.index(worst_gap_edits)
            pending += [(split_idx + 1, high), (low, split_idx)]
            continue
        core = Alignment(
            first.start, last.end, first.source_start, last.source_end, sum(span_edits)
        )
        strict = _extend_alignment(core, words, source, edit_cost)
        relaxed = _extend_alignment(strict, words, source, _END_EDIT_COST)
        yield (
            relaxed
            if relaxed.edits * edit_cost <= relaxed.end - relaxed.start
            else strict
        )


def _extend_alignment(
    core: Alignment, words: Words, source: Words, edit_cost: float
) -> Alignment:
    left = _extend(words, source, core.start - 1, core.source_start - 1, -1, edit_cost)
    right = _extend(words, source, core.end, core.source_end, 1, edit_cost)
    return Alignment(
        core.start - left[0],
        core.end + right[0],
        core.source_start - left[1],
        core.source_end + right[1],
        left[2] + core.edits + right[2],
    )


def edit_distance(a: Words, b: Words, limit: int) -> int:
    """Return the word-level Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``."""
    frontier = {0: 0}
    for edits in range(limit + 1):
        frontier = _advance_diagonals(frontier, a, b, 0, 0, 1)
        if frontier.get(len(b) - len(a)) == len(a):
            return edits
        frontier = _edited(frontier, len(a), len(b))
    return limit + 1


def _extend(
    a: Words, b: Words, i: int, j: int, step: int, edit_cost: float
) -> tuple[int, int, int]:
    """Return the best extension from ``a[i]`` and ``b[j]`` as (length in a, length in b, edits)."""
    remaining = _remaining_words(a, b, i, j, step)
    frontier, edits, best, best_score = (
        _advance_diagonals({0: 0}, a, b, i, j, step),
        0,
        (0, 0, 0),
        0.0,
    )
    if edit_cost > 1:
        # Without a matching word, the extension hits the X-drop threshold within this many words.
        lookahead = int((_DROP_EDITS - 1) * edit_cost / (edit_cost - 1) + 1e-6) + 2
        next_a = _next_words(a, i + step * frontier[0], step, lookahead)
        if set(next_a).isdisjoint(
            _next_words(b, j + step * frontier[0], step, lookahead)
        ):
            return frontier[0], frontier[0], 0
    while frontier:
        frontier = _advance_diagonals(frontier, a, b, i, j, step)
        for diagonal, length in frontier.items():
            if length - edits * edit_cost > best_score:
                best = (length, length + diagonal, edits)
                best_score = length - edits * edit_cost
        edits += 1
        cutoff = best_score + (edits - _DROP_EDITS) * edit_cost
        frontier = _edited(
            {diagonal: n for diagonal, n in frontier.items() if n >= cutoff}, *remaining
        )
    return best


def _next_words(words: Words, pos: int, step: int, count: int) -> Words:
    return (
        words[pos : pos + count]
        if step > 0
        else words[max(pos + 1 - count, 0) : pos + 1]
    )


def _remaining_words(a: Words, b: Words, i: int, j: int, step: int) -> tuple[int, int]:
    return (len(a) - i, len(b) - j) if step > 0 else (i + 1, j + 1)


def _advance_diagonals(
    frontier: dict[int, int], a: Words, b: Words, i: int, j: int, step: int
) -> dict[int, int]:
    """Advance past matching words. ``frontier`` maps each diagonal to the words consumed in ``a``."""
    remaining_a, remaining_b = _remaining_words(a, b, i, j, step)
    for diagonal, n in frontier.items():
        limit = min(remaining_a, remaining_b - diagonal)
        while n < limit and a[i + step * n] == b[j + step * (n + diagonal)]:
            n += 1
        frontier[diagonal] = n
    return frontier


def _edited(frontier: dict[int, int], len_a: int, len_b: int) -> dict[int, int]:
    """Return the furthest-reaching point on each diagonal after one more edit."""
    next_frontier: dict[int, int] = {}
    for diagonal, n in frontier.items():
        for next_diag, offset in (
            (diagonal, n + 1),
            (diagonal - 1, n + 1),
            (diagonal + 1, n),
        ):
            if (
                next_frontier.get(next_diag, -1) < offset <= len_a
                and offset + next_diag <= len_b
            ):
                next_frontier[next_diag] = offset
    return next_frontier
