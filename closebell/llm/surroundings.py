"""Seed-and-extend alignment: check whether a shared seed extends to a matching passage.

A *place* is an occurrence of a seed. Its *surroundings* are the hashes of the seed and of
``rules.reach`` words on each side. Alignment is vectorized across pairs, so arrays have one row per
word or diagonal and one column per pair.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from closebell.llm.passage_rules import PassageRules
from closebell.llm.ragged import offsets_of
from closebell.llm.seeds import NO_WORD

_PAIRS_PER_STEP = 8192
_PAIRS_PER_STRIP = 4096
_FEW_PAIRS = 512
SLOTS = 2048
# Must be odd so that each occurrence of a word maps to a different slot.
_REPEAT_STRIDE = 1265
_COARSE_WORDS = 4
# A DP cell packs total edits into its high half and edits since the last match into its low half.
_HALF = 16
_LOW_HALF = (1 << _HALF) - 1
_EDIT = (1 << _HALF) + 1
_DEAD = 1 << 30
# Maps a depth (distance from the seed) to the 64-bit lane count of the bitset of words up to it.
_LANES = {6: 1, 12: 1, 18: 2, 26: 2, 36: 2, 52: 4, 80: 4}
_GRAM_WORDS = 3
_GRAMS = 1 << 8 * _GRAM_WORDS
_GRAM_SALT = 0x9E3779
_NOBODY = np.iinfo(np.uint16).max


class NgramFilter:
    """Prefilter places against all sources in their tile at once, without generating pairs.

    An n-gram is three consecutive words of a sketch. If no earlier source has it on the same side
    of the seed, it requires an edit against every source. Non-overlapping unmatched n-grams each
    require a separate edit.
    """

    def __init__(self, rules: PassageRules) -> None:
        self._rules = rules
        self._gram = min(_GRAM_WORDS, rules.seed_length + 1)
        self._first_holders = np.full(_GRAMS, _NOBODY, np.uint16)
        self._least_rank = _NOBODY

    def passing(
        self,
        sketches: np.ndarray,
        tiles: np.ndarray,
        ranks: np.ndarray,
        places: np.ndarray,
        sources: np.ndarray,
    ) -> np.ndarray:
        """Return the ``places`` that may share a passage with a lower-rank source in their tile."""
        rules = self._rules
        min_ranks = self._first_holders
        # Each call uses lower ranks than previous calls, so the table rarely needs to be reset.
        if self._least_rank < len(ranks):
            min_ranks[:] = self._least_rank = _NOBODY
        self._least_rank = max(self._least_rank - len(ranks), 0)
        ranks = np.minimum(ranks + self._least_rank, _NOBODY).astype(min_ranks.dtype)
        source_ranks = np.tile(np.minimum(ranks[sources], _NOBODY - 1), 2 * rules.reach)
        np.minimum.at(
            min_ranks, self._grams(sketches, tiles, sources).ravel(), source_ranks
        )
        is_edit = min_ranks.take(self._grams(sketches, tiles, places)) >= ranks[places]

        edits = np.zeros((2, rules.reach + 1, len(places)), np.int16)
        for depth in range(rules.reach):
            is_edit[:, depth + 1 : depth + self._gram] &= ~is_edit[:, depth, None]
            np.add(edits[:, depth], is_edit[:, depth], out=edits[:, depth + 1])
        is_padding = (
            np.stack(_split_context(sketches[places].T, rules.reach)) == NO_WORD
        )
        np.copyto(edits[:, 1:], _DEAD >> _HALF, where=is_padding)
        return places[_slack(*edits, rules) >= -1e-3]

    def _grams(
        self, sketches: np.ndarray, tiles: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Encode the n-gram ending at each (side, depth, row) as an id salted by tile and side."""
        reach = self._rules.reach
        sides = np.stack(
            _split_context(
                np.ascontiguousarray(sketches[rows].T), reach + self._gram - 1
            )
        )
        ngrams = sides[:, :reach].astype(np.int32)
        for offset in range(1, self._gram):
            ngrams <<= 8
            ngrams |= sides[:, offset : offset + reach]
        salts = (2 * tiles[rows] + np.arange(2)[:, None, None]) * _GRAM_SALT % _GRAMS
        return ngrams ^ salts


def find_candidate_pairs(
    words: np.ndarray,
    strips: Iterable[tuple[np.ndarray, np.ndarray]],
    rules: PassageRules,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in order, each strip's (place, earlier source) pairs that may contain a passage.

    The words next to the seed are encoded as bitsets at several depths. Each bit missing from the
    source implies one edit for a passage that reaches that depth, or one fewer matching word for a
    passage that ends earlier. The filter therefore has no false negatives.
    """
    reach = min(rules.reach, max(_LANES))
    lanes = {
        min(depth, reach): num_lanes for depth, num_lanes in _LANES.items() if reach
    }
    margin = (words.shape[1] - rules.seed_length) // 2 - reach
    context = words[:, margin : words.shape[1] - margin]
    required_bits, absent_bits = _bit_sets(context, reach, lanes)
    side_lengths = np.stack(
        [(side != NO_WORD).sum(axis=0) for side in _split_context(context.T, reach)]
    )
    depths = np.array([0, *lanes, rules.reach], np.min_scalar_type(rules.reach))[
        :, None
    ]
    side_lengths = np.where(side_lengths < reach, side_lengths, rules.reach).astype(
        depths.dtype
    )
    lane_ranges = list(pairwise(offsets_of(list(lanes.values())).tolist()))

    def count_missing_bits() -> Iterator[tuple[np.ndarray, ...]]:
        for places, sources in strips:
            source_absent = absent_bits.take(sources[None], axis=2)
            chunk_size = _PAIRS_PER_STRIP // (len(sources) + 1) + 1
            for start in range(0, len(places), chunk_size):
                chunk = places[start : start + chunk_size]
                if num_sources := sources.searchsorted(chunk[-1]):
                    missing = (
                        required_bits.take(chunk, axis=2)[..., None]
                        & source_absent[..., :num_sources]
                    )
                    pairs = (chunk[:, None] << 32 | sources[:num_sources]).ravel()
                    bit_counts = np.bitwise_count(missing).reshape(
                        *required_bits.shape[:2], len(pairs)
                    )
                    yield pairs, bit_counts, side_lengths.take(chunk, axis=1).repeat(
                        num_sources, axis=1
                    )

    def filter_by_match_margin() -> Iterator[tuple[np.ndarray, ...]]:
        for pairs, bit_counts, lengths in batch_pairs(count_missing_bits()):
            edits = np.zeros((2, len(lanes) + 1, len(pairs)), np.uint8)
            for level, (low, high) in enumerate(lane_ranges, start=1):
                bit_counts[:, low:high].sum(axis=1, dtype=np.uint8, out=edits[:, level])
            selected = np.flatnonzero(
                _has_match_margin(*_levels(edits, lengths, depths, rules), rules)
            )
            yield pairs[selected], edits.take(selected, axis=2), lengths.take(
                selected, axis=1
            )

    for pairs, edits, lengths in batch_pairs(filter_by_match_margin()):
        if len(
            candidates := pairs[
                _may_hold_passage(*_levels(edits, lengths, depths, rules), rules)
            ]
        ):
            yield candidates >> 32, candidates & 0xFFFFFFFF


def _levels(
    edits: np.ndarray, side_lengths: np.ndarray, depths: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return an upper bound on matches and a lower bound on edits per side, level and pair.

    On each side, a passage ends between two ``depths``. The smaller depth bounds its edits and the
    larger bounds its matches. Levels that lie beyond ``side_lengths`` or require too many edits
    get zero matches.
    """
    matches = np.minimum(side_lengths[:, None], depths[1:])
    matches[:, :-1] -= edits[:, 1:]
    matches[:, -1] -= edits[:, -1]
    matches *= ((side_lengths[:, None] >= depths[:-1]) & (edits <= rules.band)).view(
        np.uint8
    )
    return matches, edits


def _has_match_margin(
    matches: np.ndarray, edits: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Cheaply check, one side at a time, whether matches can exceed edits by the required margin."""
    left_margin, right_margin = (
        (matches - np.minimum(matches, edits)).max(axis=1).astype(np.int32)
    )
    return (
        left_margin + right_margin
        >= int(rules.min_words * (2 * rules.min_identity - 1)) - rules.seed_length
    )


def _may_hold_passage(
    matches: np.ndarray, edits: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Check whether any left and right level together can meet the length and identity thresholds."""
    matches = matches.astype(np.int16)
    edits = edits.astype(np.int16)
    min_matches = (
        rules.min_words - int(rules.allowed_edits(rules.min_words)) - rules.seed_length
    )
    # Integer score of match rewards minus edit penalties, rounded to avoid false negatives.
    scale = np.iinfo(np.int16).max // (2 * rules.span)
    match_reward = min(int(scale * (1 - rules.min_identity) + 1e-6) + 1, scale)
    scores = match_reward * matches - (scale - match_reward) * edits
    is_feasible = matches[0, :, None] >= min_matches - matches[1]
    is_feasible &= scores[0, :, None] >= -match_reward * rules.seed_length - scores[1]
    return is_feasible.any(axis=(0, 1))


def _bit_sets(words: np.ndarray, reach: int, lanes: dict[int, int]) -> np.ndarray:
    """Build the word bitsets and their complements, indexed by side, lane and place."""
    required_bits, absent_bits = result = np.empty(
        (2, 2, sum(lanes.values()), len(words)), np.uint64
    )
    max_lanes = max(_LANES.values())
    for side_index, side in enumerate(_split_context(words.T, reach) if reach else ()):
        seen = np.zeros(len(words) * 64 * max_lanes + 1, bool)
        row = 0
        bit_indices = counted_slots(side.T) & 64 * max_lanes - 1
        bit_indices = bit_indices + 64 * max_lanes * np.arange(len(words))[:, None]
        np.putmask(bit_indices, side.T == NO_WORD, len(seen) - 1)
        for (prev_depth, depth), num_lanes in zip(
            pairwise([0, *lanes]), lanes.values()
        ):
            seen[bit_indices[:, prev_depth:depth].ravel()] = True
            packed = (
                np.packbits(seen[:-1])
                .view(np.uint64)
                .reshape(len(words), max_lanes)
                .T.copy()
            )
            bits = np.bitwise_or.reduce(packed.reshape(-1, num_lanes, len(words)))
            required_bits[side_index, row : row + num_lanes], row = (
                bits,
                row + num_lanes,
            )
    np.invert(required_bits, out=absent_bits)
    return result


def find_seeded_passages(
    words: np.ndarray,
    candidates: Iterable[tuple[int, np.ndarray]],
    rules: PassageRules,
    group_ids: np.ndarray | None = None,
) -> Iterator[tuple[int, ...]]:
    """Yield the best passage, if any, between each place and its candidate sources.

    Places and sources are row indices into ``words``. Each result is (place, source, start, end,
    source start, source end, edits), with offsets relative to the seed. Sources are ranked by
    longest exact match after the seed, then by similarity, then by input order. If ``group_ids``
    assigns rows to groups, the best source is selected from each group.
    """
    reach = rules.reach
    seed_length = rules.seed_length
    for places, sources in batch_pairs(_plausible_pairs(words, candidates, rules)):
        place_sides, source_sides = (
            _split_context(words[rows].T, reach) for rows in (places, sources)
        )
        (left_edits, left_shifts), (right_edits, right_shifts) = (
            _edits(a, b, rules) for a, b in zip(place_sides, source_sides)
        )
        slack = _slack(left_edits, right_edits, rules)
        group_keys = (
            places
            if group_ids is None
            else places + np.int64(len(words)) * group_ids[sources]
        )
        order = np.lexsort((-slack, -(right_edits == 0).sum(axis=0), group_keys))
        order = order[slack[order] >= -1e-3]
        last_emitted_key = None
        for pair, key in zip(order.tolist(), group_keys[order].tolist()):
            if key != last_emitted_key and (
                ends := _best_ends(left_edits[:, pair], right_edits[:, pair], rules)
            ):
                last_emitted_key, (left_length, right_length, edits) = key, ends
                start = -left_length
                end = seed_length + right_length
                source_span = start - int(left_shifts[left_length, pair]), end + int(
                    right_shifts[right_length, pair]
                )
                yield int(places[pair]), int(
                    sources[pair]
                ), start, end, *source_span, edits


def _split_context(rows: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right context rows, each ordered outward from the seed."""
    return rows[:reach][::-1], rows[-reach:]


def batch_pairs(
    chunks: Iterable[tuple[np.ndarray, ...]], size: int = _PAIRS_PER_STEP
) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks into batches of at least ``size`` pairs. The last batch may be smaller."""
    pending, num_pairs = [], 0
    for chunk in chunks:
        pending.append(chunk)
        if (num_pairs := num_pairs + len(chunk[0])) >= size:
            yield [np.concatenate(arrays, axis=-1) for arrays in zip(*pending)]
            pending, num_pairs = [], 0
    if num_pairs:
        yield [np.concatenate(arrays, axis=-1) for arrays in zip(*pending)]


def _plausible_pairs(
    words: np.ndarray, candidates: Iterable[tuple[int, np.ndarray]], rules: PassageRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Prune pairs, with no false negatives, by the overlap of the ``n`` words next to the seed.

    Each unshared word costs one edit, because extending the alignment further into the source costs
    an edit for every match it can add. Repeated words are counted as a multiset intersection. A
    passage must also end on a match, so it extends at least to that word's depth in the source.
    """
    reach = rules.reach
    row_indices = np.arange(len(words))
    slots = np.stack(
        [counted_slots(side.T) for side in _split_context(words.T, reach)], axis=1
    )
    slots[:, 1] += SLOTS + 1
    depths = np.full((2 * (SLOTS + 1), len(words)), reach, np.min_scalar_type(reach))
    for depth in reversed(range(reach)):
        depths[slots[:, :, depth], row_indices[:, None]] = depth
    depths[SLOTS :: SLOTS + 1] = reach
    slots = slots.reshape(len(words), -1)
    sides = np.stack(_split_context(words.T, reach))
    first_slots = np.where(sides == NO_WORD, SLOTS, sides >> 1 & SLOTS - 1)
    first_slots[1] += SLOTS + 1

    def lookup_source_depths() -> Iterator[tuple[np.ndarray, ...]]:
        for place, sources in candidates:
            low, high = sources[0], sources[-1] + 1
            if len(sources) == high - low:
                source_depths = depths[slots[place], low:high]
            elif 8 * len(sources) > high - low:
                source_depths = depths[slots[place], low:high].take(
                    sources - low, axis=1
                )
            else:
                source_depths = depths[slots[place][:, None], sources]
            yield np.full(len(sources), place), sources, source_depths

    place_depths = np.arange(reach, dtype=depths.dtype)[:, None]
    for places, sources, source_depths in batch_pairs(lookup_source_depths()):
        match_depths = np.maximum(
            source_depths.reshape(2, reach, -1), place_depths, order="C"
        )
        for stride in (_COARSE_WORDS, 1):
            unshared = _unshared_lower_bound(match_depths, stride)
            is_candidate = _slack(*unshared, rules) >= -1e-3
            places, sources, match_depths = (
                array.compress(is_candidate, axis=-1)
                for array in (places, sources, match_depths)
            )
            if not len(places):
                break
        else:
            min_edits = unshared.compress(is_candidate, axis=-1)
            end_depths = depths.take(
                first_slots.take(places, axis=2) * np.int64(len(words)) + sources
            )
            end_edits = np.take_along_axis(
                min_edits[:, 1:], end_depths.clip(place_depths, reach - 1), axis=1
            )
            min_edits[:, 1:] = np.where(end_depths < reach, end_edits, _DEAD >> _HALF)
            is_candidate = _slack(*min_edits, rules) >= -1e-3
            yield places[is_candidate], sources[is_candidate]


def counted_slots(side: np.ndarray) -> np.ndarray:
    """Hash each place's (word, occurrence number) pairs to slots. ``NO_WORD`` maps to ``SLOTS``."""
    depths = np.arange(side.shape[1], dtype=np.int32)
    depth_bits = len(depths).bit_length()
    sorted_keys = np.sort((side >> 1 & SLOTS - 1) << depth_bits | depths, axis=1)
    base_slots = sorted_keys >> depth_bits
    group_starts = np.maximum.accumulate(
        (np.diff(base_slots, prepend=np.int32(-1)) > 0) * depths, axis=1
    )
    occurrence_slots = base_slots + (depths - group_starts) * _REPEAT_STRIDE & SLOTS - 1
    slots = np.empty(side.shape, np.uint16)
    np.put_along_axis(
        slots, sorted_keys & (1 << depth_bits) - 1, occurrence_slots, axis=1
    )
    slots[side == NO_WORD] = SLOTS
    return slots


def _unshared_lower_bound(match_depths: np.ndarray, stride: int) -> np.ndarray:
    """Return a lower bound on unshared words per side and depth, counting every ``stride`` words."""
    _, reach, num_pairs = match_depths.shape
    unshared = np.zeros((2, reach + 1, num_pairs), np.int16)
    for low in range(0, reach, stride):
        high = min(low + stride, reach)
        shared = (
            (match_depths[:, :high] < high)
            .view(np.uint8)
            .sum(axis=1, dtype=match_depths.dtype)
        )
        word_counts = np.arange(low + 1, high + 1, dtype=np.int16)[:, None]
        unshared[:, low + 1 : high + 1] = word_counts - shared[:, None]
    return unshared


def _slack(
    left_edits: np.ndarray, right_edits: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return the largest remaining edit budget over all spans of at least ``min_words`` words."""
    edit_rate = np.float32(1 - rules.min_identity)
    seed_length = rules.seed_length
    best, best_right = np.full((2, left_edits.shape[1]), -np.inf, np.float32)
    right_length = rules.reach
    for left_length, edits in enumerate(left_edits):
        while right_length >= max(rules.min_words - seed_length - left_length, 0):
            np.maximum(
                best_right,
                edit_rate * (seed_length + right_length) - right_edits[right_length],
                out=best_right,
            )
            right_length -= 1
        np.maximum(best, edit_rate * left_length - edits + best_right, out=best)
    return best


def _edits(here: np.ndarray, there: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Compute the banded edit distance of each prefix of ``here`` against the source ``there``.

    Returns the minimum edits of an alignment ending on a match, and its diagonal, per prefix length.
    """
    band, pairs = rules.band, np.arange(here.shape[1])
    here = np.ascontiguousarray(here)
    there = np.pad(
        np.ascontiguousarray(there), ((band, band), (0, 0)), constant_values=NO_WORD
    )
    edits, shifts = result = np.zeros((2, len(here) + 1, len(pairs)), np.int16)
    edits[1:] = _DEAD >> _HALF
    cells = np.full((2 * band + 1, len(pairs)), _DEAD, np.int32)
    cells[band] = 0
    for depth in range(len(here)):
        _skip_source_words(cells)
        np.putmask(cells, cells & _LOW_HALF > rules.max_gap_edits, _DEAD)
        is_active = cells.min(axis=0) >> _HALF <= band
        if not is_active.any():
            break
        if is_active.mean() < 0.5:
            pairs, cells, here, there = (
                array.compress(is_active, axis=-1)
                for array in (pairs, cells, here, there)
            )
        match_indices = np.flatnonzero(
            (there[depth : depth + len(cells)] == here[depth])
            & (here[depth] != NO_WORD)
        )
        match_indices = match_indices[cells.take(match_indices) >> _HALF <= band]
        match_costs = cells.take(match_indices) & ~_LOW_HALF
        cells[:-1] = np.minimum(cells[:-1], cells[1:])
        cells += _EDIT
        # Don't end on a word that could equally be an insertion, like the last in "x y y" vs "x y".
        is_end = match_costs < cells.take(match_indices) & ~_LOW_HALF
        cells.put(match_indices, np.minimum(cells.take(match_indices), match_costs))

        diagonals, columns = np.divmod(match_indices[is_end], len(pairs))
        best = np.full(len(pairs), _DEAD)
        np.minimum.at(best, columns, match_costs[is_end] + diagonals)
        edits[depth + 1, pairs], shifts[depth + 1, pairs] = (
            best >> _HALF,
            (best & _LOW_HALF) - band,
        )
    return result


def _skip_source_words(cells: np.ndarray) -> None:
    """Propagate gap costs from lower diagonals in place. Small batches use doubling to save calls."""
    if cells.shape[1] > _FEW_PAIRS:
        for lower, upper in pairwise(cells):
            np.minimum(upper, lower + _EDIT, out=upper)
    else:
        for gap in (1 << bit for bit in range((len(cells) - 1).bit_length())):
            np.minimum(cells[gap:], cells[:-gap] + gap * _EDIT, out=cells[gap:])


def _best_ends(
    left_edits: np.ndarray, right_edits: np.ndarray, rules: PassageRules
) -> tuple | None:
    """Find the valid passage that maximizes matches minus edits.

    Returns (words before the seed, words after the seed, edits), or None if no passage qualifies.
    """
    left_lengths, right_lengths = (
        np.flatnonzero(side <= rules.band)[::-1] for side in (left_edits, right_edits)
    )
    lengths = left_lengths[:, None] + rules.seed_length + right_lengths
    edits = left_edits[left_lengths, None] + right_edits[right_lengths]
    is_passage = (lengths >= rules.min_words) & (edits <= rules.allowed_edits(lengths))
    if not is_passage.any():
        return None
    row, column = divmod(
        np.where(is_passage, lengths - 2 * edits, -np.inf).argmax(), len(right_lengths)
    )
    return int(left_lengths[row]), int(right_lengths[column]), int(edits[row, column])
