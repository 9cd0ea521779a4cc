"""Passage candidate pruning per repeated-word run (e.g. "na na na") rather than per position.

Two such runs share a seed at every alignment offset, but their context words are the same for all
offsets, so each run is treated as one long seed. Any repeat of the run's word counts as a match.
Other words match only if they occur on the same side in the source, before any gap long enough to
end a passage. This can only overestimate similarity, so a pair with a passage at any offset is
never pruned.

Array axes are (run or pair, context side, depth), where depth is the distance from the run's end.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from closebell.llm.passage_rules import PassageRules
from closebell.llm.seeds import NO_WORD, sliding_reduce
from closebell.llm.surroundings import SLOTS, counted_slots, batch_pairs


def find_candidate_run_pairs(
    words: np.ndarray,
    lengths: np.ndarray,
    candidates: Iterable[tuple[int, np.ndarray]],
    rules: PassageRules,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate (run, source) pairs that may contain a matching passage.

    Each row of ``words`` holds a run, truncated to one seed, with its left and right context.
    ``lengths`` gives each run's full length in words.
    """
    reach = rules.reach
    runs = np.arange(len(words))[:, None, None]
    side = np.arange(2)[:, None]
    context = np.stack([words[:, :reach][:, ::-1], words[:, -reach:]], axis=1)
    is_repeat = context == words[:, reach, None, None]
    repeat_counts = lengths + is_repeat.sum(axis=(1, 2))
    buckets = np.where(context == NO_WORD, SLOTS, context >> 1 & SLOTS - 1) + side * (
        SLOTS + 1
    )
    slots = counted_slots(context.reshape(-1, reach)).reshape(context.shape) + side * (
        SLOTS + 1
    )
    bucket_depths = _min_slot_depths(buckets)
    slot_depths = _min_slot_depths(slots)

    # Unless the repeats alone form a passage, at least one nearby non-repeat word must match.
    is_near = np.arange(reach) < _gap_ends(is_repeat, rules)
    meets_min_words = (
        lengths + _max_marked_depth(is_repeat & is_near).sum(axis=1) >= rules.min_words
    )
    is_near &= ~is_repeat

    def prefilter_candidates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for run, sources in candidates:
            if not meets_min_words[run]:
                nearby = np.unique(buckets[run][is_near[run]])
                sources = sources[
                    (bucket_depths[sources, nearby[:, None]] < reach).any(axis=0)
                ]
            yield np.full(len(sources), run), sources

    for targets, sources in batch_pairs(prefilter_candidates(), size=1024):
        in_target = is_repeat[sources] | (
            bucket_depths[runs[targets], buckets[sources]] < reach
        )
        limits = _gap_ends(in_target, rules)
        in_source = is_repeat[targets] | (
            bucket_depths[runs[sources], buckets[targets]] < limits
        )
        is_match = is_repeat[targets] | in_source & (
            slot_depths[runs[sources], slots[targets]] < limits
        )
        is_endpoint = in_source & (np.arange(reach) < _gap_ends(in_source, rules))
        overlap = np.minimum(lengths[targets], repeat_counts[sources])
        is_candidate = _may_hold_passage(
            is_match, is_endpoint, lengths[targets], overlap, rules
        )
        yield targets[is_candidate], sources[is_candidate]


def _min_slot_depths(slots: np.ndarray) -> np.ndarray:
    """Return the minimum depth of each slot per run, or ``reach`` if the slot is absent."""
    num_runs, _, reach = slots.shape
    depths = np.full((num_runs, 2 * (SLOTS + 1)), reach, np.min_scalar_type(reach))
    for depth in reversed(range(reach)):
        depths[np.arange(num_runs)[:, None], slots[:, :, depth]] = depth
    depths[:, SLOTS :: SLOTS + 1] = reach
    return depths


def _gap_ends(may_match: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Return the depth on each side at which consecutive edits exceed ``max_gap_edits``."""
    width = rules.max_gap_edits + 1
    reach = may_match.shape[-1]
    padded = np.pad(may_match, ((0, 0), (0, 0), (0, width)))
    window_has_match = sliding_reduce(padded.T, width, np.logical_or).T
    return np.minimum(window_has_match.argmin(axis=-1, keepdims=True) + width, reach)


def _max_marked_depth(mask: np.ndarray) -> np.ndarray:
    """Count the words on each side up to and including the last one set in ``mask``."""
    return (mask * np.arange(1, mask.shape[-1] + 1, dtype=np.int16)).max(axis=-1)


def _may_hold_passage(
    is_match: np.ndarray,
    is_endpoint: np.ndarray,
    lengths: np.ndarray,
    overlap: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Check whether each pair can reach ``min_words``, giving each side all spare edit budget."""
    edit_rate = np.float32(1 - rules.min_identity)
    matches = is_match.cumsum(axis=-1, dtype=np.int16)
    slack = matches - (1 - edit_rate) * np.arange(1, rules.reach + 1, dtype=np.float32)
    max_slack = (slack * is_endpoint).max(axis=-1, initial=0)
    edit_budget = max_slack[:, ::-1] + edit_rate * overlap[:, None].astype(np.float32)
    is_endpoint = is_endpoint & (slack >= -edit_budget[..., None] - 1e-3)
    meets_min_words = (
        lengths + _max_marked_depth(is_endpoint).sum(axis=1) >= rules.min_words
    )
    min_matches = rules.min_words - rules.allowed_edits(rules.min_words)
    return meets_min_words & (
        overlap + (matches * is_endpoint).max(axis=-1).sum(axis=1) >= min_matches
    )
