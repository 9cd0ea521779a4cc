"""Thresholds for duplicate passage detection, and the seed shapes and bounds derived from them."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from closebell.llm.seeds import SeedShape


@dataclass(frozen=True)
class PassageRules:
    """Configuration for matching near-duplicate passages.

    A passage has at least ``min_words`` words and at most ``1 - min_identity`` edits per word. It
    starts and ends with a matching word, and is terminated by a gap with more than
    ``max_gap_edits`` edits.

    ``short_seeds`` resolve lightly edited passages before the full search. ``gap_cost`` is the
    penalty per word skipped in a seed chain, and an excerpt initially extends ``margin`` words
    beyond its chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    short_seeds: SeedShape = SeedShape(length=8, run=22)
    gap_cost: float = 0.05
    max_gap_edits: int = 12
    margin: int = 64

    @property
    def long_seeds(self) -> SeedShape:
        """The seed shape that guarantees at least one seed in every exact-match passage."""
        return SeedShape(self.min_words // 2 + 1, self.min_words, with_context=True)

    @property
    def span(self) -> int:
        """The word count above which a passage can be split in two with one part still valid."""
        return 2 * self.min_words + self.max_gap_edits

    @cached_property
    def seed_length(self) -> int:
        """The exact-match run length guaranteed in every passage, even with evenly spaced edits."""
        word_counts = np.arange(self.min_words, self.span + 1)
        max_edits = self.allowed_edits(word_counts)
        return max(int(np.ceil((word_counts - max_edits) / (max_edits + 1)).min()), 1)

    @property
    def reach(self) -> int:
        """The maximum number of words on one side of a seed in a passage of ``span`` words."""
        return self.span - self.seed_length

    @cached_property
    def band(self) -> int:
        """The maximum number of edits in a passage of ``span`` words."""
        return int(self.allowed_edits(self.span))

    def allowed_edits(self, word_count: int | np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed in a passage of ``word_count`` words."""
        return np.floor(word_count * (1 - self.min_identity) + 1e-9)
