"""Sample word k-mers so that any two texts sharing a long run of words also share a seed.

Uses winnowing, which selects the minimum-hash k-mer from each window of consecutive k-mers. See
Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).

A seed's *context* is the union of the overlapping runs that selected it. A run shared by two texts
therefore falls within a context of the same seed in both.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closebell.llm.ragged import Ragged, offsets_of

SEEDS = "doc_id long, version int, start int, length short, seed long"
SEEDS_IN_CONTEXT = f"{SEEDS}, words_before short, context_length short, context long"
NO_WORD = 0

# Small enough for a chunk's arrays to fit in a CPU core's cache.
_CHUNK_BYTES = 256 * 1024
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# 2^64 divided by the golden ratio: an odd multiplier with good bit dispersion.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class SeedShape(NamedTuple):
    """Winnowing parameters: every shared run of ``run`` words has a seed of ``length`` words."""

    length: int
    run: int
    with_context: bool = False


def sample_seeds(
    batch: pa.RecordBatch, shapes: Sequence[SeedShape]
) -> Iterator[pa.RecordBatch]:
    """Sample seeds from a batch with ``doc_id``, ``version`` and ``text`` columns.

    The output schema is ``SEEDS_IN_CONTEXT``. Context columns are null unless the shape sets
    ``with_context``.
    """
    for row_offset, texts in Ragged.of_texts(batch["text"]).chunks(_CHUNK_BYTES):
        words = _word_hashes(texts)
        text_indices = np.repeat(np.arange(len(words)), words.lengths)
        positions = np.arange(len(text_indices)) - words.offsets[text_indices]
        for shape in shapes:
            if shape.run <= len(positions):
                starts, columns = _sample(words.values, positions, shape)
                rows = row_offset + text_indices[starts]
                yield _seed_rows(
                    batch, rows, positions[starts], shape.length, **columns
                )


def extract_runs(batch: pa.RecordBatch, run_length: int) -> Iterator[pa.RecordBatch]:
    """Yield ``SEEDS`` batches for the runs of ``run_length`` words at each text's ``starts``."""
    starts_column = batch["starts"]
    run_starts = Ragged(
        starts_column.flatten().to_numpy(), offsets_of(starts_column.value_lengths())
    )
    for row_offset, texts in Ragged.of_texts(batch["text"]).chunks(_CHUNK_BYTES):
        words = _word_hashes(texts)
        starts = run_starts.slice(row_offset, row_offset + len(texts))
        text_indices = np.repeat(np.arange(len(texts)), starts.lengths)
        seeds = _kmer_hashes(words.values, run_length)[
            words.offsets[text_indices] + starts.values
        ]
        yield _seed_rows(
            batch,
            row_offset + text_indices,
            starts.values,
            run_length,
            seed=seeds.view(np.int64),
        )


def hash_texts(texts: pa.Array) -> Iterator[tuple[int, Ragged]]:
    """Yield the starting row index and the word hashes of each chunk of texts."""
    for row_offset, chunk in Ragged.of_texts(texts).chunks(_CHUNK_BYTES):
        yield row_offset, _word_hashes(chunk)


def enumerate_seeds(
    words: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start position and hash of every k-mer of ``length`` words."""
    counts = np.maximum(words.lengths - length + 1, 0)
    rows = np.repeat(np.arange(len(words)), counts)
    starts = np.arange(len(rows)) - offsets_of(counts)[rows]
    return rows, starts, seed_hashes(words, length)[seed_starts(words, length)]


def seed_hashes(words: Ragged, length: int) -> np.ndarray:
    """Hash every k-mer of ``length`` words, including those that cross a text boundary."""
    return _kmer_hashes(words.values, length).view(np.int64)


def seed_starts(words: Ragged, length: int) -> np.ndarray:
    """Return a mask of the :func:`seed_hashes` that do not cross a text boundary."""
    rows = np.arange(len(words), dtype=np.int32).repeat(words.lengths)
    end_rows = rows[length - 1 :]
    return rows[: len(end_rows)] == end_rows


def in_dense_region(
    is_shared: np.ndarray,
    rows: np.ndarray,
    window: int,
    margin: int,
    min_density: float,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of the seeds that lie in a dense region of their row.

    A region is a ``window`` of seeds containing the seed, extended by up to ``margin`` on each
    side. It is dense if at least a ``min_density`` fraction of its seeds are shared, allowing a
    shortfall of ``tolerance`` seeds.
    """
    if len(rows) < window:
        return np.zeros(len(rows), bool)
    scores = is_shared - min_density
    # Penalize row boundaries heavily enough that no region spanning two rows can qualify.
    prefix_sums = np.cumsum(scores) - rows * (
        (1 - min_density) * (window + 2 * margin) + tolerance + 1
    )
    min_sums = sliding_reduce(
        np.pad(prefix_sums - scores, (margin, 0), "edge"), margin + 1, np.minimum
    )
    max_sums = sliding_reduce(
        np.pad(prefix_sums, (0, margin), "edge"), margin + 1, np.maximum
    )[window - 1 :]
    is_dense = max_sums - min_sums[: len(max_sums)] >= -tolerance - 1e-2
    return sliding_reduce(np.pad(is_dense, window - 1), window, np.logical_or)


def short_hashes(words: np.ndarray) -> np.ndarray:
    """Truncate word hashes to 32 bits, never producing ``NO_WORD``."""
    return (words >> 32).astype(np.int32) | 1


def byte_hashes(words: np.ndarray) -> np.ndarray:
    """Truncate word hashes to 8 bits, never producing ``NO_WORD``.

    Words with equal :func:`short_hashes` also have equal byte hashes.
    """
    return np.maximum((words >> 56).astype(np.uint8), 1)


def _seed_rows(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    length: int,
    **columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "start": starts.astype(np.int32),
            "length": np.full(len(rows), length, np.int16),
            **columns,
        }
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    return mixed


def _word_hashes(texts: Ragged) -> Ragged:
    """Tokenize on ASCII whitespace, lowercase ASCII letters and hash each word."""
    data = texts.values
    # Unsigned bytes wrap around, so a range check needs only one comparison.
    is_word_byte = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    # Read each word in 8-byte blocks and sum the block hashes.
    lowercased = np.pad(data | (data - ord("A") < 26).view(np.uint8) * 32, (0, 8))
    block_at_byte = np.ndarray(len(lowercased) - 7, "<u8", lowercased, strides=(1,))
    hashes = _mix_hash(
        _mix_hash(block_at_byte[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
    )
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) >> 3
    word_indices = long_words.repeat(extra_blocks)
    byte_offsets = (
        np.arange(1, len(word_indices) + 1)
        - offsets_of(extra_blocks)[:-1].repeat(extra_blocks)
    ) << 3
    blocks = block_at_byte[starts[word_indices] + byte_offsets]
    blocks &= _BYTE_PREFIX_MASKS.take(lengths[word_indices] - byte_offsets, mode="clip")
    np.add.at(
        hashes,
        word_indices,
        _mix_hash(_mix_hash(blocks) + byte_offsets.view(np.uint64)),
    )
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _kmer_hashes(words: np.ndarray, length: int) -> np.ndarray:
    return _mix_hash(
        sliding_reduce(
            words, length, lambda left, right: _mix_hash(_mix_hash(left) + right)
        )
    )


def _sample(
    words: np.ndarray, positions: np.ndarray, shape: SeedShape
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Select seeds by winnowing and return their start indices with hash and context columns.

    ``positions`` holds each word's index within its own text.
    """
    window = shape.run - shape.length + 1
    hashes = _kmer_hashes(words, shape.length)
    sort_keys = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    run_starts = np.flatnonzero(positions[shape.run - 1 :] >= shape.run - 1)
    minimizers = (
        sliding_reduce(sort_keys, window, np.minimum)[run_starts] & _LOW_32_MASK
    ).view(np.int64)
    change_indices = np.flatnonzero(np.diff(minimizers, prepend=-1))
    starts = minimizers[change_indices]
    context_starts = run_starts[change_indices]
    extra_runs = np.diff(change_indices, append=len(run_starts)) - 1
    seeds = contexts = hashes[starts]
    if shape.with_context:
        # The first and last runs overlap, so their hashes and distance identify the whole context.
        run_hashes = _kmer_hashes(words, shape.run)
        prefix_hashes = _mix_hash(
            run_hashes[context_starts] + extra_runs.view(np.uint64)
        )
        contexts = _mix_hash(prefix_hashes + run_hashes[context_starts + extra_runs])

    keep_mask = ~_is_redundant(starts, contexts, positions, window)
    is_null = np.full(keep_mask.sum(), not shape.with_context)
    return starts[keep_mask], {
        "seed": pa.array(seeds[keep_mask].view(np.int64)),
        "words_before": pa.array(
            (starts - context_starts)[keep_mask], pa.int16(), is_null
        ),
        "context_length": pa.array(
            shape.run + extra_runs[keep_mask], pa.int16(), is_null
        ),
        "context": pa.array(contexts[keep_mask].view(np.int64), mask=is_null),
    }


def _is_redundant(
    starts: np.ndarray, keys: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Flag consecutive duplicate keys ("na na na"), except the first, last and one per window."""
    is_repeat = (keys[1:] == keys[:-1]) & (
        np.diff(starts) == np.diff(positions[starts])
    )
    is_repeat &= np.diff(starts) <= window
    is_redundant = np.zeros(len(starts), bool)
    is_redundant[1:-1] = (is_repeat & (np.diff(positions[starts] // window) == 0))[
        :-1
    ] & is_repeat[1:]
    return is_redundant
