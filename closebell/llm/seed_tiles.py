"""Co-locate each seed's occurrences and their context words, with bounded disk usage.

A *tile* pairs one block of a seed's open occurrences with one block of all its occurrences (the
sources). Occurrences preceded by the same word are never compared. If such a group exceeds one
block, as in "na na na", it forms the seed's *core*, whose open occurrences are paired only with
sources outside it.

The context windows can total hundreds of times the size of the texts, so tiles are shuffled in
sequential passes (*waves*). Each wave's shuffle files are deleted before the next wave starts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import interim, with_texts
from closebell.llm.memory import release_free_pages
from closebell.llm.ragged import Ragged, offsets_of, run_bounds
from closebell.llm.seeds import NO_WORD, hash_texts

_KEY = ["doc_id", "version"]
_TILE = ["seed", "of_core", "open_block", "block"]
_CARRIED = ["start", "seed", "before", "repeats", "lot", "of_core"]
_ROW_BYTES = 40
_LEAST_WAVE_BYTES = 64 * 1024 * 1024
# Size tasks by uncompressed bytes, because the most expensive tiles also compress best.
_BYTES_PER_TASK = 16 * 1024 * 1024
_PLACES_PER_BATCH = 2048


class Window(NamedTuple):
    """A context window: the seed plus ``reach`` words per side, with hashes encoded by ``coded``.

    If a row represents several ``repeats`` of a seed, the right context starts after the last one.
    """

    reach: int
    seed_length: int
    coded: Callable[[np.ndarray], np.ndarray]

    @property
    def width(self) -> int:
        """The number of words in the window."""
        return 2 * self.reach + self.seed_length

    @property
    def dtype(self) -> np.dtype:
        """The dtype of an encoded word."""
        return self.coded(np.zeros(0, np.uint64)).dtype


class Tiles(NamedTuple):
    """Concatenated tiles, each sorted by ``doc_id``, with one row of ``words`` per occurrence."""

    places: pa.RecordBatch
    words: np.ndarray
    offsets: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return a column of ``places`` as a NumPy array."""
        return self.places[name].to_numpy(zero_copy_only=False)

    def take(self, indices: np.ndarray) -> "Tiles":
        """Select the rows at the ascending ``indices``, dropping any tiles left empty."""
        offsets = np.unique(indices.searchsorted(self.offsets))
        return Tiles(self.places.take(indices), self.words[indices], offsets)


def iter_tile_waves(
    texts: DataFrame,
    places: DataFrame,
    window: Window,
    block_size: int,
    wave_bytes: int,
) -> Iterator[DataFrame]:
    """Yield all tiles in DataFrames that each shuffle about ``wave_bytes``.

    The DataFrames are valid only for the lifetime of the iterator. A seed's sources that share a
    ``lot`` are assigned to the same block. ``texts`` must have a ``text`` column or a pre-encoded
    ``words`` column. If ``places`` has no ``repeats`` column, each row counts as one occurrence.
    """

    @F.arrow_udf("binary")
    def encode_words(text_array: pa.Array) -> pa.Array:
        chunks = (
            Ragged(window.coded(chunk.values), chunk.offsets)
            for _, chunk in hash_texts(text_array)
        )
        return pa.array(
            [words.tobytes() for chunk in chunks for words in chunk], pa.binary()
        )

    if "repeats" not in places.columns:
        places = places.withColumn("repeats", F.lit(1))
    with interim() as store:
        with interim() as store_temp:
            assignments = _assign_blocks(
                places, store_temp(_block_counts(places, block_size), "seeds")
            )
            if "words" in texts.columns:
                docs = texts.join(assignments, _KEY)
            else:
                docs = with_texts(texts, store_temp(assignments, "seeds"), _KEY)
                docs = docs.withColumn("words", encode_words("text"))
            docs = store(docs.select(*_KEY, "own", "tiles", "words"), "words")
        if not (num_rows := docs.agg(F.sum("tiles")).first()[0]):
            return
        total_bytes = num_rows * (_ROW_BYTES + window.width * window.dtype.itemsize)
        waves = total_bytes // max(wave_bytes, _LEAST_WAVE_BYTES) + 1
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(total_bytes // waves // _BYTES_PER_TASK + 1, parallelism)
        for wave in range(waves):
            yield _build_wave_tiles(docs, window, wave, waves, num_partitions)


def unpack_tiles(batches: Iterator[pa.RecordBatch], window: Window) -> Iterator[Tiles]:
    """Decode a wave's record batches into tiles within a task, batching small tiles together."""
    release_free_pages()
    for rows, offsets in _iter_complete_tiles(batches):
        row_indices = Ragged(np.arange(offsets[-1]), offsets)
        for _, tiles in row_indices.chunks(_PLACES_PER_BATCH):
            occurrences = rows.slice(tiles.values[0], len(tiles.values))
            words = Ragged.of_texts(occurrences["words"]).values.view(window.dtype)
            yield Tiles(occurrences, words.reshape(len(occurrences), -1), tiles.offsets)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted rows with tile offsets, carrying each batch's last tile into the next batch."""
    pending = []
    for batch in filter(len, batches):
        (rows,) = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        starts = run_bounds(
            *(rows[name].to_numpy(zero_copy_only=False) for name in _TILE)
        )[:-1]
        yield rows, starts
        pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield rows, offsets_of([len(rows)])


def _block_counts(places: DataFrame, block_size: int) -> DataFrame:
    """Compute block counts and the ``core``'s preceding word for seeds with occurrences to compare.

    Each seed has up to two rows: one for the open occurrences in its core and one for the others.
    """
    open_count_expr = "IF(of_core, core_open, total_open - core_open)"
    source_count_expr = "IF(of_core, loose, total)"
    is_hot_key = f"n > {block_size} AND before != {NO_WORD}"
    return (
        places.groupBy("seed", "before")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(is_open) AS n_open"),
            F.expr("min(doc_id) AS first"),
            F.expr("max(IF(is_open, doc_id, NULL)) AS last_open"),
        )
        # Pack the count and word into one key so that max_by picks the largest group without ties.
        .withColumn(
            "crowd", F.expr(f"IF({is_hot_key}, shiftleft(n, 32) + before, NULL)")
        )
        .groupBy("seed")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr("sum(n_open) AS total_open"),
            F.expr("max_by(before, crowd) AS core"),
            F.expr("sum(n) - nvl(max_by(n, crowd), 0) AS loose"),
            F.expr("nvl(max_by(n_open, crowd), 0) AS core_open"),
            F.expr("min(first) < max(last_open) AS has_source"),
            F.expr(f"count(*) > 1 OR min(before) = {NO_WORD} AS begins_run"),
        )
        .filter("has_source AND begins_run")
        .withColumn("of_core", F.expr("explode(array(false, true))"))
        .selectExpr(
            "seed",
            "core",
            "of_core",
            f"int(ceil({open_count_expr} / {block_size})) AS open_blocks",
            f"int(ceil({source_count_expr} / {block_size})) AS blocks",
        )
        .filter("open_blocks > 0")
    )


def _assign_blocks(places: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign occurrences to blocks and collect them per document as ``own``.

    ``tiles`` is the document's total number of tile memberships. As a source, an occurrence belongs
    to ``block`` and is paired with ``open_blocks`` blocks. As an open occurrence, it belongs to
    ``open_block`` and is paired with ``blocks`` blocks. Block -1 means the role does not apply.
    """
    is_open = "is_open AND (before <=> core) = of_core"
    is_source = "NOT (of_core AND before <=> core)"
    occurrence_expr = (
        f"struct({', '.join(_CARRIED)}, block, open_blocks, open_block, blocks)"
    )
    return (
        places.join(block_counts, "seed")
        .selectExpr(
            *places.columns,
            "of_core",
            f"IF({is_source}, pmod(lot, blocks), -1) AS block",
            f"IF({is_source}, open_blocks, 0) AS open_blocks",
            f"IF({is_open}, pmod(hash(doc_id, start), open_blocks), -1) AS open_block",
            f"IF({is_open}, blocks, 0) AS blocks",
        )
        .repartition(*_KEY)
        .groupBy(*_KEY)
        .agg(
            F.expr(f"collect_list({occurrence_expr}) AS own"),
            F.expr(
                "sum(open_blocks + blocks - int(least(open_blocks, blocks) > 0)) AS tiles"
            ),
        )
    )


def _build_wave_tiles(
    docs: DataFrame, window: Window, wave: int, waves: int, num_partitions: int
) -> DataFrame:
    """Return one wave's occurrences, partitioned and sorted by tile."""
    member_schema = (
        "doc_id long, version int, start int, seed long, before int, repeats int, lot int, "
        "of_core boolean, open_block int, block int, is_open boolean, is_source boolean, "
        "words binary"
    )
    return (
        docs.mapInArrow(
            partial(_expand_tile_members, window=window, wave=wave, waves=waves),
            member_schema,
        )
        .repartition(num_partitions, *_TILE)
        .sortWithinPartitions(F.xxhash64(*_TILE), *_TILE, *_KEY, "start")
    )


def _expand_tile_members(
    batches: Iterator[pa.RecordBatch], window: Window, wave: int, waves: int
) -> Iterator[pa.RecordBatch]:
    """Explode each occurrence into one row per tile in this wave, with its context ``words``."""
    for batch in batches:
        encoded = Ragged.of_texts(batch["words"])
        offsets = encoded.offsets // window.dtype.itemsize
        padded = np.insert(
            encoded.values.view(window.dtype), offsets.repeat(window.reach), NO_WORD
        )
        occurrences = pa.RecordBatch.from_struct_array(batch["own"].flatten())
        doc_indices = np.repeat(np.arange(len(batch)), batch["own"].value_lengths())
        window_starts = (
            offsets[doc_indices]
            + window.reach * doc_indices
            + occurrences["start"].to_numpy()
        )
        right_starts = (
            window_starts
            + window.reach
            + window.seed_length
            + occurrences["repeats"].to_numpy()
            - 1
        )
        for indices, roles in _assign_tile_roles(occurrences, wave, waves):
            contexts = sliding_window_view(padded, window.width)[window_starts[indices]]
            contexts[:, -window.reach :] = sliding_window_view(padded, window.reach)[
                right_starts[indices]
            ]
            contexts = contexts.view(np.uint8)
            words = Ragged(
                contexts.ravel(), np.arange(len(indices) + 1) * contexts.shape[1]
            ).to_texts()
            yield pa.record_batch(
                {name: batch[name].take(doc_indices[indices]) for name in _KEY}
                | {name: occurrences[name].take(indices) for name in _CARRIED}
                | roles
                | {"words": words.cast(pa.binary())}
            )


def _assign_tile_roles(
    places: pa.RecordBatch, wave: int, waves: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield row indices into ``places`` with their tile assignments and role flags for this wave.

    A tile belongs to wave ``(seed + open_block + block) % waves``.
    """
    block, open_blocks, open_block, blocks = (
        places[name].to_numpy()
        for name in ("block", "open_blocks", "open_block", "blocks")
    )
    target_residue = (wave - places["seed"].to_numpy() % waves).astype(np.int32)

    def iter_paired_blocks(
        block_ids: np.ndarray, pair_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first_block = (target_residue - block_ids) % waves
        offsets = offsets_of((pair_counts - first_block + waves - 1) // waves)
        for start in range(0, offsets[-1], _PLACES_PER_BATCH):
            pair_indices = np.arange(start, min(start + _PLACES_PER_BATCH, offsets[-1]))
            indices = offsets.searchsorted(pair_indices, "right") - 1
            yield indices, first_block[indices] + waves * (
                pair_indices - offsets[indices]
            ).astype(np.int32)

    def build_roles(
        indices: np.ndarray, open_block_ids: np.ndarray, source_block_ids: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        is_open = open_block[indices] == open_block_ids
        is_source = block[indices] == source_block_ids
        return indices, dict(
            open_block=open_block_ids,
            block=source_block_ids,
            is_open=is_open,
            is_source=is_source,
        )

    for indices, paired_block in iter_paired_blocks(block, open_blocks):
        yield build_roles(indices, paired_block, block[indices])
    for indices, paired_block in iter_paired_blocks(open_block, blocks):
        if (is_new := paired_block != block[indices]).any():
            yield build_roles(
                indices[is_new], open_block[indices[is_new]], paired_block[is_new]
            )
