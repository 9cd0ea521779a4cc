"""Exhaustive near-duplicate passage search over the words not covered by known passages.

Every n-gram of ``rules.seed_length`` words is a seed, so every passage shares a seed with its
source. A seed occurrence is *active* (``is_open``) unless known passages cover it completely. Each
active occurrence is compared with that seed's occurrences in all earlier documents, deduplicated
by context window.

Pairs with the same preceding word are skipped because they are compared at the previous seed.
Occurrences are compared within tiles (see :mod:`closebell.llm.seed_tiles`), which never emit raw
candidate pairs. There are two passes. The first prunes most occurrences with no false negatives:
a run of one repeated word is represented by a single row (see :mod:`closebell.llm.word_runs`), and
any other occurrence by a *sketch* of one byte per word. The second compares the remaining
occurrences using their full context windows. Occurrences of a frequent seed are hashed into groups
(``lot``) before any pruning, and each active occurrence gets the best passage from each group.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import StoreFn, interim, stored
from closebell.llm.passage_rules import PassageRules
from closebell.llm.ragged import Ragged, offsets_of, run_bounds
from closebell.llm.seed_sieve import (
    PARCELS,
    bucket_count,
    serialize_occurrences,
    find_repeated_tags,
    seed_tags,
)
from closebell.llm.seed_tiles import Tiles, Window, unpack_tiles, iter_tile_waves
from closebell.llm.seeds import (
    NO_WORD,
    byte_hashes,
    hash_texts,
    in_dense_region,
    seed_hashes,
    seed_starts,
    short_hashes,
    sliding_reduce,
)
from closebell.llm.surroundings import (
    NgramFilter,
    find_candidate_pairs,
    find_seeded_passages,
)
from closebell.llm.word_runs import find_candidate_run_pairs

_KEY = ["doc_id", "version"]
_OCCURRENCE_SCHEMA = (
    "doc_id long, version int, start int, seed long, before int, is_open boolean"
)
_FILTERED_SCHEMA = f"{_OCCURRENCE_SCHEMA}, repeats int, run_word int, words binary"
_OCCURRENCE_COLUMNS = [*_KEY, "start", "seed", "before"]
_PASSAGE_SCHEMA = (
    "doc_id long, version int, here int, source_id long, source_version int, there int, "
    "start long, end long, source_start long, source_end long, edits long"
)
# doc_id is the only equi-join key, so this join reuses the shuffle of another join on doc_id.
_SAME_TEXT = "doc_id = known_id AND version ^ known_version = 0"
_BLOCK_PLACES = 2048
_LARGE_TILE_PAIRS = 4096


def edited_passages(
    texts: DataFrame, known: DataFrame, rules: PassageRules, store: StoreFn = stored
) -> DataFrame:
    """Return a passage for each active seed occurrence that falls within one.

    ``here`` and ``there`` are the seed's start offsets in the target and source documents.
    ``known`` lists the ``passages`` already found in each document. Only the result, written by
    ``store``, remains on disk.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def map_tiles(
        documents: DataFrame,
        occurrences: DataFrame,
        window: Window,
        map_fn: Callable,
        schema: str,
        store_result: StoreFn,
    ) -> DataFrame:
        task = partial(map_fn, window=window, rules=rules)
        with closing(
            iter_tile_waves(documents, occurrences, window, _BLOCK_PLACES, total_bytes)
        ) as waves:
            parts = [
                store_result(tiles.mapInArrow(task, schema), "found") for tiles in waves
            ]
        return reduce(DataFrame.union, parts or [_empty_frame(texts, schema)])

    sketch_window = Window(rules.reach, rules.seed_length, byte_hashes)
    full_window = Window(rules.reach, rules.seed_length, short_hashes)
    with interim() as store_candidates:
        with interim() as store_temp:
            occurrences = _filter_occurrences(
                texts, known, rules, bucket_count(total_bytes), store_temp
            )
            salted = occurrences.drop("words").withColumn(
                "lot", F.hash("doc_id", "start")
            )
            sketches = occurrences.filter("words IS NOT NULL").select(*_KEY, "words")
            phrases = salted.filter(f"run_word = {NO_WORD}")
            candidates = map_tiles(
                sketches,
                phrases,
                sketch_window,
                _find_candidate_occurrences,
                _OCCURRENCE_SCHEMA,
                store_temp,
            )
            runs = salted.filter(f"run_word != {NO_WORD}")
            # Runs with the same preceding word must still be compared at other offsets.
            unshifted = runs.withColumn("before", F.lit(NO_WORD))
            candidate_runs = map_tiles(
                texts,
                unshifted,
                full_window,
                _find_candidate_runs,
                _OCCURRENCE_SCHEMA,
                store_temp,
            )
            candidates = store_candidates(
                _assign_groups(
                    candidates.union(_expand_close_runs(runs, candidate_runs)),
                    occurrences,
                    store_temp,
                ),
                "seeds",
            )
        return map_tiles(
            texts, candidates, full_window, _search, _PASSAGE_SCHEMA, store
        )


def _expand_close_runs(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Explode the ``runs`` that appear in ``candidates`` into one row per seed occurrence."""
    return (
        runs.drop("is_open")
        .join(candidates.drop("seed", "before").distinct(), [*_KEY, "start"])
        .withColumn("shift", F.expr("explode(sequence(0, repeats - 1))"))
        .withColumn("start", F.expr("start + shift"))
        .withColumn("before", F.expr("IF(shift = 0, before, run_word)"))
        .select(candidates.columns)
    )


def _assign_groups(
    candidates: DataFrame, occurrences: DataFrame, store: StoreFn
) -> DataFrame:
    """Deduplicate ``candidates`` and assign each one a hash group (``lot``).

    The number of groups depends on the seed's frequency across all ``occurrences``.
    """
    counts = occurrences.groupBy("seed").agg(F.expr("sum(repeats) AS count"))
    frequent_seeds = counts.filter(f"count > {_BLOCK_PLACES}")
    num_groups = f"int(ceil(nvl(count, 1) / {_BLOCK_PLACES}))"
    return (
        candidates.join(store(frequent_seeds, "seeds"), "seed", "left")
        .groupBy(
            *_OCCURRENCE_COLUMNS,
            F.expr(f"pmod(hash(doc_id, start), {num_groups}) AS lot"),
        )
        .agg(F.expr("max(is_open) AS is_open"))
    )


def _empty_frame(df: DataFrame, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer that it is empty."""
    return df.sparkSession.createDataFrame([], schema).limit(0)


def _filter_occurrences(
    texts: DataFrame,
    known: DataFrame,
    rules: PassageRules,
    buckets: int,
    store: StoreFn,
) -> DataFrame:
    """Return all occurrences of seeds that are active after the first document containing them.

    The result may include a few false positives.
    """
    known = known.withColumn(
        "passages", F.expr("transform(passages, p -> array(p.start, p.end))")
    )
    annotated = texts.join(known, _KEY, "left")
    serialized = annotated.mapInArrow(
        lambda batches: serialize_occurrences(_all_seeds(batches, rules), buckets),
        PARCELS,
    )
    with interim() as store_temp:
        tagged = (
            texts.join(store_temp(find_repeated_tags(serialized), "seeds"), "doc_id")
            .join(
                known.toDF("known_id", "known_version", "passages"),
                F.expr(_SAME_TEXT),
                "left",
            )
            .drop("known_id", "known_version")
        )
        return store(
            tagged.mapInArrow(
                lambda batches: _extract_occurrences(batches, rules), _FILTERED_SCHEMA
            ),
            "seeds",
        )


def _find_active_seeds(
    batch: pa.RecordBatch, rules: PassageRules
) -> Iterator[tuple[pa.RecordBatch, Ragged, Ragged, np.ndarray]]:
    """Yield chunks of texts with their word hashes, seed hashes and a mask of active seeds."""
    length = rules.seed_length
    for first_row, words in hash_texts(batch["text"]):
        texts = batch.slice(first_row, len(words))
        is_searchable = words.lengths >= rules.min_words
        is_searchable = is_searchable.repeat(words.lengths)
        for offset, passages in zip(words.offsets.tolist(), texts["passages"].tolist()):
            for start, end in passages or ():
                is_searchable[offset + start : offset + end] = False
        is_start = seed_starts(words, length)
        offsets = offsets_of(np.maximum(words.lengths - length + 1, 0))
        seeds = Ragged(seed_hashes(words, length)[is_start], offsets)
        yield texts, words, seeds, sliding_reduce(is_searchable, length, np.logical_or)[
            is_start
        ]


def _all_seeds(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield every seed occurrence with the columns the repeated-seed filter needs."""
    for batch in batches:
        for texts, _, seeds, is_active in _find_active_seeds(batch, rules):
            doc_ids = texts["doc_id"].to_numpy().repeat(seeds.lengths)
            yield pa.record_batch(
                dict(doc_id=doc_ids, seed=seeds.values, is_open=is_active)
            )


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the seed occurrences that match their text's ``tags``, as ``_FILTERED_SCHEMA`` rows.

    ``before`` holds the preceding word, or ``NO_WORD`` at the start of an active span. An
    occurrence stays active only if enough nearby seeds were seen earlier to form a passage. A seed
    made of a single ``run_word`` is run-length encoded, with its count in ``repeats``. The first
    occurrence in each text carries the sketch of the whole text in ``words``.
    """
    for batch in batches:
        for texts, words, seeds, is_active in _find_active_seeds(batch, rules):
            is_tagged = pc.is_in(seed_tags(seeds.values), texts["tags"].flatten())
            is_tagged = is_tagged.to_numpy(zero_copy_only=False)
            rows, tagged_idx = np.arange(len(texts)).repeat(
                seeds.lengths
            ), np.flatnonzero(is_tagged)
            stays_active = (
                is_active[tagged_idx]
                & _in_repeated_region(is_tagged | ~is_active, rows, rules)[tagged_idx]
            )
            rows = rows[tagged_idx]
            starts = tagged_idx - seeds.offsets[rows]
            word_idx = words.offsets[rows] + starts
            prev_words = short_hashes(words.values[word_idx - 1])
            prev_words[
                (starts == 0) | is_active[tagged_idx] & ~is_active[tagged_idx - 1]
            ] = NO_WORD

            span_ids = tagged_idx - np.arange(len(tagged_idx))
            bounds = run_bounds(
                rows,
                span_ids,
                seeds.values[tagged_idx],
                is_active[tagged_idx],
                stays_active,
            )
            run_starts = bounds[:-1]
            phrases = words.values[
                word_idx[run_starts] + np.arange(rules.seed_length)[:, None]
            ]
            is_run, rows = (phrases == phrases[0]).all(axis=0), rows[run_starts]
            sketches = (
                Ragged(byte_hashes(words.values), words.offsets)
                .to_texts()
                .cast(pa.binary())
            )
            yield pa.record_batch(
                {name: texts[name].take(rows) for name in _KEY}
                | {
                    "start": starts[run_starts].astype(np.int32),
                    "seed": seeds.values[tagged_idx[run_starts]],
                    "before": prev_words[run_starts],
                    "is_open": stays_active[run_starts],
                    "repeats": np.diff(bounds).astype(np.int32),
                    "run_word": np.where(is_run, short_hashes(phrases[0]), NO_WORD),
                    "words": sketches.take(
                        pa.array(rows, mask=np.diff(rows, prepend=-1) == 0)
                    ),
                }
            )


def _in_repeated_region(
    maybe_seen: np.ndarray, rows: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Flag the seeds in regions with enough possibly repeated seeds to contain a passage.

    Each edit changes at most ``seed_length`` seeds; all others also occur in the passage's source.
    """
    overlap = rules.seed_length - 1
    max_miss_rate = rules.seed_length * (1 - rules.min_identity)
    window = rules.min_words - overlap
    return in_dense_region(
        maybe_seen,
        rows,
        window,
        rules.reach,
        1 - max_miss_rate,
        max_miss_rate * overlap,
    )


def _find_candidate_occurrences(
    batches: Iterator[pa.RecordBatch], window: Window, rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences in all pairs whose sketches indicate a possible passage."""
    ngram_filter = NgramFilter(rules)
    for tiles in unpack_tiles(batches, window):
        if len((tiles := _prefilter_tiles(tiles, ngram_filter)).places):
            words = np.where(
                tiles.words == NO_WORD, NO_WORD, tiles.words.astype(np.int32) << 1 | 1
            )
            pairs = _find_candidate_pairs(
                tiles._replace(words=words), tiles.column("is_source"), rules
            )
            yield from _select_paired_occurrences(tiles, pairs)


def _prefilter_tiles(tiles: Tiles, ngram_filter: NgramFilter) -> Tiles:
    """Keep active occurrences that pass the n-gram filter, plus earlier sources in their tiles."""
    tile_ids, ranks = _ranks(tiles)
    is_source = tiles.column("is_source")
    is_active = np.zeros(len(ranks), bool)
    targets = np.flatnonzero(tiles.column("is_open"))
    sources = np.flatnonzero(is_source)
    is_active[ngram_filter.passing(tiles.words, tile_ids, ranks, targets, sources)] = (
        True
    )
    last_active_rank = np.maximum.reduceat(ranks * is_active, tiles.offsets[:-1])
    is_needed = is_active | is_source & (ranks < last_active_rank[tile_ids])
    flagged = tiles.places.select([*_OCCURRENCE_COLUMNS, "is_source"]).append_column(
        "is_open", pa.array(is_active)
    )
    return tiles._replace(places=flagged).take(np.flatnonzero(is_needed))


def _ranks(tiles: Tiles) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's tile index and the first row in that tile with its ``doc_id``."""
    tile_ids = np.arange(len(tiles.offsets) - 1).repeat(np.diff(tiles.offsets))
    bounds = run_bounds(tile_ids, tiles.column("doc_id"))
    return tile_ids, bounds[:-1].repeat(np.diff(bounds))


def _find_candidate_runs(
    batches: Iterator[pa.RecordBatch], window: Window, rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrences of all pairs of repeated-word runs that may contain a passage."""
    for tiles in unpack_tiles(batches, window):
        tile_ids, ranks = _ranks(tiles)
        runs, sources = (
            np.flatnonzero(tiles.column(name)) for name in ("is_open", "is_source")
        )
        source_ranges = zip(
            runs, *sources.searchsorted([tiles.offsets[tile_ids[runs]], ranks[runs]])
        )
        candidates = (
            (run, sources[low:high]) for run, low, high in source_ranges if low < high
        )
        lengths = tiles.column("repeats") + rules.seed_length - 1
        yield from _select_paired_occurrences(
            tiles, find_candidate_run_pairs(tiles.words, lengths, candidates, rules)
        )


def _select_paired_occurrences(
    tiles: Tiles, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences that appear in any pair. Only the later one in a pair stays active."""
    is_active, is_source = np.zeros((2, len(tiles.places)), bool)
    for targets, sources in pairs:
        is_active[targets] = is_source[sources] = True
    if (is_paired := is_active | is_source).any():
        occurrences = tiles.places.select(_OCCURRENCE_COLUMNS)
        yield occurrences.append_column("is_open", pa.array(is_active)).filter(
            is_paired
        )


def _search(
    batches: Iterator[pa.RecordBatch], window: Window, rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the passages found in each batch of tiles."""
    for tiles in unpack_tiles(batches, window):
        group_ids = tiles.places["lot"].to_numpy()
        if matches := list(
            find_seeded_passages(
                tiles.words, _find_candidate_sources(tiles, rules), rules, group_ids
            )
        ):
            targets, sources, *bounds, edits = np.array(matches).T
            keys = tiles.places.select([*_KEY, "start"])
            seed_offsets = keys["start"].to_numpy()[
                [targets, targets, sources, sources]
            ]
            columns = [
                *keys.take(targets).columns,
                *keys.take(sources).columns,
                *seed_offsets + bounds,
            ]
            yield pa.record_batch([*columns, edits], names=_PASSAGE_SCHEMA.split()[::2])


def _find_candidate_sources(
    tiles: Tiles, rules: PassageRules
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each active occurrence with its sources, keeping the first per group and context."""
    is_source = tiles.places["is_source"].tolist()
    group_ids = tiles.places["lot"].tolist()
    is_first = np.zeros(len(group_ids), bool)
    for low, high in pairwise(tiles.offsets.tolist()):
        rows = (row for row in reversed(range(low, high)) if is_source[row])
        first_rows = {(group_ids[row], tiles.words[row].tobytes()): row for row in rows}
        is_first[list(first_rows.values())] = True
    for targets, sources in _find_candidate_pairs(tiles, is_first, rules):
        starts = np.flatnonzero(np.diff(targets, prepend=-1))
        yield from zip(targets[starts].tolist(), np.split(sources, starts[1:]))


def _find_candidate_pairs(
    tiles: Tiles, is_source: np.ndarray, rules: PassageRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair active occurrences with similar sources from earlier documents in the same tile."""
    doc_ids, prev_words, is_active = map(tiles.column, ("doc_id", "before", "is_open"))

    def group_by_tile(rows: np.ndarray) -> Ragged:
        return Ragged(rows, rows.searchsorted(tiles.offsets))

    def iter_subtiles() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for sides in zip(
            group_by_tile(np.flatnonzero(is_active)),
            group_by_tile(np.flatnonzero(is_source)),
        ):
            yield from _split_large_tile(*sides, prev_words)

    for targets, sources in find_candidate_pairs(tiles.words, iter_subtiles(), rules):
        is_eligible = (prev_words[targets] != prev_words[sources]) | (
            prev_words[targets] == NO_WORD
        )
        is_eligible &= doc_ids[sources] < doc_ids[targets]
        yield targets[is_eligible], sources[is_eligible]


def _split_large_tile(
    targets: np.ndarray, sources: np.ndarray, prev_words: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a large tile to skip pairs that share its most common preceding word."""
    if len(targets) * len(sources) > _LARGE_TILE_PAIRS:
        words, counts = np.unique(prev_words[targets], return_counts=True)
        if (top_word := words[counts.argmax()]) != NO_WORD:
            follows_top_word = prev_words[targets] == top_word
            other_sources = sources[prev_words[sources] != top_word]
            return [
                (targets[follows_top_word], other_sources),
                (targets[~follows_top_word], sources),
            ]
    return [(targets, sources)]
