"""Test tile waves against brute-force pair enumeration."""

from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa

from closebell.llm import seed_tiles
from closebell.llm.seeds import NO_WORD, hash_texts, short_hashes
from tests.llm.corpus import generate_text


def test_small_waves_cover_each_pair_once_and_skip_pairs_within_core_group(
    spark, monkeypatch
):
    monkeypatch.setattr(seed_tiles, "_LEAST_WAVE_BYTES", 1)
    rng = Random(0)
    texts = [generate_text(n, 3) for n in range(120)]
    core_word = -7
    prev_words = [core_word] * 80 + [NO_WORD] * 30 + list(range(1, 11))
    rows = [
        (n, 0, 0, (-(2**63), 2**63 - 1)[n % 2], prev_word, rng.random() < 0.6, n // 2)
        for n, prev_word in enumerate(prev_words)
    ]
    schema = "doc_id long, version int, start int, seed long, before int, is_open boolean, lot int"
    occurrences_df = spark.createDataFrame(rows, schema)
    doc_rows = [(n, 0, text) for n, text in enumerate(texts)]
    docs_df = spark.createDataFrame(doc_rows, "doc_id long, version int, text string")
    ((_, hashes),) = hash_texts(pa.array(texts))
    expected_contexts = [
        [NO_WORD, NO_WORD, *short_hashes(words), NO_WORD] for words in hashes
    ]

    window = seed_tiles.Window(2, 2, short_hashes)
    pair_counts = Counter()
    wave_sizes = []
    for wave_df in seed_tiles.iter_tile_waves(
        docs_df, occurrences_df, window, 4, wave_bytes=15_000
    ):
        wave_sizes.append(0)
        for tiles in seed_tiles.unpack_tiles(wave_df.toArrow().to_batches(), window):
            members = tiles.places.to_pylist()
            wave_sizes[-1] += len(members)
            assert tiles.words.tolist() == [
                expected_contexts[member["doc_id"]] for member in members
            ]
            for start, end in zip(tiles.offsets, tiles.offsets[1:]):
                target_ids = [
                    member["doc_id"]
                    for member in members[start:end]
                    if member["is_open"]
                ]
                source_ids = [
                    member["doc_id"]
                    for member in members[start:end]
                    if member["is_source"]
                ]
                pair_counts.update(product(target_ids, source_ids))

    assert pair_counts == Counter(
        (n, source_id)
        for n, *_, prev_word, is_open, _ in rows
        for source_id in range(n % 2, 120, 2)
        if is_open and not prev_word == prev_words[source_id] == core_word
    )
    assert len(wave_sizes) > 2 and max(wave_sizes) < 1.5 * sum(wave_sizes) / len(
        wave_sizes
    )
