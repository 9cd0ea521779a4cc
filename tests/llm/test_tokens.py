"""Test token IDs against the reference tokenizer, and check that token files round-trip exactly."""

import json
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebell.llm import queries
from closebell.llm.ragged import Ragged
from closebell.llm.token_files import (
    pack_bits,
    read_token_files,
    read_token_range,
    unpack_bits,
    write_token_files,
)
from closebell.llm.tokenizer import WordEncoder, vocabulary_file
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    load_sample_documents,
    encode_texts,
)

BYTE_BPE = "byte_bpe_50k.json"
# Fragments that may tokenize differently when concatenated than when encoded separately.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　",
    *"aZ9,.;!?'<éΣİ́日🙂",
    *["  ", "\n\n", "the", "'s", "'ll", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


@pytest.mark.parametrize(
    ("name", "splitter"),
    [(BYTE_BPE, {}), ("word_bpe_49k.json", {}), (BYTE_BPE, {"add_prefix_space": True})],
)
def test_cached_word_encoding_matches_full_text_encoding(name, splitter):
    config = json.loads(Path(vocabulary_file(name)).read_text())
    config["pre_tokenizer"] |= splitter
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encoder = WordEncoder(json.dumps(config), cache_bytes=5000)

    @given(TEXTS)
    @example([f"{c} {c}{c} A{c}b{c}." for c in map(chr, range(0x600))])
    @example(["\n\n", "A \n", "b\n\nc"])
    @settings(max_examples=400, deadline=None, derandomize=True)
    def assert_encodings_match(texts):
        encoded = encoder.encode(
            Ragged.of_texts(pa.array(texts, pa.string())), end_id=7
        )
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoded] == [[*ids, 7] for ids in expected]

    assert_encodings_match()


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_at_exact_bit_width_and_unpacks_any_range(bits):
    ids = np.random.default_rng(bits).integers(1 << bits, size=43, dtype=np.uint32)
    ids[5] = (1 << bits) - 1
    packed = pack_bits(ids, bits)
    expected_int = sum(int(token_id) << bits * pos for pos, token_id in enumerate(ids))
    assert packed == expected_int.to_bytes((43 * bits + 7) // 8, "little")
    for start, stop in [(0, 43), (5, 6), (11, 30), (43, 43)]:
        assert (
            unpack_bits(packed, bits, start, stop).tolist() == ids[start:stop].tolist()
        )


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_sample_round_trips_in_doc_id_order(spark, sample_dir):
    doc_ids, texts, *_ = zip(*sorted(load_sample_documents(sample_dir)))
    encoded = encode_texts(BYTE_BPE, texts, 0)
    starts = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_rows(queries.bit_packed_tokens(spark, sample_dir)) == [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(doc_ids, starts, encoded)
    ]


def test_edge_case_rows_round_trip_and_support_random_access(
    spark, tmp_path, as_if_large
):
    output_dir, end_id = str(tmp_path), 70_000
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    write_token_files(
        docs_df, output_dir, vocabulary_file(BYTE_BPE), end_id, block_ids=200
    )
    blocks = pq.read_table(tmp_path / "blocks")
    assert set(blocks["bits"].to_pylist()) == {17} and len(blocks["part"].unique()) > 1

    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    doc_ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    expected = sort_rows(zip(doc_ids, encode_texts(BYTE_BPE, texts, end_id)))
    assert sort_rows(actual) == expected
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )

    token_stream = [token_id for _, ids in actual for token_id in ids]
    for start, stop in [
        (0, 3),
        (50, len(token_stream) - 40),
        (len(token_stream) - 1, len(token_stream) + 9),
    ]:
        assert (
            read_token_range(spark, output_dir, start, stop).tolist()
            == token_stream[start:stop]
        )
    assert collect_sorted_rows(
        read_token_files(spark, output_dir, [4, 6, 8]), "doc_id"
    ) == [(4,), (6,), (6,)]


def test_large_group_of_identical_rows_is_written_by_multiple_tasks(
    spark, tmp_path, as_if_large
):
    docs_df = spark.range(600, numPartitions=6).selectExpr("1 AS doc_id", "'a' AS text")
    write_token_files(docs_df, str(tmp_path), vocabulary_file(BYTE_BPE), 0)
    assert pq.read_table(tmp_path / "parts").num_rows == 3
    starts = collect_sorted_rows(read_token_files(spark, str(tmp_path)), "start")
    assert starts == [(2 * i,) for i in range(600)]


def test_empty_input_writes_readable_empty_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary_file(BYTE_BPE), 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert len(read_token_range(spark, str(tmp_path), 0, 9)) == 0
