"""Tests for Arrow batch sizes and memory retention in Python workers."""

import re
from pathlib import Path

import pyarrow as pa
from pyspark.accumulators import AccumulatorParam

from closebell.llm.packing import pack_sequences
from closebell.llm.tokenizer import SharedTokenizer, vocabulary_file
from tests.llm.corpus import generate_text

WORD_BPE = "word_bpe_49k.json"
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 1024 * 1024


def get_resident_bytes() -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


def test_encoding_releases_unused_arrow_memory(spark):
    tokenizer = SharedTokenizer(spark, vocabulary_file(WORD_BPE))
    texts = [
        " ".join(map(str, range(start, start + 1000)))
        for start in range(0, 200_000, 1000)
    ]
    batch = pa.record_batch({"doc_id": range(1000), "text": texts * 5})
    assert sum(len(doc_ids) for doc_ids, _ in tokenizer.encode(batch, end_id=2)) == 1000
    rss_before_release = get_resident_bytes()
    pa.default_memory_pool().release_unused()
    assert rss_before_release - get_resident_bytes() < 8 * MB


def test_long_texts_are_tokenized_in_small_batches(spark, monkeypatch):
    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(int), staticmethod(max)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

    class SpyTokenizer(SharedTokenizer):
        def encode(self, batch, end_id):
            max_batch_bytes.add(batch.nbytes)
            return super().encode(batch, end_id)

    monkeypatch.setattr("closebell.llm.packing.SharedTokenizer", SpyTokenizer)
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    text = generate_text(0, 50)
    docs_df = spark.range(120, numPartitions=1).selectExpr(
        "id AS doc_id",
        f"repeat(concat(id, ' {text} '), {100_000 // len(text)}) AS text",
    )
    sequences_df = pack_sequences(docs_df, vocabulary_file(WORD_BPE), end_id=2)
    assert sequences_df.selectExpr("explode(pieces.doc_id)").distinct().count() == 120
    assert (
        0 < max_batch_bytes.value < 5 * MB
        and spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit
    )
