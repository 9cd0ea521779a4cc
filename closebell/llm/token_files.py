"""Token files: corpus token ids in ``doc_id`` order, bit-packed to the vocabulary's bit width.

Each directory holds two Parquet tables, so Spark's commit protocol handles retries on any file
system.

``blocks`` has one row per group of consecutive whole documents. In ``packed``, id ``i`` starts at
bit ``i * bits``, least significant bit first. ``doc_ids`` and ``doc_offsets`` locate each document
within the block; ``part`` and ``block_offset`` locate the block within its corpus partition.

``parts`` stores each partition's ``part_offset`` within the corpus. It is written last.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.frames import BULK_PARQUET
from closebell.llm.ragged import Ragged, offsets_of
from closebell.llm.tokenizer import ID_TYPE, SharedTokenizer

_BLOCKS = pa.schema(
    {
        "part": pa.int32(),
        "block_offset": pa.int64(),
        "block_end": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "bits": pa.int32(),
        "packed": pa.binary(),
    }
)
_PARTS = "part int, part_offset long, part_end long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at a width of ``bits`` (at most 32), least significant bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    # Eight ids fill exactly ``bits`` bytes, so the n-th id in each group has the same shift.
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.ravel()[: (len(ids) * bits + 7) // 8].tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)``, reading only the bytes that contain them."""
    first_byte, shift = divmod(start * bits, 8)
    data = bytes(packed[first_byte : (stop * bits + 7) // 8]) + bytes(8)
    word_at_byte = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
    positions = shift + bits * np.arange(stop - start)
    return (word_at_byte[positions >> 3] >> (positions & 7) & (1 << bits) - 1).astype(
        ID_TYPE
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = 32768
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new ``path``.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text hash.
    Duplicate rows are kept. A null or empty text encodes to just the end id. Empty input produces
    files with no documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    bits = max(tokenizer.largest_id, end_id, 1).bit_length()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for doc_ids, ids in tokenizer.encode(batch, end_id):
                blocks = []
                for start, block in ids.chunks(block_ids):
                    blocks.append(
                        _build_block(
                            doc_ids.slice(start, len(block)), block, bits, offset
                        )
                    )
                    offset += len(block.values)
                yield pa.RecordBatch.from_pylist(blocks, _BLOCKS)

    (
        docs.selectExpr("bigint(doc_id) AS doc_id", "xxhash64(text) AS digest", "text")
        # Order among duplicate rows is irrelevant, so salt by source partition to avoid skew.
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange("doc_id", "digest", "origin")
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(encode_partition, from_arrow_schema(_BLOCKS))
        .write.options(**BULK_PARQUET)
        .parquet(f"{path}/blocks")
    )
    # Safe to collect: there is only one part per write task.
    sizes = sorted(_read_blocks(spark, path).groupBy("part").max("block_end").collect())
    offsets = offsets_of([size for _, size in sizes]).tolist()
    parts = [(row.part, *bounds) for row, bounds in zip(sizes, pairwise(offsets))]
    spark.createDataFrame(parts, _PARTS).repartition(1).write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``, skipping blocks that cannot contain them.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
    ``ids``, encoded as little-endian unsigned 32-bit integers.
    """
    blocks = _read_blocks(spark, path).join(
        F.broadcast(_read_parts(spark, path)), "part"
    )
    if doc_ids is None:
        return blocks.mapInArrow(_unpack_documents, _DOCUMENTS)
    predicates = (
        F.lit(x).between(F.col("first_doc_id"), F.col("last_doc_id")) for x in doc_ids
    )
    pruned = blocks.where(reduce(or_, predicates, F.lit(False)))
    return pruned.mapInArrow(_unpack_documents, _DOCUMENTS).where(
        F.col("doc_id").isin(*doc_ids)
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> np.ndarray:
    """Collect a small range of tokens by corpus position, reading only overlapping blocks."""
    parts = _read_parts(spark, path).where(
        f"part_offset < {stop} AND part_end > {start}"
    )
    chunks = [np.empty(0, ID_TYPE)]
    for part, part_offset, _ in sorted(parts.collect()):
        low = start - part_offset
        high = stop - part_offset
        blocks = (
            _read_blocks(spark, path)
            .where(f"part = {part} AND block_offset < {high} AND block_end > {low}")
            .select("block_offset", "block_end", "bits", "packed")
        )
        for offset, end, bits, packed in sorted(blocks.collect()):
            slice_start = max(low, offset) - offset
            slice_stop = min(high, end) - offset
            chunks.append(unpack_bits(packed, bits, slice_start, slice_stop))
    return np.concatenate(chunks)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCKS)).parquet(f"{path}/blocks")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTS).parquet(f"{path}/parts")


def _build_block(doc_ids: pa.Array, ids: Ragged, bits: int, offset: int) -> dict:
    return {
        "part": TaskContext.get().partitionId(),
        "block_offset": offset,
        "block_end": offset + len(ids.values),
        "first_doc_id": pc.min(doc_ids).as_py(),
        "last_doc_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "doc_offsets": ids.offsets,
        "bits": bits,
        "packed": pack_bits(ids.values, bits),
    }


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            [block] = batch.slice(row_index, 1).to_pylist()
            offsets = np.array(block["doc_offsets"])
            ids = Ragged(
                unpack_bits(block["packed"], block["bits"], 0, offsets[-1]), offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["part_offset"]
                    + block["block_offset"]
                    + offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": [document.tobytes() for document in ids],
                }
            )
