"""Helpers for building small test corpora and embedding tables. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm.tokenizer import vocabulary_file

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "digest",
    "version",
    "lines",
    "part",
    "node",
    "cut",
    "a.b",
    "c d",
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\n\r\x0b\x0c", "en", "web"),
    (4, "One", "en", ""),
    (5, "ÉCOLE École naïve 日本語 🙂\x00 it's <|endoftext|>", None, "Web"),
    (6, generate_text(1, 30), "en", None),
    (6, generate_text(1, 30), "en", None),
    (7, generate_text(1, 30).upper(), "en", "books"),
    (7, generate_text(2, 60), "en", "books"),
    (None, generate_text(3, 20), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(4, 40_000), "en", "web"),
    (2**63 - 1, "x" * 3000, "en", "books"),
]


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    extra_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    tags = F.create_map(F.lit("tag"), F.lit(1)).alias("tags")
    return spark.createDataFrame(make_document_table(rows)).select(
        "*", *extra_cols, tags
    )


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the conflicting columns added by :func:`documents` are unchanged."""
    passthrough_df = result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct()
    assert [tuple(row) for row in passthrough_df.collect()] == [CONFLICTING_COLUMNS]


def load_sample_documents(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_cols = {
        name: F.lit(name) for name in ("vector", "node", "shard", "score", "kept")
    }
    return spark.createDataFrame(table).withColumns(conflicting_cols)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def encode_texts(
    vocab_name: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``end_id``."""
    tokenizer = Tokenizer.from_file(vocabulary_file(vocab_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def find_component_ids(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the smallest ID in each node's connected component, given an adjacency matrix."""
    labels = np.array(ids)
    while True:
        new_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels
