"""A five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Its result is
checkpointed as Parquet on shared storage, so losing an executor recomputes at most one stage.
All stages except the last preserve their input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.frames import nest_columns, unnest_columns, stored
from closebell.llm.language import keep_identified, train_language_model
from closebell.llm.line_dedup import drop_repeated_lines
from closebell.llm.queries import packed_pieces, read_documents, training_mix
from closebell.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those it cannot identify.

    Documents whose text is null, empty or has no letters are dropped. A missing label alone does
    not exclude a document, and no row is modified.
    """
    return keep_identified(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for the affected documents.

    All rows are retained, including those whose text is null or becomes empty.
    """
    cleaned_df = drop_repeated_lines(nest_columns(docs, "doc_id", "text"))
    if "n_chars" not in docs.columns:
        return unnest_columns(cleaned_df, text=F.col("text"))
    n_chars = F.expr("IF(n_dropped > 0, length(text), row.n_chars)")
    return unnest_columns(cleaned_df, text=F.col("text"), n_chars=n_chars)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Identical rows are deduplicated to one. Texts without words form a single group.
    """
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards.

    A document sampled twice yields two identical rows. Null is treated as a separate source.
    """
    return training_mix(docs).documents(with_places=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each segment.

    A null or empty text produces only the end-of-sequence token.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
