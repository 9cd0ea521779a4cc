"""Queries that run the corpus operators with production settings.

Each query takes a Spark session and a data directory containing ``documents.parquet`` and
``embeddings.parquet``. Where an operator produces texts or token ids, its query reports their
checksums so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.embedding_dedup import embedding_components
from closebell.llm.frames import scratch_folder
from closebell.llm.language import identify_languages, train_language_model
from closebell.llm.line_dedup import drop_repeated_lines
from closebell.llm.mixing import Mix, MixRules, cyclic_weights
from closebell.llm.neighbours import nearest_neighbours
from closebell.llm.packing import pack_sequences
from closebell.llm.passages import drop_repeated_passages
from closebell.llm.sharding import shard_by_bytes
from closebell.llm.simhash import simhash_components
from closebell.llm.token_files import read_token_files, write_token_files
from closebell.llm.tokenizer import vocabulary_file


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the corpus and predict the language of every document."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 5 = 0 AS held_out"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "size(lang_shares) AS n_languages"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents and report counts and checksums."""
    return drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back and checksum each document."""
    output_dir = scratch_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    write_token_files(docs, output_dir, vocabulary_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4096-token sequences and report the position of each document chunk."""
    return packed_pieces(read_documents(spark, data_dir))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per chunk, with a checksum of its packed token ids."""
    sequences = pack_sequences(docs, vocabulary_file("word_bpe_49k.json"), end_id=2)
    return sequences.select("sequence_id", "ids", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def lattice_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9 and keep one embedding from each."""
    return embedding_components(read_embeddings(spark, data_dir))


def chained_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in earlier documents and report their sources."""
    cleaned = drop_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "removed_words",
        "size(passages) AS n_passages",
        "array_distinct(passages.source_doc_id) AS source_doc_ids",
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and report the words sampled from each document."""
    return training_mix(
        read_documents(spark, data_dir).select("doc_id", "text", "source")
    ).ledger()


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix with a 150% word budget, cyclic source weights 3, 1, 2 and at most two passes."""
    return Mix(docs, cyclic_weights(3, 1, 2), MixRules(budget=1.5, max_passes=2))


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    return nearest_neighbours(
        read_embeddings(spark, data_dir), F.col("vec_id") % 20 == 0
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at SimHash Hamming distance <= 3."""
    return simhash_components(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def histogram_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into eight byte-balanced shards and report each document's assignment."""
    return shard_by_bytes(
        read_documents(spark, data_dir).select("doc_id", "text"), 8
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
