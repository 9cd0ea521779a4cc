"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.components import connected_components
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.session import get_max_broadcast_bytes, shared_folder
from closebell.sources.files import StoragePath

# Hashes and token ids gain little from dictionary encoding, and readers buffer a whole row group.
BULK_PARQUET = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_BYTES_PER_ID = 32

StoreFn = Callable[[DataFrame, str], DataFrame]


def nest_columns(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`nest_columns`; ``results`` replace columns of the same name or are appended."""
    row, remaining = F.col("row"), dict(results)
    columns = [
        remaining.pop(name.lower(), row[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *columns, *(result.alias(name) for name, result in remaining.items())
    )


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")
    )


def row_key(docs: DataFrame) -> Column:
    """Build a join key like :func:`document_key`, but hashed over every column."""
    row = F.struct("*")
    digest = F.xxhash64("text", F.to_json(row.dropFields("text")))
    return F.struct(F.col("doc_id").cast("long").alias("id"), digest.alias("digest"))


def with_texts(
    texts: DataFrame, target_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join texts to a materialised DataFrame.

    If its ids are small enough to broadcast, unmatched texts are filtered out before the shuffle.
    """
    if target_df.count() * _BROADCAST_BYTES_PER_ID <= get_max_broadcast_bytes(
        texts.sparkSession
    ):
        texts = texts.join(
            F.broadcast(target_df.select("doc_id")), "doc_id", "left_semi"
        )
    return texts.join(target_df, join_keys)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that lasts until the Spark application exits."""
    folder = f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"
    StoragePath(spark, folder).make_temporary_folder()
    return folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate a large DataFrame's lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, this allows column pruning. The write's shuffle files are not reused, so
    they are cleaned up as soon as it finishes.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def interim() -> Iterator[StoreFn]:
    """Yield a function like :func:`stored` whose files are deleted when the context exits."""
    with ExitStack() as cleanup:

        def store(df: DataFrame, purpose: str) -> DataFrame:
            folder = scratch_folder(df.sparkSession, purpose)
            cleanup.callback(StoragePath(df.sparkSession, folder).remove)
            return _write_and_reload(df, folder)

        yield store


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**BULK_PARQUET).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label ``nodes`` with their ``component`` and ``component_id``, dropping singletons.

    Each ``node`` represents ``copies`` duplicate rows whose minimum id is ``least_id``.
    ``component`` is the minimum node reachable through the two-column ``edges``, and
    ``component_id`` is the minimum id in that component.
    """
    grouped = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "node"))
    ).frame
    labels = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return grouped.join(prepare_join_side(labels).frame, "component")
