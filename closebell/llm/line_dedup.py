"""Line-level deduplication: keep long lines shared by many documents in only one of them."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import (
    nest_columns,
    document_key,
    unnest_columns,
    scratch_folder,
    stored,
)
from closebell.llm.line_index import LineIndex
from closebell.operators.materialize import prepare_join_side


@dataclass(frozen=True)
class LineRules:
    """Thresholds for classifying a line as boilerplate.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line is
    boilerplate if it has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents.
    """

    min_chars: int = 40
    min_documents: int = 5


def drop_repeated_lines(
    docs: DataFrame, rules: LineRules = LineRules(), batches: int = 4
) -> DataFrame:
    """Remove each boilerplate line from ``text``, except in the largest ``doc_id`` containing it.

    The corpus is loaded into a new :class:`LineIndex` in ``batches`` descending id ranges; the
    batch count does not affect the result. Returns every input row with ``n_lines`` (the original
    line count) and ``n_dropped``. Null or empty text counts as one empty line and is unchanged.
    Rows with the same id count as one document, and null ids sort lowest. Empty input returns an
    empty DataFrame.
    """
    lines = _hash_lines(docs, rules)
    index = LineIndex(
        docs.sparkSession, scratch_folder(docs.sparkSession, "line-index")
    )
    for batch_id, batch_filter in enumerate(_descending_id_ranges(lines, batches)):
        index.add(batch_id, lines.filter(batch_filter))
    return _remove_boilerplate(docs, lines, index.entries(), rules)


def drop_known_lines(
    batch: DataFrame, index: LineIndex, batch_id: int, rules: LineRules = LineRules()
) -> DataFrame:
    """Add a batch of new documents to a persistent index and deduplicate it against the index.

    Behaves like :func:`drop_repeated_lines`, except that a line first seen in an earlier batch
    keeps its owner. Replaying the latest ``batch_id`` is idempotent, so this is safe to use in
    ``foreachBatch``.
    """
    lines = _hash_lines(batch, rules)
    index.add(batch_id, lines)
    return _remove_boilerplate(batch, lines, index.look_up(lines), rules)


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Return the position and 128-bit hash of each normalized line of at least ``min_chars``."""
    normalized_line = F.translate("stripped", ascii_uppercase, ascii_lowercase)
    lines = (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(_split_lines()).alias("line_no", "line"))
        .withColumn("stripped", F.btrim("line", F.lit(whitespace)))
        .filter(F.length("stripped") >= rules.min_chars)
        .select(
            F.col("key.id").alias("doc_id"),
            "key.digest",
            "line_no",
            F.unhex(F.md5(normalized_line)).alias("line_hash"),
        )
    )
    return stored(lines, "lines")


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split ids into ranges with similar line counts, highest ids first."""
    quantiles = [i / batches for i in range(1, batches)]
    bounds = lines.approxQuantile("doc_id", quantiles, 0.01) if quantiles else []
    doc_id = F.col("doc_id")
    within_upper_bound = F.lit(True)
    predicates = []
    for bound in sorted({min(int(bound), 2**63 - 1) for bound in bounds}, reverse=True):
        predicates.append(within_upper_bound & (doc_id > bound))
        within_upper_bound = doc_id <= bound
    return [*predicates, within_upper_bound | doc_id.isNull()]


def _remove_boilerplate(
    docs: DataFrame, lines: DataFrame, entries: DataFrame, rules: LineRules
) -> DataFrame:
    boilerplate = entries.filter(F.col("documents") >= rules.min_documents)
    lines_to_drop = (
        lines.join(prepare_join_side(boilerplate.drop("documents")).frame, "line_hash")
        .filter("NOT doc_id <=> owner.id")
        .groupBy(F.expr("struct(doc_id AS id, digest) AS key"))
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    retained_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return unnest_columns(
        nest_columns(docs, document_key().alias("key"))
        .join(prepare_join_side(lines_to_drop).frame, "key", "left")
        .withColumn("text", F.col("row.text"))
        .withColumn("lines", _split_lines()),
        text=F.expr(f"IF(dropped IS NULL, text, array_join({retained_sql}, '\\n'))"),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )
