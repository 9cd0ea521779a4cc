"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Join sampled word k-mers (*seeds*) to their first occurrence in the corpus, so the match count
   is linear rather than quadratic in the number of copies. Where a seed's context varies, also
   join on full word runs so that no exact duplicate is missed.
2. Chain the matches for each document-source pair (see :mod:`closebell.llm.chaining`).
3. Extract only the source excerpts that the chains reference.
4. Align each document with its excerpts, widening them while an alignment reaches their boundary.
5. Search the remaining words exhaustively (see :mod:`closebell.llm.edited_passages`), then repeat
   steps 2 to 4 on the resulting seeds to merge the fragments of long passages.

Every collected list belongs to one document and is bounded by its length, and frequent seeds do
not cause task skew (see :mod:`closebell.llm.first_holders`). Intermediate data is deleted as soon
as no later step needs it.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from closebell.llm.chaining import (
    Alignment,
    Match,
    align_chain,
    collinear_chains,
    merge_seeds,
)
from closebell.llm.edited_passages import edited_passages
from closebell.llm.first_holders import BUNDLES, bundle_seeds, match_first_occurrences
from closebell.llm.frames import (
    StoreFn,
    nest_columns,
    interim,
    unnest_columns,
    stored,
    with_texts,
)
from closebell.llm.memory import limit_arrow_batch_size
from closebell.llm.passage_rules import PassageRules
from closebell.llm.ragged import Ragged, offsets_of, iter_records
from closebell.llm.seeds import sample_seeds, extract_runs

# The version distinguishes different texts that share a doc_id.
_IDENTITY = ("bigint(doc_id) AS doc_id", "hash(text) AS version")
_DOCUMENT = {"doc_id": pa.int64(), "version": pa.int32()}
_KEY = list(_DOCUMENT)
_REQUEST = _DOCUMENT | {"chain": pa.binary()}
_REQUESTS = pa.schema(_DOCUMENT | {"requests": pa.list_(pa.struct(_REQUEST))})
_SOURCE = {"source_id": pa.int64(), "source_version": pa.int32()}
_EXCERPTS = pa.schema(
    _REQUEST
    | _SOURCE
    | {"first": pa.int32(), "words": pa.binary(), "goes_on": pa.bool_()}
)
_PASSAGE = pa.struct(dict.fromkeys(("source_doc_id", *Alignment._fields), pa.int64()))
_UNFINISHED = pa.struct(_SOURCE | {"chain": pa.binary()})
_ALIGNED = pa.struct(
    {"passages": pa.list_(_PASSAGE), "unfinished": pa.list_(_UNFINISHED)}
)
_CLEANED = pa.struct(
    {"text": pa.binary(), "removed": pa.int64(), "passages": pa.list_(_PASSAGE)}
)
_EXCERPT_BYTES_PER_BATCH = 4 * 1024 * 1024
_MARGIN_GROWTH_FACTOR = 8


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Every row is returned
    with its remaining ``text``, ``removed_words`` and ``passages``. Each passage records its
    ``source_doc_id``, the word ranges ``start`` to ``end`` and ``source_start`` to ``source_end``
    in the original texts, and the ``edits`` between them. All exact duplicates of at least
    ``min_words`` words are removed, barring 64-bit hash collisions. The near-duplicate search
    looks up every unedited run of ``rules.seed_length`` words not covered by another passage in
    all earlier documents that contain it, comparing words by 31 bits of their hashes.

    Null, empty and short texts are unchanged. Rows with a null id are excluded from matching. Rows
    that share an id are not compared with each other, so repeats within a document are preserved
    and duplicate rows get identical results. Empty input produces empty output.
    """
    passages_df = _find_passages(
        docs.selectExpr(*_IDENTITY, "text").where("doc_id IS NOT NULL"), rules
    )

    @F.arrow_udf(from_arrow_type(_CLEANED))
    def clean_texts(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), iter_records(passages))
        cleaned = (
            _remove_passages(text.as_py(), doc_passages) for text, doc_passages in rows
        )
        return pa.array(cleaned, _CLEANED, size=len(texts))

    return unnest_columns(
        nest_columns(docs, *map(F.expr, _IDENTITY))
        .join(passages_df, _KEY, "left")
        .withColumn(
            "cut",
            clean_texts(F.expr("IF(passages IS NULL, NULL, row.text)"), "passages"),
        ),
        text=F.expr("nvl(string(cut.text), row.text)"),
        removed_words=F.expr("nvl(cut.removed, 0)"),
        passages=F.expr("nvl(cut.passages, array())"),
    )


def _find_passages(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the duplicate ``passages`` per affected document. Only the result stays on disk."""
    with limit_arrow_batch_size(texts.sparkSession), interim() as store:
        if not texts.groupBy("doc_id").count().where("count > 1").isEmpty():
            texts = store(texts.distinct(), "texts")
        with interim() as store_temp:
            matches = _find_seed_matches(texts, rules, store_temp)
            requests = store(_chain_matches(matches, rules), "requests")
        sampled = _align_requests(texts, requests, rules, store)
        edited = edited_passages(
            texts, store(_group_by_document(sampled), "passages"), rules, store
        )
        matches = edited.groupBy(*_SOURCE, *_KEY).agg(
            F.expr(
                f"flatten(collect_set(array(here, there, {rules.seed_length}))) AS matches"
            )
        )
        requests = store(_chain_matches(matches, rules), "requests")
        merged = _align_requests(
            _select_referenced_texts(texts, requests, store), requests, rules, store
        )
        fragments = edited.withColumnRenamed("source_id", "source_doc_id").select(
            sampled.columns
        )
        return stored(
            _group_by_document(sampled.union(fragments).union(merged)), "passages"
        )


def _find_seed_matches(
    texts: DataFrame, rules: PassageRules, store: StoreFn
) -> DataFrame:
    """Match seeds to their first occurrence and collect ``matches`` per document-source pair.

    A duplicate run falls within a context of the same seed in both documents. Either the later
    context occurs earlier and matches in full, or the contexts differ and both emit the run as a
    seed.
    """

    def sample_seed_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shapes = rules.short_seeds, rules.long_seeds
        return bundle_seeds(
            seeds for batch in batches for seeds in sample_seeds(batch, shapes)
        )

    def extract_run_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return bundle_seeds(
            runs for batch in batches for runs in extract_runs(batch, rules.min_words)
        )

    seed_matches = match_first_occurrences(
        texts.mapInArrow(sample_seed_bundles, BUNDLES), rules.min_words, store
    )
    unresolved = with_texts(
        texts, seed_matches.where("source_id IS NULL").select(*_KEY, "starts"), _KEY
    )
    run_matches = match_first_occurrences(
        unresolved.mapInArrow(extract_run_bundles, BUNDLES), rules.min_words, store
    )
    return (
        seed_matches.union(run_matches)
        .where("source_id IS NOT NULL")
        .groupBy(*_SOURCE, *_KEY)
        .agg(F.expr("flatten(collect_list(matches)) AS matches"))
    )


def _select_referenced_texts(
    texts: DataFrame, requests: DataFrame, store: StoreFn
) -> DataFrame:
    """Materialize the requests' source and target texts so later passes avoid a full scan."""
    doc_ids = requests.selectExpr(
        "explode(array_append(requests.doc_id, doc_id)) AS doc_id"
    )
    return store(
        with_texts(texts, store(doc_ids.distinct(), "texts"), ["doc_id"]), "texts"
    )


def _group_by_document(passages: DataFrame) -> DataFrame:
    passages_agg = F.collect_set(F.struct(*(field.name for field in _PASSAGE))).alias(
        "passages"
    )
    return passages.groupBy(*_KEY).agg(passages_agg)


def _align_requests(
    texts: DataFrame, requests: DataFrame, rules: PassageRules, store: StoreFn
) -> DataFrame:
    """Align the requested chains and return one row per duplicate passage."""

    @F.arrow_udf(from_arrow_type(_ALIGNED))
    def align_texts(texts: pa.Array, excerpts: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), iter_records(excerpts))
        aligned = (
            _align(text.as_py(), doc_excerpts, rules) for text, doc_excerpts in rows
        )
        return pa.array(aligned, _ALIGNED, size=len(texts))

    excerpt_expr = "struct(source_id, first, chain, words, source_version, goes_on)"
    margin, passage_dfs = rules.margin, []
    while not passage_dfs or not requests.isEmpty():
        if len(passage_dfs) == 1:
            texts = _select_referenced_texts(texts, requests, store)
        excerpts = (
            _extract_excerpts(with_texts(texts, requests, _KEY), margin)
            .groupBy(*_KEY)
            .agg(F.expr(f"array_sort(collect_set({excerpt_expr})) AS excerpts"))
        )
        with interim() as store_temp:
            joined = with_texts(texts, store_temp(excerpts, "excerpts"), _KEY)
            alignment_col = align_texts("text", "excerpts").alias("own")
            aligned = store(joined.select(*_KEY, alignment_col), "passages")
        passage_dfs.append(aligned.select(*_KEY, F.inline("own.passages")))
        requests = aligned.select(*_KEY, F.inline("own.unfinished")).selectExpr(
            "array(struct(doc_id, version, chain)) AS requests",
            "source_id AS doc_id",
            "source_version AS version",
        )
        margin = _MARGIN_GROWTH_FACTOR * max(margin, 1)
    return reduce(DataFrame.union, passage_dfs)


def _chain_matches(pairs: DataFrame, rules: PassageRules) -> DataFrame:
    """Chain each pair's matches, returning one row of excerpt ``requests`` per source and batch."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *key_columns, matches = batch.columns
            seeds = Ragged(
                matches.flatten().to_numpy(), offsets_of(matches.value_lengths())
            )
            requests_by_source = defaultdict(list)
            for *source_key, doc_id, version, pair_seeds in zip(
                *(column.tolist() for column in key_columns), seeds
            ):
                merged = merge_seeds(pair_seeds.reshape(-1, 3).tolist())
                for chain in collinear_chains(merged, rules.gap_cost):
                    requests_by_source[*source_key].append(
                        (doc_id, version, np.array(chain, "<i4").tobytes())
                    )
            rows = [
                (*source_key, requests)
                for source_key, requests in requests_by_source.items()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_REQUESTS)))

    return pairs.sortWithinPartitions("source_id").mapInArrow(
        build_requests, from_arrow_schema(_REQUESTS)
    )


def _decode_chain(chain: bytes, source_offset: int = 0) -> list[Match]:
    rows = struct.iter_unpack("<3i", chain)
    return [
        Match(start, source_start - source_offset, length)
        for start, source_start, length in rows
    ]


def _extract_excerpts(sources: DataFrame, margin: int) -> DataFrame:
    """Extract the source ``words`` around each requested chain, starting at word ``first``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            keys = zip(batch["doc_id"].tolist(), batch["version"].tolist())
            for key, text, requests in zip(
                keys, texts, iter_records(batch["requests"])
            ):
                source = dict(zip(_SOURCE, key))
                words = text.as_py().lower().split()
                for request in requests:
                    chain = _decode_chain(request["chain"])
                    start = max(chain[0].source_start - margin, 0)
                    stop = chain[-1].source_end + margin
                    excerpt = b" ".join(words[start:stop])
                    has_more = stop < len(words)
                    rows.append(
                        dict(
                            request | source,
                            first=start,
                            words=excerpt,
                            goes_on=has_more,
                        )
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(excerpt)
                    ) >= _EXCERPT_BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _EXCERPTS)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _EXCERPTS)

    return sources.mapInArrow(extract_batches, from_arrow_schema(_EXCERPTS))


def _align(text: bytes, excerpts: list[dict], rules: PassageRules) -> tuple[list, list]:
    """Return a text's duplicate passages and the chains that need a longer excerpt to align."""
    words = text.lower().split()
    is_removed = np.zeros(len(words), bool)
    passages = []
    unfinished = []
    chains = [
        (_decode_chain(excerpt["chain"], excerpt["first"]), excerpt)
        for excerpt in excerpts
    ]
    for chain, excerpt in sorted(
        chains, key=lambda pair: pair[0][0].start - pair[0][-1].end
    ):
        if is_removed[
            max(chain[0].start - rules.margin, 0) : chain[-1].end + rules.margin
        ].all():
            continue
        source_words, offset = excerpt["words"].split(), excerpt["first"]
        alignments = list(
            align_chain(
                words, source_words, chain, rules.min_identity, rules.max_gap_edits
            )
        )
        edge_distances = [alignment.source_start for alignment in alignments if offset]
        edge_distances += [
            len(source_words) - alignment.source_end
            for alignment in alignments
            if excerpt["goes_on"]
        ]
        if edge_distances and min(edge_distances) <= rules.max_gap_edits:
            unfinished.append(
                (excerpt["source_id"], excerpt["source_version"], excerpt["chain"])
            )
        for start, end, source_start, source_end, edits in alignments:
            if end - start >= rules.min_words and not is_removed[start:end].all():
                is_removed[start:end] = True
                source_span = (offset + source_start, offset + source_end)
                passages.append((excerpt["source_id"], start, end, *source_span, edits))
    return passages, unfinished


def _remove_passages(text: bytes | None, passages: list[dict] | None) -> tuple | None:
    """Return the cleaned text, removed word count and covering passages, or None if no passages."""
    if not passages:
        return None
    is_removed = np.zeros(len(text.split()), bool)
    passages = _find_minimal_cover(passages)
    for passage in passages:
        is_removed[passage["start"] : passage["end"]] = True
    return _remove_words(text, is_removed), int(is_removed.sum()), passages


def _find_minimal_cover(passages: list[dict]) -> list[dict]:
    """Return the smallest subset of passages that covers the same words, ordered by position."""
    selected, next_to_cover = [], -1
    for passage in sorted(
        passages, key=lambda p: (p["start"], -p["end"], p["edits"], *p.values())
    ):
        covered_end = selected[-1]["end"] if selected else 0
        if passage["end"] > covered_end:
            if passage["start"] <= next_to_cover:
                selected.pop()
            else:
                next_to_cover = max(covered_end, passage["start"])
            selected.append(passage)
    return selected


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove the flagged words and their trailing whitespace."""
    indent = text[: len(text) - len(text.lstrip())]
    if is_removed.all():
        return indent
    return indent + b"".join(
        compress(re.findall(rb"\S+\s*", text), (~is_removed).tolist())
    )
