"""Match seeds to the first document that contains them, without creating a Spark row per seed.

Seeds from adjacent texts are stored in *bundles* of bounded size. Each bundle issues one lookup
request per distinct seed. Requests are shuffled by seed and responses are shuffled back by bundle,
both as small Arrow tables serialised into the binary ``parcel`` column. A seed that occurs in only
one bundle needs no response.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import StoreFn, interim
from closebell.llm.ragged import has_equal_neighbour, offsets_of, run_bounds

BUNDLES = "bundle long, seeds long, parcel binary"

_PAIR = ["source_id", "source_version", "doc_id", "version"]
_MATCHES = (
    "source_id long, source_version int, doc_id long, version int, matches array<int>, "
    "starts array<int>"
)
_SEEDS_PER_BUNDLE = 200_000
_SEEDS_PER_BUCKET = 400_000
_NO_CONTEXT = 0


class _Holders(NamedTuple):
    """Seed occurrences: a document and the seed's ``first`` and ``last`` start positions in it.

    ``context`` is one of the seed's contexts. ``is_contested`` marks seeds with multiple contexts.
    """

    seed: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray
    first: np.ndarray
    last: np.ndarray
    context: np.ndarray
    is_contested: np.ndarray

    @classmethod
    def of_table(cls, table: pa.Table) -> "_Holders":
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())

    def take(self, indices: np.ndarray) -> "_Holders":
        return _Holders(*(column.take(indices) for column in self))

    def followed_by(self, other: "_Holders") -> "_Holders":
        return _Holders(*map(np.concatenate, zip(self, other)))


def bundle_seeds(seeds: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack batches of ``SEEDS`` or ``SEEDS_IN_CONTEXT`` into rows with the ``BUNDLES`` schema."""
    remaining_capacity = 0
    for batch in filter(len, seeds):
        if remaining_capacity <= 0:
            bundle = hash((batch["doc_id"][0].as_py(), batch["version"][0].as_py()))
            remaining_capacity = _SEEDS_PER_BUNDLE
        remaining_capacity -= len(batch)
        yield pa.record_batch(
            dict(bundle=[bundle], seeds=[len(batch)], parcel=[_serialize_batch(batch)])
        )


def match_first_occurrences(bundles: DataFrame, run: int, store: StoreFn) -> DataFrame:
    """Return ``matches`` per document and source, for seeds that first occur in that source.

    A match is a triple of start, source start and length. Contexts are treated as additional seeds,
    and a seed repeated in a source is matched at its first and last positions. A pair can span
    several rows. Rows with a null source list ``starts`` instead: for seeds with multiple contexts,
    the start of every ``run``-word window within each context, in the first document containing it.
    """
    with interim() as store_temp:
        bundles = store_temp(bundles, "seeds")
        buckets = (bundles.agg(F.sum("seeds")).first()[0] or 0) // _SEEDS_PER_BUCKET + 1
        build_requests = partial(_build_lookup_requests, buckets=buckets)
        requests = bundles.mapInArrow(
            build_requests, "bucket long, bundle long, parcel binary"
        )
        responses = requests.groupBy("bucket").applyInArrow(
            _resolve_lookup_requests, "bundle long, parcel binary"
        )
        cogrouped = bundles.groupBy("bundle").cogroup(
            store_temp(responses, "seeds").groupBy("bundle")
        )
        matches = cogrouped.applyInArrow(
            lambda left, right: _build_matches(left, right, run), _MATCHES
        )
        return store(matches, "matches")


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(payloads: Iterable[pa.BinaryScalar]) -> list[pa.Table]:
    return [pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads]


def _serialize_by_destination(
    occurrences: _Holders, destinations: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the destination and serialised payload for each run of equal destinations."""
    bounds = run_bounds(destinations)
    batch = occurrences.to_batch()
    payloads = [
        _serialize_batch(batch[start:end]) for start, end in pairwise(bounds.tolist())
    ]
    return pa.array(destinations[bounds[:-1]], pa.int64()), pa.array(
        payloads, pa.binary()
    )


def _unpack_occurrences(
    payloads: Iterable[pa.BinaryScalar],
) -> tuple[_Holders, np.ndarray, np.ndarray]:
    """Return a bundle's seeds followed by contexts, their lengths, and each context's seed index."""
    seeds = pa.concat_tables(_deserialize_batches(payloads))
    seed, doc_id, version, start, length = (
        seeds[name].to_numpy()
        for name in ("seed", "doc_id", "version", "start", "length")
    )
    context = np.full(len(seed), _NO_CONTEXT)
    anchors = np.zeros(0, int)
    if "context" in seeds.column_names:
        seed_context, words_before, context_length = (
            seeds[name].fill_null(_NO_CONTEXT).to_numpy()
            for name in ("context", "words_before", "context_length")
        )
        anchors = np.flatnonzero(context_length)
        seed = np.append(seed, seed_context[anchors])
        context = np.append(seed_context, context[anchors])
        doc_id = np.append(doc_id, doc_id[anchors])
        version = np.append(version, version[anchors])
        start = np.append(start, start[anchors] - words_before[anchors])
        length = np.append(length, context_length[anchors])
    occurrences = _Holders(
        seed, doc_id, version, start, start, context, np.zeros(len(seed), bool)
    )
    return occurrences, length, anchors


def _find_first_occurrences(
    occurrences: _Holders,
) -> tuple[_Holders, np.ndarray, np.ndarray]:
    """Return repeated seeds' first occurrences, all their row indices, and each row's seed group."""
    order = np.argsort(occurrences.seed)
    rows = order[has_equal_neighbour(occurrences.seed[order])]
    repeated = occurrences.take(rows)
    bounds = run_bounds(repeated.seed)
    starts = bounds[:-1]
    groups = np.arange(len(bounds) - 1).repeat(np.diff(bounds))

    int32_max = np.iinfo(np.int32).max
    doc_id = np.minimum.reduceat(repeated.doc_id, starts)
    is_first = repeated.doc_id == doc_id[groups]
    version = np.minimum.reduceat(
        np.where(is_first, repeated.version, int32_max), starts
    )
    is_first &= repeated.version == version[groups]
    first = np.minimum.reduceat(np.where(is_first, repeated.first, int32_max), starts)
    last = np.maximum.reduceat(np.where(is_first, repeated.last, 0), starts)
    context = np.maximum.reduceat(repeated.context.view(np.uint64), starts).view(
        np.int64
    )
    context_differs = (repeated.context != _NO_CONTEXT) & (
        repeated.context != context[groups]
    )
    is_multi_context = np.logical_or.reduceat(
        repeated.is_contested | context_differs, starts
    )
    earliest = _Holders(
        repeated.seed[starts], doc_id, version, first, last, context, is_multi_context
    )
    return earliest, rows, groups


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each distinct seed in a bundle, as one payload per bucket."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bundle"].tolist(), batch["parcel"])
    )
    for bundle, bundle_rows in groupby(rows, itemgetter(0)):
        occurrences, _, _ = _unpack_occurrences(payload for _, payload in bundle_rows)
        earliest, repeated_rows, _ = _find_first_occurrences(occurrences)
        combined = occurrences.followed_by(earliest)
        distinct_rows = np.delete(np.arange(len(combined.seed)), repeated_rows)
        bucket_ids = (combined.seed[distinct_rows] % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids, payloads = _serialize_by_destination(
            combined.take(distinct_rows[order]), bucket_ids[order]
        )
        yield pa.record_batch(
            dict(bucket=bucket_ids, bundle=[bundle] * len(bucket_ids), parcel=payloads)
        )


def _resolve_lookup_requests(bucket: pa.Table) -> pa.Table:
    """Return the global first occurrence for each request whose seed was requested repeatedly."""
    requests = _deserialize_batches(bucket["parcel"])
    bundles = bucket["bundle"].to_numpy().repeat([len(table) for table in requests])
    earliest, rows, groups = _find_first_occurrences(
        _Holders.of_table(pa.concat_tables(requests))
    )
    order = np.argsort(rows)
    bundles, payloads = _serialize_by_destination(
        earliest.take(groups[order]), bundles[rows[order]]
    )
    return pa.table(dict(bundle=bundles, parcel=payloads))


def _build_matches(bundle: pa.Table, responses: pa.Table, run: int) -> pa.Table:
    """Build the output rows of :func:`match_first_occurrences` for one bundle."""
    occurrences, lengths, anchors = _unpack_occurrences(bundle["parcel"])
    if response_tables := _deserialize_batches(responses["parcel"]):
        occurrences = occurrences.followed_by(
            _Holders.of_table(pa.concat_tables(response_tables))
        )
    earliest, rows, groups = _find_first_occurrences(occurrences)
    is_duplicate, is_multi_context = np.zeros((2, len(occurrences.seed)), bool)
    is_duplicate[rows] = earliest.doc_id[groups] < occurrences.doc_id[rows]
    is_multi_context[rows] = earliest.is_contested[groups]

    duplicates = rows[is_duplicate[rows]]
    sources = earliest.take(groups[is_duplicate[rows]])
    repeated_in_source = np.flatnonzero(sources.first != sources.last)
    indices = np.append(np.arange(len(duplicates)), repeated_in_source)
    duplicates = duplicates[indices]
    source_pos = np.append(sources.first, sources.last[repeated_in_source])
    pairs = [sources.doc_id[indices], sources.version[indices]]
    pairs += [occurrences.doc_id[duplicates], occurrences.version[duplicates]]
    matches = _merged(
        pairs, occurrences.first[duplicates], source_pos, lengths[duplicates]
    )

    contexts = np.arange(len(lengths) - len(anchors), len(lengths))
    contexts = contexts[is_multi_context[anchors] & ~is_duplicate[contexts]]
    runs = _run_starts(occurrences.take(contexts), lengths[contexts] - run + 1)
    return pa.concat_tables([matches, runs], promote_options="default")


def _merged(
    pairs: list[np.ndarray],
    doc_pos: np.ndarray,
    source_pos: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    """Merge adjacent or overlapping matches on each diagonal and return one row per text pair."""
    order = np.lexsort((doc_pos, source_pos - doc_pos, *pairs))
    pairs, doc_pos, source_pos = (
        [column[order] for column in pairs],
        doc_pos[order],
        source_pos[order],
    )
    diagonals = run_bounds(source_pos - doc_pos, *pairs)
    # Offset the diagonals into disjoint ranges so a single running maximum covers them all.
    starts = (np.arange(len(diagonals) - 1) << 32).repeat(np.diff(diagonals)) + doc_pos
    ends = np.maximum.accumulate(starts + lengths[order])
    first_rows = np.flatnonzero(starts > np.append(-1, ends)[:-1])
    lengths = np.maximum.reduceat(ends, first_rows) - starts[first_rows]
    spans = np.column_stack(
        [doc_pos[first_rows], source_pos[first_rows], lengths]
    ).astype(np.int32)
    bounds = run_bounds(*(column[first_rows] for column in pairs))
    pair_keys = {
        name: column[first_rows[bounds[:-1]]] for name, column in zip(_PAIR, pairs)
    }
    return pa.table(
        pair_keys | {"matches": pa.ListArray.from_arrays(3 * bounds, spans.ravel())}
    )


def _run_starts(contexts: _Holders, counts: np.ndarray) -> pa.Table:
    """Return one row per text, listing the first ``counts`` positions of each of its contexts."""
    offsets = offsets_of(counts)
    bounds = run_bounds(contexts.doc_id, contexts.version)
    starts = (contexts.first - offsets[:-1]).repeat(counts) + np.arange(offsets[-1])
    starts_per_text = pa.ListArray.from_arrays(offsets[bounds], starts.astype(np.int32))
    texts = contexts.take(bounds[:-1])
    return pa.table(
        dict(doc_id=texts.doc_id, version=texts.version, starts=starts_per_text)
    )
