"""Filter out seeds that cannot match an earlier document before expanding them into rows.

Most short word n-grams occur in only one document, and one row per seed would be many times the
size of the texts. Instead, seeds are bucketed by the high half of their hash and shuffled as
lists of *tags* derived from the low half. Seeds with the same bucket and tag are treated as
equal, so collisions can only cause a few false positives.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.ragged import has_equal_neighbour, run_bounds

PARCELS = "bucket long, doc_ids binary, counts binary, entries binary"

_TEXT_BYTES_PER_BUCKET = 12 * 1024 * 1024
_SEEDS_PER_STEP = 500_000
_FREQUENT = 64


def bucket_count(text_bytes: int) -> int:
    """Return the number of buckets needed to bound the amount of text per bucket."""
    return text_bytes // _TEXT_BYTES_PER_BUCKET + 1


def seed_tags(seeds: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each hash, with the lowest bit cleared for the ``is_open`` flag."""
    return seeds.astype(np.int32) & ~1


def serialize_occurrences(
    places: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each occurrence's ``doc_id``, ``seed`` and ``is_open`` into ``PARCELS`` batches."""
    pending = []
    for batch in filter(len, places):
        pending.append(batch.select(["doc_id", "seed", "is_open"]))
        if sum(map(len, pending)) >= _SEEDS_PER_STEP:
            yield _serialize_by_bucket(pa.Table.from_batches(pending), buckets)
            pending = []
    if pending:
        yield _serialize_by_bucket(pa.Table.from_batches(pending), buckets)


def find_repeated_tags(packed: DataFrame) -> DataFrame:
    """Collect ``tags`` per ``doc_id`` for seeds with open occurrences past their first document."""
    candidates = packed.groupBy("bucket").applyInArrow(
        _filter_bucket, "doc_id long, tag int"
    )
    return (
        candidates.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("tag").alias("tags"))
    )


def _serialize_by_bucket(places: pa.Table, buckets: int) -> pa.RecordBatch:
    """Serialize seed occurrences into one row per bucket.

    To avoid skew, only the first occurrence and the last open occurrence of a frequent seed go to
    its hash bucket. All its occurrences also go to a negative bucket, which bypasses the filter.
    """
    doc_ids, seeds, is_open = (column.to_numpy() for column in places.columns)
    sorted_seeds = np.sort(seeds)
    frequent_seeds = np.unique(
        sorted_seeds[_FREQUENT:][sorted_seeds[_FREQUENT:] == sorted_seeds[:-_FREQUENT]]
    )
    is_frequent = pc.is_in(places["seed"], pa.array(frequent_seeds)).to_numpy()
    frequent_indices = np.flatnonzero(is_frequent)
    frequent_indices = frequent_indices[
        np.argsort(doc_ids[frequent_indices], kind="stable")
    ]
    for rows in (frequent_indices, frequent_indices[is_open[frequent_indices]][::-1]):
        is_frequent[rows[np.unique(seeds[rows], return_index=True)[1]]] = False

    bucketed_indices = np.flatnonzero(~is_frequent)
    bucket_ids = ((seeds[bucketed_indices] >> 32) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucketed_indices, bucket_ids = bucketed_indices[order], bucket_ids[order]
    indices_by_bucket = {
        int(bucket_ids[start]): bucketed_indices[start:stop]
        for start, stop in pairwise(run_bounds(bucket_ids))
    }
    if len(frequent_indices):
        indices_by_bucket[~abs(hash(int(doc_ids[0])))] = frequent_indices
    entries, rows = seed_tags(seeds) | is_open, []
    for bucket, indices in indices_by_bucket.items():
        bounds = run_bounds(doc_ids[indices])
        arrays = (
            doc_ids[indices[bounds[:-1]]],
            np.diff(bounds).astype(np.int32),
            entries[indices],
        )
        rows.append((bucket, *(values.tobytes() for values in arrays)))
    return pa.record_batch(
        [pa.array(column) for column in zip(*rows)], names=PARCELS.split()[::2]
    )


def _filter_bucket(bucket: pa.Table) -> pa.Table:
    doc_ids, counts, entries = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in (
            ("doc_ids", np.int64),
            ("counts", np.int32),
            ("entries", np.int32),
        )
    )
    sorted_keys = np.sort(
        (entries & ~1).astype(np.int64) << 32 | np.arange(len(entries))
    )
    if should_filter := bucket["bucket"][0].as_py() >= 0:
        sorted_keys = sorted_keys[has_equal_neighbour(sorted_keys >> 32)]
    tags = (sorted_keys >> 32).astype(np.int32)
    order = sorted_keys & 0xFFFFFFFF
    doc_ids = doc_ids.repeat(counts)[order]
    if should_filter:
        bounds = run_bounds(tags)
        open_ids = np.where(entries[order] & 1, doc_ids, np.iinfo(np.int64).min)
        min_doc_ids = np.minimum.reduceat(doc_ids, bounds[:-1])
        max_open_ids = np.maximum.reduceat(open_ids, bounds[:-1])
        is_candidate = (min_doc_ids < max_open_ids).repeat(np.diff(bounds))
        doc_ids = doc_ids[is_candidate]
        tags = tags[is_candidate]
    distinct_indices = run_bounds(doc_ids, tags)[:-1]
    return pa.table(
        {"doc_id": doc_ids[distinct_indices], "tag": tags[distinct_indices]}
    )
