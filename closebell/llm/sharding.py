"""Partition documents into shards of equal byte size using histogram sort.

Splitters are computed from keys and sizes alone: each pass counts the exact bytes below a set of
probe keys, and only intervals with an unresolved splitter are refined. The documents themselves
are then shuffled once. See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm"
(1993).
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.frames import nest_columns, unnest_columns, stored
from closebell.operators.materialize import materialize

# The sort key is a text hash followed by a row id hash, so duplicate texts sort together.
_TEXT_BITS, _ID_BITS = 40, 20
_MAX_BITS_PER_PASS = 10
_PROBES_PER_PASS = 1 << 16


class Boundary(NamedTuple):
    """A sort key with the exact cumulative byte and row counts below it."""

    key: int
    bytes: int
    rows: int


class SplitTarget(NamedTuple):
    """The target cumulative ``bytes`` below a splitter, with a tolerance of ``slack`` bytes."""

    bytes: float
    slack: float


class _Interval(NamedTuple):
    low: Boundary
    high: Boundary
    is_one_key: bool


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.005,
    part_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a contiguous zero-based ``slot`` within the shard.

    ``size`` is the UTF-8 byte length of ``text`` (0 if null) plus 1. Each shard is within
    ``tolerance`` of the mean shard size, or as close as whole documents allow. Duplicate texts are
    adjacent and are split across shards only when needed for balance. Each shard is sorted in
    partitions of about ``part_bytes``, so it can be much larger than a single task could handle.

    Null ids are treated like any other id, and each duplicate row gets its own slot. The result
    depends only on ids and texts, unless rows that match on both must be split up; in that case
    all rows are first assigned unique ids and materialized. Small inputs may leave some shards
    empty, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = _add_sort_key(nest_columns(docs, F.expr("bigint(doc_id) AS id")))
    sizes = materialize(
        keyed_df.select("key", "size"), bytes=F.sum("size"), largest=F.max("size")
    )
    shard_bytes = (sizes.metrics["bytes"] or 0) / num_shards
    parts_per_shard = int(shard_bytes // part_bytes) + 1
    # Splitters within a shard only balance task sizes, so they can use a looser tolerance.
    targets = [
        SplitTarget(
            shard_bytes * i / parts_per_shard,
            (
                shard_bytes / parts_per_shard / 4
                if i % parts_per_shard
                else shard_bytes * tolerance / 2
            ),
        )
        for i in range(1, num_shards * parts_per_shard if shard_bytes else 0)
    ]
    splitters = find_splitters(sizes.frame, targets)
    exceeds_tolerance = (
        abs(splitter.bytes - target.bytes)
        > max(target.slack, sizes.metrics["largest"] / 2)
        for splitter, target in zip(splitters, targets)
    )
    if any(exceeds_tolerance):
        keyed_df = _add_sort_key(
            stored(
                nest_columns(docs, F.monotonically_increasing_id().alias("id")), "rows"
            )
        )
        splitters = find_splitters(
            materialize(keyed_df.select("key", "size")).frame, targets
        )
    lower_bounds = [Boundary(0, 0, 0), *sorted(splitters)]

    row_offsets = _array_literal([bound.rows for bound in lower_bounds])
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy("key", "row.doc_id", "row.text")
    )
    partition_id = F.col("part")
    shard_id = F.expr(f"int(part DIV {parts_per_shard})")
    start_keys = [bound.key for bound in lower_bounds]
    assigned_df = keyed_df.withColumn("part", _floor_index(start_keys, F.col("key")))
    return unnest_columns(
        assigned_df.repartitionById(len(lower_bounds), "part"),
        size=F.col("size"),
        shard=shard_id,
        slot=row_offsets[partition_id]
        - row_offsets[shard_id * parts_per_shard]
        + row_number
        - 1,
    )


def find_splitters(
    sizes_df: DataFrame, targets: Sequence[SplitTarget]
) -> list[Boundary]:
    """Find a boundary within each target's tolerance, falling back to the nearest boundary.

    ``sizes_df`` has a ``key`` and a positive ``size`` per row. Each pass collects one row per
    probe, so driver-side work scales with the number of targets rather than the number of rows.
    """
    splitters: dict[SplitTarget, Boundary] = {}
    unresolved = set(targets)
    active_starts = {Boundary(0, 0, 0)}
    shift = _TEXT_BITS + _ID_BITS
    while unresolved:
        bit_budget = (_PROBES_PER_PASS // len(active_starts)).bit_length() - 1
        # Try all boundaries between distinct texts before splitting a group of duplicates.
        remaining_bits = shift - _ID_BITS if shift > _ID_BITS else shift
        next_shift = shift - min(max(bit_budget, 1), _MAX_BITS_PER_PASS, remaining_bits)
        intervals = _histogram(sizes_df, active_starts, shift, next_shift)
        byte_offsets = [interval.low.bytes for interval in intervals]
        active_starts, shift = set(), next_shift
        for target in unresolved:
            low, high, is_one_key = intervals[
                bisect_right(byte_offsets, target.bytes) - 1
            ]
            nearest = (
                low if target.bytes - low.bytes <= high.bytes - target.bytes else high
            )
            if is_one_key or abs(nearest.bytes - target.bytes) <= target.slack:
                splitters[target] = nearest
            else:
                active_starts.add(low)
        unresolved -= splitters.keys()
    return [splitters[target] for target in targets]


def _add_sort_key(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "row",
        f"shiftleft(shiftrightunsigned(xxhash64(row.text), {64 - _TEXT_BITS}), {_ID_BITS})"
        f" | shiftrightunsigned(xxhash64(id), {64 - _ID_BITS}) AS key",
        "coalesce(octet_length(row.text), 0) + 1L AS size",
    )


def _histogram(
    sizes_df: DataFrame, starts: set[Boundary], shift: int, next_shift: int
) -> list[_Interval]:
    """Split the ``2^shift`` keys from each start into bins of ``2^next_shift``, omitting empty bins."""
    boundary_by_prefix = {start.key >> shift: start for start in starts}
    prefixes = sorted(boundary_by_prefix)
    prefix = F.shiftright("key", shift)
    histogram_df = (
        sizes_df.filter(
            _array_literal(prefixes)[_floor_index(prefixes, prefix)] == prefix
        )
        .groupBy(F.shiftright("key", next_shift))
        .agg(F.sum("size"), F.count("*"), F.min("key") == F.max("key"))
    )
    intervals = []
    for probe, num_bytes, num_rows, is_one_key in sorted(histogram_df.collect()):
        parent = probe >> (shift - next_shift)
        low = boundary_by_prefix[parent]._replace(key=probe << next_shift)
        boundary_by_prefix[parent] = Boundary(
            (probe + 1) << next_shift, low.bytes + num_bytes, low.rows + num_rows
        )
        intervals.append(_Interval(low, boundary_by_prefix[parent], is_one_key))
    return intervals


def _array_literal(values: list[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _floor_index(sorted_values: list[int], value: Column) -> Column:
    """Binary search for the index of the last element <= ``value``, or 0 if there is none."""
    elements = _array_literal(sorted_values)
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(sorted_values).bit_length())))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(elements, index + step) <= value, index + step
        ).otherwise(index),
    )
