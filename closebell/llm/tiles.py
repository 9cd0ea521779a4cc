"""Pairwise comparison of hash bucket members in tasks of bounded size.

An oversized bucket is hash-partitioned into blocks, and each pair of blocks (a *tile*) gets its
own shuffle key. A task compares a tile's two sides as matrices and emits results per member, so
pairs are never materialized as rows and a bucket of any size is distributed across the cluster.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.components import local_connected_components
from closebell.operators.materialize import prepare_join_side

NO_CLIQUE = -1

_TILE_KEY = ("bucket", "low_block", "high_block")
_ROWS_PER_BATCH = 8192

Columns = dict[str, np.ndarray]


class Tile(NamedTuple):
    """A tile's member columns and the row slices of its two sides, which may be identical."""

    members: Columns
    left: slice
    right: slice

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the member row indices of each unique pair selected by a left-by-right mask."""
        a, b = np.divmod(np.flatnonzero(mask), mask.shape[1])
        b += self.right.start
        return a[a < b], b[a < b]

    def forest(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the root node of each member's connected component for the given edges."""
        nodes = self.members["node"]
        return nodes[local_connected_components(len(nodes), src, dst)]


def compare_within_buckets(
    members: DataFrame,
    compare: Callable[[Tile], Columns | None],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``compare`` to tiles that together cover each pair in a bucket exactly once.

    ``members`` has ``bucket``, ``node``, ``clique`` and any numeric or vector columns. Members of
    a clique are already known to be connected, so tiles containing only that clique are skipped.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for result in filter(None, map(compare, _iter_tiles(batches))):
            buffer.append(result)
            buffered_rows += len(result["node"])
            if buffered_rows >= _ROWS_PER_BATCH:
                yield pa.record_batch(_concat_columns(buffer))
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.record_batch(_concat_columns(buffer))

    tiled = _replicate_to_tiles(members, block_rows).repartition(*_TILE_KEY)
    return tiled.sortWithinPartitions(*_TILE_KEY, "block").mapInArrow(
        compare_partition, schema
    )


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. Equal-length lists become matrix rows."""
    if isinstance(column, (pa.ListArray, pa.LargeListArray)):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy()


def _replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member to every tile of its block. ``core`` is the bucket's largest clique."""
    oversized_buckets = (
        members.groupBy("bucket", "clique")
        .agg(F.expr("count(*) AS n"))
        .groupBy("bucket")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(
                f"max(struct(n, clique)) FILTER (WHERE clique != {NO_CLIQUE}) AS largest"
            ),
        )
        .filter(f"n > {block_rows}")
        .selectExpr(
            "bucket",
            "largest.clique AS core",
            f"int(ceil(largest.n / {block_rows})) AS core_blocks",
            f"int(ceil((n - coalesce(largest.n, 0)) / {block_rows})) AS loose_blocks",
        )
    )
    in_core = "clique <=> core"
    core_block = "loose_blocks + pmod(hash(node), core_blocks)"
    return (
        members.join(prepare_join_side(oversized_buckets).frame, "bucket", "left")
        .fillna({"core_blocks": 0, "loose_blocks": 1})
        .filter("loose_blocks > 0")
        .selectExpr(
            *members.columns,
            f"IF({in_core}, {core_block}, pmod(hash(node), loose_blocks)) AS block",
            f"explode(sequence(0, loose_blocks + IF({in_core}, 0, core_blocks) - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for (_, low_block, high_block), runs in groupby(_iter_runs(batches), itemgetter(0)):
        members = _concat_columns([columns for _, columns in runs])
        blocks = members["block"]
        left = slice(0, blocks.searchsorted(low_block, "right"))
        right = slice(blocks.searchsorted(high_block), len(blocks))
        if len(blocks) > 1 and left.stop and right.start < right.stop:
            yield Tile(members, left, right)


def _iter_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], Columns]]:
    for batch in batches:
        columns = {name: to_numpy(batch[name]) for name in batch.column_names}
        keys = np.column_stack([columns[name] for name in _TILE_KEY])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
            yield keys[start].tolist(), {
                name: col[start:stop] for name, col in columns.items()
            }


def _concat_columns(chunks: list[Columns]) -> Columns:
    if len(chunks) == 1:
        return chunks[0]
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
