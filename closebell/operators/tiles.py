"""Pairwise comparison within groups, split into tasks of bounded size.

A group is hash-partitioned into blocks, and each pair of blocks, a *tile*, is one unit of work.
The task compares its two blocks by matrix multiplication and emits only the matches. Non-matching
pairs are never materialized as rows, and a group of any size spreads evenly across the cluster.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.materialize import prepare_join_side

TILE_KEY = ("low_block", "high_block")
BLOCK_ROWS = 1024


class Tile(NamedTuple):
    """A tile's members sorted by ticker, each block's row indices, and a mask of pairs to compare."""

    members: pa.Table
    left: np.ndarray
    right: np.ndarray
    wanted: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Tile":
        """Build a tile from the rows that a task received for one tile key."""
        members = rows.sort_by("ticker").combine_chunks()
        block_ids = np.asarray(members["block"])
        low_block, high_block = (members[name][0].as_py() for name in TILE_KEY)
        left = np.flatnonzero(block_ids == low_block)
        right = np.flatnonzero(block_ids == high_block)
        return cls(
            members, left, right, (left[:, None] < right) | (low_block != high_block)
        )

    def pairs(self, match_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs set in a left-by-right mask, lower ticker first."""
        i, j = np.nonzero(match_mask)
        return np.minimum(self.left[i], self.right[j]), np.maximum(
            self.left[i], self.right[j]
        )

    def pair_tickers(self, match_mask: np.ndarray) -> dict[str, pa.ChunkedArray]:
        """Return the ``ticker_a`` and ``ticker_b`` columns for the pairs set in ``match_mask``."""
        a, b = self.pairs(match_mask)
        tickers = self.members["ticker"]
        return {"ticker_a": tickers.take(a), "ticker_b": tickers.take(b)}


def assign_tiles(
    members: DataFrame, group_cols: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Replicate each row once per tile it belongs to, adding ``block`` and the ``TILE_KEY`` columns."""
    oversized_groups = (
        members.groupBy(*group_cols)
        .agg(F.expr(f"ceil(count(*) / {block_rows}) AS blocks"))
        .filter("blocks > 1")
    )
    return (
        members.join(
            prepare_join_side(oversized_groups).frame, list(group_cols), "left"
        )
        .fillna(1, ["blocks"])
        .selectExpr(
            *members.columns,
            "pmod(xxhash64(ticker), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )
