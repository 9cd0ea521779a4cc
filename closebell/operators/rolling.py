"""Trailing sums and minimums over each ticker's bars.

Spark re-aggregates the whole sliding window frame for every row, so a 200-bar window costs 200
operations per bar. This module builds each window from lagged aggregates of shorter blocks
(5 bars, 25 bars, ...), which takes about 15. Unlike subtracting cumulative sums, this prevents one
very large value from causing precision loss in windows that do not contain it.

A ticker has at most one bar per day, so window partition size is bounded by the number of days.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKER_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"

_BLOCK_GROWTH_FACTOR = 5
_MAX_BLOCKS = 8
_NULL_SENTINEL = "double('-infinity')"


@dataclass(frozen=True)
class TrailingAggregate(ABC):
    """An aggregate of ``column`` over the last ``bars`` bars, null if any value is missing."""

    column: str
    bars: int

    @staticmethod
    @abstractmethod
    def of_array(array_expr: str) -> str:
        """Return SQL that aggregates one window whose values are given as an array."""

    @abstractmethod
    def of_blocks(self, window_size: int, size: int) -> str:
        """Return SQL that aggregates the last ``window_size`` bars from blocks up to ``size``."""

    @property
    def block_size(self) -> int:
        """The size, in bars, of the largest block used to build the window."""
        size = 1
        while self.bars > size * _MAX_BLOCKS:
            size *= _BLOCK_GROWTH_FACTOR
        return size

    def block(self, size: int) -> str:
        """Return the name of the column that aggregates the last ``size`` bars."""
        return (
            self.column if size == 1 else f"_{type(self).__name__}_{self.column}_{size}"
        )

    def _lagged(self, size: int, offset: int) -> str:
        return (
            f"lag({self.block(size)}, {offset}) OVER ({TICKER_WINDOW_SPEC})"
            if offset
            else self.block(size)
        )


class TrailingSum(TrailingAggregate):
    """A sum built from contiguous, non-overlapping blocks. Nulls propagate through addition."""

    @staticmethod
    def of_array(array_expr: str) -> str:
        return f"aggregate({array_expr}, -0D, (total, term) -> total + term)"

    def of_blocks(self, window_size: int, size: int) -> str:
        return " + ".join(self._terms(window_size, size))

    def _terms(self, window_size: int, size: int) -> Iterator[str]:
        offset = 0
        while offset < window_size:
            while offset + size > window_size:
                size //= _BLOCK_GROWTH_FACTOR
            yield self._lagged(size, offset)
            offset += size


class TrailingMinimum(TrailingAggregate):
    """A minimum built from blocks that may overlap.

    ``least`` skips nulls, so a sentinel value is used to propagate them.
    """

    @staticmethod
    def of_array(array_expr: str) -> str:
        min_expr = "CASE WHEN a <= b THEN a WHEN b < a THEN b END"
        return f"aggregate({array_expr}, double('infinity'), (a, b) -> {min_expr})"

    def of_blocks(self, window_size: int, size: int) -> str:
        offsets = [*range(0, window_size - size, size), window_size - size]
        if len(offsets) == 1:
            return self.block(size)
        block_exprs = ", ".join(
            f"nvl({self._lagged(size, offset)}, {_NULL_SENTINEL})" for offset in offsets
        )
        return f"nullif(least({block_exprs}), {_NULL_SENTINEL})"


def with_trailing_aggregates(
    bars: DataFrame, windows: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add one column per named window. All of them share one shuffle and one sort."""
    temp_columns: list[str] = []
    size = 1
    while pending_windows := [
        window for window in windows.values() if window.block_size > size
    ]:
        next_size = size * _BLOCK_GROWTH_FACTOR
        block_exprs = {
            window.block(next_size): window.of_blocks(next_size, size)
            for window in pending_windows
        }
        bars = bars.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in block_exprs.items())
        )
        temp_columns.extend(block_exprs)
        size = next_size
    columns = {
        name: F.expr(window.of_blocks(window.bars, window.block_size))
        for name, window in windows.items()
    }
    return bars.withColumns(columns).drop(*temp_columns)
