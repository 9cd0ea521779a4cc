"""Ragged arrays backed by two flat NumPy arrays, for vectorized batch processing within tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa


def offsets_of(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous or next value."""
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def iter_records(list_array: pa.Array) -> Iterator[list[dict]]:
    """Yield each list of structs as a list of dicts, converting column-wise for speed.

    Structs must be flat and have no null fields. Null lists are treated as empty.
    """
    structs = pa.RecordBatch.from_struct_array(list_array.flatten())
    field_names = structs.schema.names
    rows = zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in structs.columns)
    )
    for length in list_array.value_lengths().fill_null(0).to_numpy().tolist():
        yield [dict(zip(field_names, row)) for row in islice(rows, length)]


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build rows of UTF-8 bytes from an Arrow string column, treating nulls as empty."""
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(values or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_texts(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string column without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def slice(self, start: int, stop: int) -> "Ragged":
        """Return the rows in ``[start, stop)`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = offsets_of(lengths)
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return Ragged(self.values[positions], offsets)

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Return the concatenation of this array and ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def chunks(self, max_values: int) -> Iterator[tuple[int, "Ragged"]]:
        """Yield ``(start_row, chunk)`` pairs with at most ``max_values`` values per chunk.

        Rows are never split, so a row that exceeds the limit forms its own chunk.
        """
        start = 0
        while start < len(self):
            max_stop = (
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_values, "right"
                    )
                )
                - 1
            )
            stop = max(max_stop, start + 1)
            yield start, self.slice(start, stop)
            start = stop
