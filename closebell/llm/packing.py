"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition streams its documents through a fixed number of open windows (bins), so memory use is
independent of partition size and no text is shuffled. Only windows still open at the end are
shuffled: they are repacked a few partitions at a time until one group remains. See Csirik and
Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.frames import stored
from closebell.llm.memory import release_free_pages, limit_arrow_batch_size
from closebell.llm.tokenizer import ID_TYPE, SharedTokenizer

_ID_BYTES = ID_TYPE.itemsize
_PLACEMENT = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOWS = pa.schema(
    {
        "part": pa.int64(),
        "number": pa.int64(),
        "is_open": pa.bool_(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PLACEMENT, pa.int64()))),
        "ids": pa.binary(),
    }
)
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PackingRules:
    """Configuration for sequence length, open windows per task, merge fan-in and padding."""

    max_tokens: int = 4096
    open_windows: int = 64
    merge_fan_in: int = 16
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or self.open_windows < 1 or self.merge_fan_in < 2:
            raise ValueError(
                "packing needs a positive length, a window and a fan-in of two"
            )


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class Window:
    """A bin holding the pieces of one sequence. It accepts more pieces while it is open."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_open: bool = True


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack the token ids into sequences.

    Only documents longer than a sequence are split, into full sequences plus a remainder. Returns
    one row per sequence: a unique ``sequence_id``, ``n_tokens`` before padding, ``ids`` as
    little-endian unsigned 32-bit integers, and the ordered ``pieces``, each with ``doc_id``,
    ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence. Sequences
    are padded to full length unless their token count is a power of two.

    Null or empty text produces only the end id. All rows are packed, including those with null or
    duplicate ids. Which documents share a sequence depends on input partitioning and order. Empty
    input produces no sequences. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_ids, documents in tokenizer.encode(batch, end_id):
                for doc_id, ids in zip(doc_ids.to_pylist(), documents):
                    for start in range(0, len(ids), rules.max_tokens):
                        chunk = ids[start : start + rules.max_tokens]
                        yield Piece(
                            doc_id, start, len(chunk), len(ids), chunk.tobytes()
                        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(
            TaskContext.get().partitionId(), tokenize_and_split(batches), rules
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    with limit_arrow_batch_size(docs.sparkSession):
        windows = stored(texts.mapInArrow(pack, from_arrow_schema(_WINDOWS)), "windows")
    max_partition_id = windows.agg(F.max("part")).first()[0] or 0
    levels = []
    while not levels or max_partition_id:
        levels.append(windows.where("NOT is_open"))
        windows = stored(
            _repack_open_windows(windows.where("is_open"), rules), "windows"
        )
        max_partition_id //= rules.merge_fan_in
    sequences = (
        _finalize_sequences(rows, level, rules)
        for level, rows in enumerate([*levels, windows])
    )
    return reduce(DataFrame.unionByName, sequences)


def best_fit(pieces: Iterable[Piece], rules: PackingRules) -> Iterator[Window]:
    """Add each piece to the best-fitting open window, or to a new window if none fits.

    A window closes when it is full, and the fullest is evicted to stay within the open window
    limit. Yields windows as they close, followed by those still open.
    """
    windows: list[Window] = []
    free_space = attrgetter("room")
    for piece in pieces:
        best_idx = bisect_left(windows, piece.length, key=free_space)
        window = (
            windows.pop(best_idx)
            if best_idx < len(windows)
            else Window(rules.max_tokens)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if not window.room or len(windows) == rules.open_windows:
            fullest = windows.pop(0) if window.room else window
            fullest.is_open = False
            yield fullest
        if window.is_open:
            insort(windows, window, key=free_space)
    yield from windows


def _pack_partition(
    partition_id: int, pieces: Iterable[Piece], rules: PackingRules
) -> Iterator[pa.RecordBatch]:
    rows = (
        _window_to_row(partition_id, i, window)
        for i, window in enumerate(best_fit(pieces, rules))
    )
    while batch_rows := list(islice(rows, _IDS_PER_BATCH // rules.max_tokens + 1)):
        yield pa.RecordBatch.from_pylist(batch_rows, _WINDOWS)


def _window_to_row(partition_id: int, window_idx: int, window: Window) -> dict:
    offsets = list(accumulate((piece.length for piece in window.pieces), initial=0))
    return {
        "part": partition_id,
        "number": window_idx,
        "is_open": window.is_open,
        "n_tokens": offsets[-1],
        "pieces": [
            (*piece[:-1], offset) for piece, offset in zip(window.pieces, offsets)
        ],
        "ids": b"".join(piece.ids for piece in window.pieces),
    }


def _repack_open_windows(open_windows: DataFrame, rules: PackingRules) -> DataFrame:
    """Repack the open windows of adjacent partitions using best-fit decreasing."""

    def merge(windows: pa.Table) -> pa.Table:
        # The worker has just freed its tokenizer and word cache, so release that memory.
        release_free_pages()
        pieces = []
        for window in windows.sort_by(
            [("part", "ascending"), ("number", "ascending")]
        ).to_pylist():
            for placement in window["pieces"]:
                byte_offset = placement.pop("offset") * _ID_BYTES
                ids = window["ids"][
                    byte_offset : byte_offset + placement["length"] * _ID_BYTES
                ]
                pieces.append(Piece(**placement, ids=ids))
        pieces.sort(key=attrgetter("length"), reverse=True)
        return pa.Table.from_batches(
            _pack_partition(windows["group"][0].as_py(), pieces, rules), _WINDOWS
        )

    groups = open_windows.selectExpr(
        "*", f"part DIV {rules.merge_fan_in} AS group"
    ).groupBy("group")
    return groups.applyInArrow(merge, from_arrow_schema(_WINDOWS))


def _finalize_sequences(
    windows: DataFrame, level: int, rules: PackingRules
) -> DataFrame:
    pad_hex = rules.pad_id.to_bytes(_ID_BYTES, "little").hex()
    padded_sql = f"rpad(ids, {rules.max_tokens * _ID_BYTES}, X'{pad_hex}')"
    return windows.selectExpr(
        f"{level << 56}L + shiftleft(part, 32) + number AS sequence_id",
        "n_tokens",
        f"IF(bit_count(n_tokens) = 1, ids, {padded_sql}) AS ids",
        "pieces",
    )
