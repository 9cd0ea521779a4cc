"""Parquet tables with atomic commits.

Parquet files cannot be updated in place, and overwriting a directory while reading it loses data.
Each change is therefore written to its own directory and is visible once a commit file lists it::

    daily_bars/change=0000000001-replace-9f2c41d7/
    daily_bars/change=0000000002-append-03b7e6aa/
    daily_bars/change=0000000003-upsert-c81d90f2/
    daily_bars/_commits/0000000003

Tables are merge-on-read: the latest ``replace`` is combined with later changes using a union and
anti-joins. Write cost is proportional to the size of the change, and an interrupted job exposes no
partial data. Each version has exactly one commit file, so if two writers start from the same
version, only one succeeds.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebell.operators.bars import Tickers, filter_tickers
from closebell.operators.materialize import estimate_broadcast_bytes
from closebell.schemas import TableSchema
from closebell.session import get_max_broadcast_bytes
from closebell.sources.files import StoragePath

MAX_CHANGES = 16

_CLEAR = "clear"
_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"
_DROP = "drop"
_RESET_OPERATIONS = (_CLEAR, _REPLACE)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the table during a write."""


@dataclass(frozen=True)
class WriteResult:
    """The rows written by one change, read back from its files, and their count."""

    rows: DataFrame
    count: int


class _Change(NamedTuple):
    number: int
    kind: str
    name: str
    rows: int
    key_bytes: int


def create_empty_df(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.columns.items()
    )
    return spark.range(0, numPartitions=1).selectExpr(*columns)


class Table:
    """A merge-on-read Parquet table.

    Until it is first replaced, its base is ``origin`` if given, or the plain Parquet data at
    ``<path>.parquet``. Neither is copied or modified. Columns outside the schema are dropped on
    write, and columns missing from written rows are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: TableSchema,
        path: str,
        origin: "Table | None" = None,
    ) -> None:
        self.spark = spark
        self.layout = schema
        self.path = path
        self._origin = origin
        self._own_names: list[str] = []

    def exists(self) -> bool:
        """Return whether the table's base data exists."""
        return StoragePath(self.spark, self._base_folder()).exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.clear()

    def read(self, tickers: Tickers | None = None) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame.

        The ``tickers`` filter is applied to every scan before changes are merged. Files are sorted
        by key, so passing a list of tickers skips the Parquet pages that do not contain them.
        """
        base, changes = self._base_and_changes(self._live_changes())
        if isinstance(base, Table):
            df = base.read(tickers)
        else:
            df = _apply_ticker_filter(
                self.spark.read.schema(self.layout.ddl).parquet(base), tickers
            )
        if changes:
            df = df.withColumn("change", F.lit(0))
            if prior_changes := changes[:-1]:
                df = df.unionByName(self._added_by(prior_changes, tickers))
            # Rows from the latest change cannot have been superseded, so they skip the anti-joins.
            latest_df = self._added_by(changes[-1:], tickers)
            df = self._surviving(df, changes, tickers).unionByName(latest_df)
        return df.select(*self.layout.columns)

    def stored_columns(self) -> list[str]:
        """Return the columns physically present in the table's base files."""
        return self.spark.read.parquet(self._base_folder()).columns

    def clear(self) -> WriteResult:
        """Truncate the table, preserving its stored columns."""
        existing_columns = (
            self.stored_columns() if self.exists() else self.layout.columns
        )
        columns = [name for name in existing_columns if name in self.layout.columns]
        empty_df = create_empty_df(self.spark, self.layout).select(*columns)
        return self._commit(_CLEAR, empty_df, skip_empty=False)

    def replace(self, df: DataFrame, unless_empty: bool = False) -> WriteResult:
        """Overwrite the table with ``df``."""
        return self._commit(_REPLACE, df, skip_empty=unless_empty)

    def append(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> WriteResult:
        """Append ``df``. ``check`` validates the written rows and raises to abort the commit."""
        return self._commit(_APPEND, df, check=check)

    def upsert(self, df: DataFrame) -> WriteResult:
        """Insert rows, replacing any with matching keys. Keys in ``df`` must be unique."""
        return self._commit(_UPSERT, df)

    def drop_tickers(
        self, tickers_df: DataFrame, then_append: DataFrame | None = None
    ) -> None:
        """Delete all rows for the given tickers and append ``then_append`` in the same commit."""
        df = tickers_df.selectExpr("ticker", "TRUE AS dropped")
        if then_append is not None:
            df = then_append.unionByName(df, allowMissingColumns=True)
        self._commit(_DROP, df)

    def compact(self) -> WriteResult:
        """Rewrite the table in key order, so that reads need no joins and can skip files."""
        return self.replace(self.read().repartitionByRange(self.layout.key[0]))

    def has_room_for(self, key_bytes: int) -> bool:
        """Return whether an upsert with keys of this size would avoid triggering compaction."""
        return self._keys_fit(
            self._base_and_changes(self._live_changes())[1], key_bytes
        )

    def tidy(self, max_changes: int = MAX_CHANGES) -> None:
        """Compact as needed to keep reads fast. Every job and stream calls this after writing.

        If the pending keys are too large to broadcast, every read would shuffle the table, so it
        is fully compacted. Otherwise, once ``max_changes`` changes accumulate, a minor compaction
        merges them without rewriting the base.
        """
        active_changes = self._live_changes()
        _, changes = self._base_and_changes(active_changes)
        if not self._keys_fit(changes):
            self.compact()
        elif len(changes) >= max_changes:
            # Skip a change larger than all later ones combined, to limit write amplification.
            for _ in range(max_changes // 2):
                if changes[0].rows > sum(change.rows for change in changes[1:]):
                    changes = changes[1:]
            self._publish(active_changes[: -len(changes)], self._folded(changes))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while no job is running."""
        active_names = {change.name for change in self._live_changes()}
        change_paths = StoragePath(
            self.spark, f"{self.path}/change=*"
        ).matches_descending()
        return sorted(
            path for path in change_paths if path.rpartition("/")[2] not in active_names
        )

    def discard_own_superseded(self, keep: int = 2 * MAX_CHANGES) -> None:
        """Delete superseded directories written by this instance, except the latest ``keep``.

        Those are retained for in-flight readers.
        """
        if len(self._own_names) > keep:
            active_names = {change.name for change in self._live_changes()}
            superseded = [
                name for name in reversed(self._own_names) if name not in active_names
            ]
            for name in superseded[keep:]:
                self._discard(name)

    def _live_changes(self) -> list[_Change]:
        """Return the committed changes from the latest clear or replace onward, oldest first."""
        commit_paths = StoragePath(
            self.spark, f"{self.path}/_commits/[0-9]*"
        ).matches_descending()
        latest_path = next(commit_paths, None)
        entries = (
            json.loads(StoragePath(self.spark, latest_path).read_text())
            if latest_path
            else []
        )
        return [_Change(*fields) for fields in entries]

    def _base_and_changes(
        self, changes: list[_Change]
    ) -> tuple["str | Table", list[_Change]]:
        if changes and changes[0].kind in _RESET_OPERATIONS:
            return f"{self.path}/{changes[0].name}", changes[1:]
        return self._origin or f"{self.path}.parquet", changes

    def _base_folder(self) -> str:
        base, _ = self._base_and_changes(self._live_changes())
        return base._base_folder() if isinstance(base, Table) else base

    def _keys_fit(self, changes: Sequence[_Change], extra_bytes: int = 0) -> bool:
        key_bytes = extra_bytes + sum(change.key_bytes for change in changes)
        return key_bytes <= max(get_max_broadcast_bytes(self.spark), 0)

    def _scan(
        self, changes: Sequence[_Change], tickers: Tickers | None = None
    ) -> DataFrame:
        df = (
            self.spark.read.schema(f"{self.layout.ddl}, dropped boolean, change string")
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{change.name}" for change in changes))
            .withColumn("change", F.expr("int(substring_index(change, '-', 1))"))
        )
        return _apply_ticker_filter(df, tickers)

    def _added_by(
        self, changes: Sequence[_Change], tickers: Tickers | None = None
    ) -> DataFrame:
        return self._scan(changes, tickers).filter("dropped IS NULL").drop("dropped")

    def _surviving(
        self, df: DataFrame, changes: Sequence[_Change], tickers: Tickers | None = None
    ) -> DataFrame:
        """Filter out rows whose key was upserted or deleted by a later change in ``changes``."""
        for operation, key_cols in ((_UPSERT, self.layout.key), (_DROP, ["ticker"])):
            if op_changes := [change for change in changes if change.kind == operation]:
                keys_df = self._scan(op_changes, tickers).filter(
                    "dropped" if operation == _DROP else "TRUE"
                )
                keys_df = keys_df.selectExpr(
                    *(f"{name} AS newer_{name}" for name in (*key_cols, "change"))
                )
                key_condition = " AND ".join(
                    f"{name} = newer_{name}" for name in key_cols
                )
                df = df.join(
                    F.broadcast(keys_df) if self._keys_fit(op_changes) else keys_df,
                    F.expr(f"{key_condition} AND change < newer_change"),
                    "left_anti",
                )
        return df

    def _folded(self, changes: list[_Change]) -> list[_Change]:
        """Compact ``changes`` into one per operation, sharing a version, with deletes first."""
        compacted = []
        for operation in (_DROP, _UPSERT, _APPEND):
            if op_changes := [change for change in changes if change.kind == operation]:
                df = self._surviving(self._added_by(op_changes), changes)
                if operation == _DROP:
                    tombstones_df = (
                        self._scan(op_changes)
                        .filter("dropped")
                        .select("ticker", "dropped")
                    )
                    df = df.unionByName(
                        tombstones_df.distinct(), allowMissingColumns=True
                    )
                partitioned_df = df.repartitionByRange(self.layout.key[0])
                compacted.append(
                    self._write(changes[-1].number + 1, operation, partitioned_df)[0]
                )
        return compacted

    def _commit(
        self,
        operation: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        skip_empty: bool = True,
    ) -> WriteResult:
        changes = self._live_changes()
        # The first append or upsert after a clear is equivalent to a replace.
        if changes and changes[-1].kind == _CLEAR and operation in (_APPEND, _UPSERT):
            operation = _REPLACE
        new_change, result = self._write(
            changes[-1].number + 1 if changes else 1, operation, df, check
        )
        if skip_empty and not result.count:
            self._discard(new_change.name)
            return WriteResult(result.rows.limit(0), 0)
        self._publish([] if operation in _RESET_OPERATIONS else changes, [new_change])
        return result

    def _write(
        self, version: int, operation: str, df: DataFrame, check: Callable | None = None
    ) -> tuple[_Change, WriteResult]:
        name = f"change={version:010d}-{operation}-{uuid4().hex}"
        change_path = f"{self.path}/{name}"
        observation = Observation()
        df = df.drop(*set(df.columns) - {*self.layout.columns, "dropped"})
        key_cols = [column for column in self.layout.key if column in df.columns]
        if operation == _DROP:
            key_bytes_expr = estimate_broadcast_bytes(
                df.select("ticker"), where="dropped"
            ).alias("key_bytes")
        else:
            key_bytes_expr = estimate_broadcast_bytes(
                df.select(key_cols if operation == _UPSERT else [])
            ).alias("key_bytes")
        sorted_df = df.sortWithinPartitions(*key_cols) if key_cols else df
        writer = sorted_df.observe(
            observation, F.expr("count(*) AS count"), key_bytes_expr
        ).write
        self._own_names.append(name)
        try:
            writer.option("parquet.page.row.count.limit", self.layout.page_rows)
            writer.parquet(change_path, compression="zstd")
            row_count = observation.get["count"]
            key_bytes = observation.get["key_bytes"] or 0
            result = WriteResult(
                self.spark.read.schema(df.schema).parquet(change_path), row_count
            )
            if check and row_count:
                check(result.rows)
        except Exception:
            self._discard(name)
            raise
        return _Change(version, operation, name, row_count, key_bytes), result

    def _publish(
        self, retained_changes: list[_Change], new_changes: list[_Change]
    ) -> None:
        commit_file = StoragePath(
            self.spark, f"{self.path}/_commits/{new_changes[0].number:010d}"
        )
        if not commit_file.publish(json.dumps([*retained_changes, *new_changes])):
            for change in new_changes:
                self._discard(change.name)
            raise ConcurrentWriteError(
                f"{self.path} changed while {new_changes[0].name} was being written"
            )

    def _discard(self, name: str) -> None:
        self._own_names.remove(name)
        StoragePath(self.spark, f"{self.path}/{name}").remove()


def _apply_ticker_filter(df: DataFrame, tickers: Tickers | None) -> DataFrame:
    return df if tickers is None else filter_tickers(df, tickers)
