"""An incremental, LSM-style index of line hashes, stored as levels of sorted runs.

Each run is a Parquet directory, bucketed and sorted by hash. A new batch is shuffled into the same
buckets and sort-merge joined with the runs, so adding a batch does not shuffle the stored data.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.files import StoragePath

# Wrap the owner in a struct to distinguish an owner with a null id from no owner.
_ENTRY = "line_hash binary, owner struct<id: long>, documents long"
_RUN_FOLDER = re.compile(r".*/level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+")


class Run(NamedTuple):
    """A committed run covering batch ids ``first`` through ``last``."""

    path: str
    level: int
    first: int
    last: int
    buckets: int


class LineIndex:
    """Maps each line hash to its document count and its owner, assigned when it is first seen.

    Every ``fanout`` runs at one level are compacted into a single run at the next, so the run
    count is logarithmic in the batch count. Reopening a directory resumes from its committed runs.
    Superseded and incomplete runs are ignored but not deleted. Only one writer is supported.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        self.runs = self._live_runs()
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = self.runs[0].buckets if self.runs else shuffle_partitions

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Add a batch of (``line_hash``, ``doc_id``) rows to the index.

        A new hash is owned by the largest id that contains it. Existing hashes only have their
        count incremented. Batch ids must increase; an id at or below the latest is treated as a
        replay and adds nothing.
        """
        if not self.runs or batch_id > self.runs[-1].last:
            batch = (
                lines.select(
                    "line_hash", F.struct(F.col("doc_id").alias("id")).alias("owner")
                )
                .distinct()
                .groupBy("line_hash")
                .agg(F.max("owner").alias("owner"), F.count("*").alias("documents"))
            )
            unseen = batch
            for run in self.runs:
                unseen = unseen.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            entries = batch.drop("owner").join(
                unseen.drop("documents"), "line_hash", "left"
            )
            self.runs.append(self._write(entries, 0, batch_id, batch_id))
        self._compact()

    def entries(self) -> DataFrame:
        """Return one row per ``line_hash`` with its ``owner`` and ``documents`` count."""
        return (
            self._merged(self.runs)
            if self.runs
            else self._spark.createDataFrame([], _ENTRY)
        )

    def look_up(self, lines: DataFrame) -> DataFrame:
        """Return the entries for an already added batch without shuffling the rest of the index."""
        hashes = lines.select("line_hash").distinct().hint("merge")
        matches = (
            self._read(run).join(hashes, "line_hash", "left_semi") for run in self.runs
        )
        return _merge_entries(reduce(DataFrame.unionByName, matches))

    def _compact(self) -> None:
        while len(self.runs) >= self._fanout:
            oldest, *_, newest = runs = self.runs[-self._fanout :]
            if oldest.level != newest.level:
                return
            merged = self._write(
                self._merged(runs), oldest.level + 1, oldest.first, newest.last
            )
            self.runs[-self._fanout :] = [merged]

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Use one unbucketed scan: Spark 4.1 wrongly treats a union of bucketed scans as bucketed.
        return _merge_entries(
            self._spark.read.schema(_ENTRY).parquet(*(run.path for run in runs))
        )

    def _live_runs(self) -> list[Run]:
        markers = StoragePath(
            self._spark, f"{self._folder}/level*/_SUCCESS"
        ).matches_descending()
        runs = [
            Run(m[0], *map(int, m.groups()))
            for m in map(_RUN_FOLDER.match, markers)
            if m
        ]
        live_runs: list[Run] = []
        for run in sorted(runs, key=lambda run: (run.first, -run.level)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def _write(self, entries: DataFrame, level: int, first: int, last: int) -> Run:
        name = (
            f"level{level}-batches{first}to{last}-buckets{self._buckets}-{uuid4().hex}"
        )
        run = Run(f"{self._folder}/{name}", level, first, last, self._buckets)
        writer = entries.repartition(run.buckets, "line_hash").write.format("parquet")
        with self._table_name() as table:
            writer.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table, path=run.path)
        return run

    def _read(self, run: Run) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in the catalog. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.max("owner").alias("owner"), F.sum("documents").alias("documents")
    )
