"""Helpers for building test data and inspecting results."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from closebell.schemas import BAR_COLUMNS, BARS, LISTING_COLUMNS, LISTINGS, TableSchema
from closebell.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from closebell.sources.files import StoragePath
from closebell.sources.store import Store

SUNDAY = date(2025, 6, 29)
FRIDAY = date(2025, 6, 27)
NAN = float("nan")

PLAIN_BARS = TableSchema(BARS.name, {name: BARS.columns[name] for name in BAR_COLUMNS})
PLAIN_LISTINGS = TableSchema(LISTINGS.name, dict.fromkeys(LISTING_COLUMNS, "string"))

# Force the large-data code paths on small inputs: no broadcasts and no single-task groups.
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_KEY: "0",
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: TableSchema, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in schema.columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, schema: TableSchema, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path: Path, schema: TableSchema, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_responses(directory: Path, name: str, rows: Iterable[Sequence]) -> str:
    keys = ("response_id", "fetched_at", "ticker", "info", "error")
    lines = (
        json.dumps(dict(zip(keys, row)), default=datetime.isoformat) for row in rows
    )
    directory.mkdir(exist_ok=True)
    (directory / f"{name}.json").write_text("\n".join(lines))
    return str(directory)


def seed_store(store: Store, bars: Iterable = (), listings: Iterable = ()) -> None:
    for schema, rows in ((PLAIN_BARS, bars), (PLAIN_LISTINGS, listings)):
        write_parquet(Path(store.root) / f"{schema.name}.parquet", schema, rows)


def get_weekdays(num_days: int, last: date = FRIDAY) -> list[date]:
    days = (last - timedelta(days=offset) for offset in range(2 * num_days + 2))
    return [day for day in days if day.weekday() < 5][:num_days][::-1]


def make_bar(ticker: str | None, day: date | None, close: float = 10.0) -> tuple:
    """Build a high-volume bar that has a 12.5% daily range and closes at its low."""
    return (ticker, day, close, close * 1.125, close, close, 4_000_000)


def history(ticker: str, closes: Sequence[float], last: date = FRIDAY) -> list[tuple]:
    return [
        make_bar(ticker, day, close)
        for day, close in zip(get_weekdays(len(closes), last), closes)
    ]


def listing(
    ticker: str, sector: str | None = None, industry: str | None = None
) -> tuple:
    return (ticker, "NYSE", "Stock", sector, industry)


def make_feed_row(
    download_id: int, ticker: str | None, day: date | str, close: float = 10.0
) -> tuple:
    """Build a price feed row."""
    fetched_at = datetime(2025, 6, 28, tzinfo=UTC) + timedelta(minutes=download_id)
    return (
        download_id,
        fetched_at,
        ticker,
        str(day),
        *make_bar(ticker, None, close)[2:],
    )


def response(
    response_id: int, ticker: str, info: str | None, error: str | None = None
) -> tuple:
    return (response_id, datetime(2025, 6, 28, tzinfo=UTC), ticker, info, error)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def read_text_export(directory: Path | str) -> str:
    """Read and concatenate the part files of a text export."""
    return "".join(part.read_text() for part in sorted(Path(directory).glob("part-*")))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stage_totals(spark: SparkSession, event_log_dir: Path) -> Iterator[Counter]:
    """Afterwards holds the enclosed stages' metrics, like ``input.recordsRead``."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    totals = Counter()
    listener_bus.waitUntilEmpty()
    with next(event_log_dir.glob("local-*")).open() as event_log:
        event_log.seek(0, os.SEEK_END)
        yield totals
        listener_bus.waitUntilEmpty()
        for event in event_log:
            if event.startswith('{"Event":"SparkListenerStageCompleted"'):
                for metric in json.loads(event)["Stage Info"]["Accumulables"]:
                    if metric["Name"].startswith("internal.metrics."):
                        totals[
                            metric["Name"].removeprefix("internal.metrics.")
                        ] += metric["Value"]


@contextmanager
def stop_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Inject a failure just before the job's n-th commit, or just after it if ``published``."""
    commit_counter = count(1)
    original_publish = StoragePath.publish

    def failing_publish(commit_file: StoragePath, text: str) -> bool:
        if next(commit_counter) != number:
            return original_publish(commit_file, text)
        if published:
            original_publish(commit_file, text)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "publish", failing_publish)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield
