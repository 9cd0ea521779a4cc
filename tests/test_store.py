"""Test table writes, compaction and atomicity under failed or interrupted commits."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from random import Random
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from closebell.schemas import BARS
from closebell.session import MAX_BROADCAST_BYTES_KEY
from closebell.sources.files import StoragePath
from closebell.sources.store import KeyViolationError, Store
from closebell.sources.table import ConcurrentWriteError
from tests.builders import (
    PLAIN_BARS,
    make_bar,
    frame,
    collect_sorted_rows,
    seed_store,
    settings,
    stop_at_commit,
    get_weekdays,
)

MON, TUE, WED = get_weekdays(5)[:3]


@pytest.fixture
def bars(spark):
    return lambda *rows: frame(spark, PLAIN_BARS, rows)


def test_create_tables_is_idempotent_and_missing_table_raises(store, bars):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.read_bars()
    store.create_tables()
    assert dict(store.bars.read().dtypes) == BARS.columns
    store.append_bars(bars(make_bar("A", MON)))
    store.create_tables()
    assert collect_sorted_rows(store.read_bars()) == [make_bar("A", MON)]
    assert collect_sorted_rows(store.read_listings()) == []


def test_changes_apply_in_order_and_compaction_preserves_result(store, bars, any_size):
    seed_store(
        store,
        [
            make_bar("A", MON),
            make_bar("A", TUE),
            make_bar("B", MON),
            make_bar("C", MON),
        ],
    )
    store.bars.upsert(bars(make_bar("A", MON, 2.0), make_bar("B", TUE, 2.0)))
    dropped_df = bars(make_bar("B", MON), make_bar("C", MON))
    store.bars.drop_tickers(dropped_df, then_append=bars(make_bar("B", WED, 3.0)))
    store.append_bars(bars(make_bar("C", MON, 4.0), make_bar("D", MON, 4.0)))
    store.bars.upsert(bars(make_bar("A", MON, 5.0), make_bar("D", MON, 5.0)))
    expected = [make_bar("A", MON, 5), make_bar("A", TUE), make_bar("B", WED, 3)]
    expected += [make_bar("C", MON, 4), make_bar("D", MON, 5)]
    assert collect_sorted_rows(store.read_bars()) == expected

    files = sorted(store.bars.compact().rows.inputFiles())
    stored = [
        row
        for file in files
        for row in pq.read_table(file, partitioning=None).to_pylist()
    ]
    assert [tuple(row.values())[:-1] for row in stored] == expected
    assert collect_sorted_rows(store.read_bars()) == expected
    assert len(store.bars.unused_folders()) == 4


@pytest.mark.parametrize(
    "bad_row",
    [make_bar("A", TUE), make_bar("B", MON), make_bar(None, MON), make_bar("C", None)],
)
def test_duplicate_or_null_key_rejects_entire_append(store, bars, bad_row):
    seed_store(store, [make_bar("A", TUE)])
    with pytest.raises(KeyViolationError):
        store.append_bars(bars(make_bar("B", MON), bad_row))
    assert collect_sorted_rows(store.read_bars()) == [make_bar("A", TUE)]


def test_append_can_backfill_missing_date(store, bars):
    seed_store(store, [make_bar("A", MON), make_bar("A", WED)])
    assert store.append_bars(bars(make_bar("A", TUE))).count == 1


def test_failed_write_leaves_table_unchanged(store, bars):
    seed_store(store, [make_bar("A", MON)])
    failing_df = (
        bars(make_bar("B", MON))
        .repartition(2)
        .selectExpr("string(raise_error(ticker)) AS ticker")
    )
    with pytest.raises(PySparkException):
        store.bars.replace(failing_df)
    assert collect_sorted_rows(store.read_bars()) == [make_bar("A", MON)]


def test_detects_concurrent_write(store, bars):
    seed_store(store)
    first_df = bars(make_bar("A", MON))
    second_df = bars(make_bar("B", MON))
    with pytest.raises(ConcurrentWriteError):
        store.bars.append(first_df, check=lambda _: store.bars.append(second_df))
    assert collect_sorted_rows(store.read_bars()) == [make_bar("B", MON)]


def test_reads_have_snapshot_isolation(store):
    seed_store(store, [make_bar("A", MON)])
    snapshot_df = store.read_bars()
    store.bars.clear()
    assert (snapshot_df.count(), store.read_bars().count()) == (1, 0)


def test_overlay_store_does_not_modify_origin(spark, store, bars, tmp_path):
    seed_store(store, [make_bar("A", MON)])
    store.append_bars(bars(make_bar("B", MON)))
    origin_files = set(Path(store.root).rglob("*"))
    overlay = Store(spark, str(tmp_path / "overlay"), origin=store)
    overlay.bars.upsert(bars(make_bar("B", MON, 2.0)))
    assert collect_sorted_rows(overlay.read_bars()) == [
        make_bar("A", MON),
        make_bar("B", MON, 2.0),
    ]
    assert set(Path(store.root).rglob("*")) == origin_files


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    def publish(writer_id: int) -> bool:
        marker = StoragePath(spark, f"{tmp_path}/marker")
        barrier.wait()
        return marker.publish(str(writer_id))

    barrier = Barrier(8)
    with ThreadPoolExecutor(8) as pool:
        [winner] = [
            writer_id
            for writer_id, committed in enumerate(pool.map(publish, range(8)))
            if committed
        ]
    assert [path.read_text() for path in tmp_path.iterdir()] == [str(winner)]


def test_empty_or_rejected_write_leaves_no_change_folder(store, bars):
    seed_store(store, [make_bar("A", MON)])
    assert store.bars.upsert(bars()).rows.collect() == []
    with pytest.raises(KeyViolationError):
        store.append_bars(bars(make_bar("A", MON)))
    assert not list(Path(store.bars.path).glob("change=*"))


def get_live_folders(table) -> set[Path]:
    return {Path(file).parent for file in table.read().inputFiles()}


def test_compacts_small_changes_without_rewriting_base(store, bars):
    expected = {(ticker, day): 10.0 for ticker in "ABCD" for day in get_weekdays(300)}
    seed_store(store, [make_bar(*key) for key in expected])
    [base_folder], rng = get_live_folders(store.bars), Random(3)
    for i, operation in enumerate("uuadauudaaudduau"):
        key, close = (rng.choice("ABC"), rng.choice([MON, TUE])), float(i)
        if operation == "a":
            key = (key[0], date(2026, 1, 1 + i))
            store.bars.append(bars(make_bar(*key, close)))
        elif operation == "u":
            store.bars.upsert(bars(make_bar(*key, close)))
        else:
            store.bars.drop_tickers(
                bars(make_bar(*key)), then_append=bars(make_bar(*key, close))
            )
            expected = {k: v for k, v in expected.items() if k[0] != key[0]}
        expected[key] = close
        store.bars.tidy(max_changes=6)
        assert (
            base_folder in (folders := get_live_folders(store.bars))
            and len(folders) <= 7
        )
        if i % 3 == 0:
            assert collect_sorted_rows(store.read_bars()) == sorted(
                make_bar(*k, v) for k, v in expected.items()
            )


def test_interrupted_compaction_loses_no_data(store, bars):
    seed_store(store, [make_bar("A", MON)])
    store.bars.append(bars(make_bar("B", MON)))
    for close in (1.0, 2.0):
        store.bars.upsert(bars(make_bar("A", MON, close)))
    for published, folder_count in [(False, 4), (True, 3)]:
        with stop_at_commit(1, published):
            store.bars.tidy(max_changes=3)
        assert len(get_live_folders(store.bars)) == folder_count
        assert collect_sorted_rows(store.read_bars()) == [
            make_bar("A", MON, 2.0),
            make_bar("B", MON),
        ]


def test_rewrites_base_when_pending_keys_exceed_broadcast_limit(spark, store, bars):
    seed_store(store, [make_bar("A", MON)])
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: "50"}):
        for day, folder_count in [(MON, 2), (TUE, 1)]:
            store.bars.upsert(bars(make_bar("A", day, 3.0)))
            store.bars.tidy()
            assert len(get_live_folders(store.bars)) == folder_count
    assert collect_sorted_rows(store.read_bars()) == [
        make_bar("A", MON, 3.0),
        make_bar("A", TUE, 3.0),
    ]


def test_writer_discards_only_its_own_superseded_folders(spark, store, bars):
    Store(spark, store.root).bars.replace(bars(make_bar("A", MON)))
    for close in (1.0, 2.0, 3.0):
        store.bars.replace(bars(make_bar("A", MON, close)))
    other_writer_folder, _, latest_superseded = store.bars.unused_folders()
    store.bars.discard_own_superseded(keep=1)
    assert store.bars.unused_folders() == [other_writer_folder, latest_superseded]
    assert collect_sorted_rows(store.read_bars()) == [make_bar("A", MON, 3.0)]
