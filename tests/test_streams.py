"""Test streaming jobs with restarts, replays and late files. Lookup responses are synthetic."""

import os
from dataclasses import replace
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from closebell.config import ScreenRules, Windows
from closebell.schemas import (
    LATEST_METRICS,
    PRICE_FEED,
    REVISION_ALERTS,
    SCREEN_RESULTS,
)
from closebell.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from closebell.streaming import monitoring
from closebell.streaming.bars import stream_refresh_bars, stream_upsert_bars
from closebell.streaming.listings import stream_enrich_listings
from closebell.streaming.runner import StreamConfig
from closebell.streaming.screening import stream_latest_metrics, stream_momentum_screen
from tests.builders import (
    NAN,
    SUNDAY,
    make_bar,
    make_feed_row,
    listing,
    response,
    collect_sorted_rows,
    seed_store,
    settings,
    stage_totals,
    stop_at_commit,
    read_text_export,
    get_weekdays,
    write_parquet,
    write_responses,
)

MON, TUE, WED, THU, FRI = get_weekdays(5)


@pytest.fixture
def stream(tmp_path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "landing"), str(tmp_path / "progress"), SUNDAY)


@pytest.fixture
def land(stream):
    timestamps = count(1_700_000_000)

    def write_feed_file(*rows):
        timestamp = next(timestamps)
        path = write_parquet(
            Path(stream.landing) / f"{timestamp}.parquet", PRICE_FEED, rows
        )
        os.utime(path, (timestamp, timestamp))

    return write_feed_file


@pytest.mark.parametrize("files", [1, None])
def test_refresh_keeps_first_delivery_regardless_of_batch_size(
    store, stream, land, files
):
    seed_store(store, [make_bar("A", MON)], [listing("A")])
    land(
        make_feed_row(1, "A", MON, 1.0),
        make_feed_row(1, "A", WED, 1.0),
        make_feed_row(1, "UNLISTED", WED),
    )
    land(*(make_feed_row(2, "A", day, 2.0) for day in (TUE, WED, THU, FRI, FRI)))
    stream_refresh_bars(
        store, replace(stream, max_files_per_batch=files)
    ).awaitTermination()
    assert collect_sorted_rows(store.read_bars(), "date", "close") == [
        (MON, 10),
        (WED, 1),
        (THU, 2),
        (FRI, 2),
    ]


def test_batch_replay_is_idempotent(store, stream, land):
    seed_store(store, listings=[listing("A")])
    land(make_feed_row(1, "A", MON))
    for published in (False, True):
        with stop_at_commit(1, published):
            stream_refresh_bars(store, stream).awaitTermination()
    land(make_feed_row(2, "A", TUE))
    stream_refresh_bars(store, stream).awaitTermination()
    assert collect_sorted_rows(store.read_bars()) == [
        make_bar("A", MON),
        make_bar("A", TUE),
    ]


def test_late_arriving_download_does_not_overwrite_newer_bars(store, stream, land):
    seed_store(store, [make_bar("A", MON), make_bar("A", TUE)])
    land(make_feed_row(5, "A", TUE, 5.0))
    query = stream_upsert_bars(store, replace(stream, interval="100 milliseconds"))
    query.processAllAvailable()
    query.stop()
    land(make_feed_row(3, "A", TUE, 3.0), make_feed_row(3, "A", WED, 3.0))
    stream_upsert_bars(store, stream).awaitTermination()
    assert collect_sorted_rows(store.bars.read(), "date", "close", "download_id") == [
        (MON, 10, None),
        (TUE, 5, 5),
        (WED, 3, 3),
    ]


def test_large_batch_shuffles_and_writes_each_bar_once(
    store, stream, land, event_log_dir
):
    keys = [(f"T{i}", day) for i in range(10) for day in get_weekdays(300)]
    seed_store(store, [make_bar(*key) for key in keys])
    land(*(make_feed_row(1, *key, 2.0) for key in keys[1000:]))
    with settings(store.spark, {MAX_BROADCAST_BYTES_KEY: "5000"}):
        with stage_totals(store.spark, event_log_dir) as totals:
            stream_upsert_bars(store, stream).awaitTermination()
    expected = [make_bar(*key) for key in keys[:1000]] + [
        make_bar(*key, 2.0) for key in keys[1000:]
    ]
    assert collect_sorted_rows(store.read_bars()) == expected
    assert totals["shuffle.write.recordsWritten"] < 5100
    assert totals["output.recordsWritten"] == 3000


@pytest.mark.parametrize("group_rows", ["0", "3", "100"])
def test_large_batches_keep_latest_download_across_restarts(
    store, stream, land, group_rows
):
    seed_store(
        store,
        [
            make_bar("A", MON),
            make_bar("A", TUE),
            make_bar("B", MON),
            make_bar("C", MON),
            make_bar("C", MON),
        ],
    )
    with settings(
        store.spark, {MAX_BROADCAST_BYTES_KEY: "30", MAX_GROUP_ROWS_KEY: group_rows}
    ):
        land(
            *(
                make_feed_row(download_id, "A", TUE, float(download_id))
                for download_id in (4, 5, 5, 2)
            )
        )
        with stop_at_commit(1, published=True):
            stream_upsert_bars(store, stream).awaitTermination()
        land(
            *[
                make_feed_row(3, "A", TUE, 3.0),
                make_feed_row(3, "A", WED, 3.0),
                make_feed_row(3, "B", MON),
            ]
            * 2
        )
        stream_upsert_bars(store, stream).awaitTermination()
    assert collect_sorted_rows(
        store.bars.read(), "ticker", "date", "close", "download_id"
    ) == [
        ("A", MON, 10, None),
        ("A", TUE, 5, 5),
        ("A", WED, 3, 3),
        ("B", MON, 10, 3),
        *[("C", MON, 10, None)] * 2,
    ]


def test_metrics_reflect_late_and_revised_bars_with_bounded_history(
    store, stream, land
):
    def run():
        stream_latest_metrics(
            store, stream, Windows(2, 1, 1, 1, 1, 1)
        ).awaitTermination()
        metrics = store.table(LATEST_METRICS).read()
        return collect_sorted_rows(
            metrics.selectExpr("ticker", "date", "ma200", "size(history)")
        )

    land(
        make_feed_row(5, "A", MON, 2.0),
        make_feed_row(5, "A", WED, 4.0),
        make_feed_row(5, "QUIET", MON),
    )
    assert run() == [("A", WED, 3, 2), ("QUIET", MON, None, 1)]
    land(make_feed_row(2, "A", TUE, 8.0), make_feed_row(2, "A", WED, 99.0))
    for published in (False, True):
        with stop_at_commit(1, published):
            run()
    assert run() == [("A", WED, 6, 2), ("QUIET", MON, None, 1)]
    land(make_feed_row(7, "A", MON, 99.0), make_feed_row(7, "A", WED, 6.0))
    assert run() == [("A", WED, 7, 2), ("QUIET", MON, None, 1)]


def test_watchlist_drops_tickers_that_no_longer_pass_screen(
    store, stream, land, tmp_path
):
    def run():
        rules = ScreenRules(windows=Windows(adr_bars=1, gain_1m_bars=1))
        stream_momentum_screen(store, stream, str(tmp_path), rules).awaitTermination()
        watchlist = read_text_export(
            tmp_path / "scan_results" / "scan_results_2025-06-29"
        )
        return (
            collect_sorted_rows(store.table(SCREEN_RESULTS).read(), "ticker"),
            watchlist,
        )

    seed_store(store, [make_bar("STORED", MON)], [listing("A"), listing("STORED")])
    land(make_feed_row(1, "A", MON))
    assert run() == ([("A",), ("STORED",)], "###Stocks,NYSE:A,NYSE:STORED\n")
    land(make_feed_row(2, "A", MON, 1.0), make_feed_row(2, "STORED", TUE, 1.0))
    with stop_at_commit(2):
        run()
    assert run() == ([], "")


def test_screen_merges_large_batch_in_single_rewrite(
    store, stream, land, tmp_path, event_log_dir
):
    keys = [(ticker, day) for ticker in "ABCDEFGHIJ" for day in get_weekdays(300)]
    seed_store(store, [make_bar(*key) for key in keys], map(listing, "ABCDEFGHIJ"))
    land(*(make_feed_row(1, *key, 1.0) for key in keys[600:]))
    with settings(store.spark, {MAX_BROADCAST_BYTES_KEY: "5000"}):
        with stage_totals(store.spark, event_log_dir) as totals:
            stream_momentum_screen(store, stream, str(tmp_path)).awaitTermination()
    assert collect_sorted_rows(store.table(SCREEN_RESULTS).read(), "ticker") == [
        ("A",),
        ("B",),
    ]
    assert totals["shuffle.write.recordsWritten"] < 3 * len(keys)
    assert totals["output.recordsWritten"] < 1.1 * len(keys)
    assert all(
        file.endswith(".zstd.parquet") for file in store.bars.read().inputFiles()
    )


@pytest.mark.parametrize(("given", "used"), [("1g", "33554432"), ("2MB", "2MB")])
def test_stream_caps_and_restores_max_partition_bytes(spark, stream, land, given, used):
    config_key = "spark.sql.files.maxPartitionBytes"
    observed = []

    def record_config(batch_df):
        observed.extend(
            session.conf.get(config_key) for session in (spark, batch_df.sparkSession)
        )

    land(make_feed_row(1, "A", MON))
    with settings(spark, {config_key: given}):
        feed = spark.readStream.schema(PRICE_FEED.ddl).parquet(stream.landing)
        stream.start(feed, record_config).awaitTermination()
        assert (observed, spark.conf.get(config_key)) == ([used, used], given)


def test_listing_stays_pending_until_a_response_resolves_it(store, stream):
    seed_store(store, listings=map(listing, "AB"))
    first_batch = [
        response(1, "A", '{"sector": ""}'),
        response(2, "B", "{}"),
        response(3, "B", "[]"),
    ]
    write_responses(Path(stream.landing), "first", first_batch)
    with stop_at_commit(1, published=True):
        stream_enrich_listings(store, stream).awaitTermination()
    second_batch = [
        response(4, "A", '{"sector": "Energy"}'),
        response(5, "B", '{"sector": "Energy"}'),
    ]
    write_responses(Path(stream.landing), "second", second_batch)
    stream_enrich_listings(store, stream).awaitTermination()
    assert collect_sorted_rows(
        store.listings.read(), "ticker", "sector", "response_id"
    ) == [
        ("A", "Energy", 4),
        ("B", "N/A", 2),
    ]


def test_feed_monitor_counts_each_download_once_across_batches_and_restarts(
    store, stream, land
):
    land(make_feed_row(70, "A", MON), make_feed_row(70, None, MON, NAN))
    with stop_at_commit(2, published=True):
        monitoring.stream_feed_monitor(store, stream).awaitTermination()
    land(
        make_feed_row(70, "A", MON),
        make_feed_row(71, "A", "soon"),
        make_feed_row(1, "A", MON),
    )
    monitoring.stream_feed_monitor(store, stream).awaitTermination()
    hourly_stats = collect_sorted_rows(monitoring.read_feed_monitor(store))
    assert [row[1:] for row in hourly_stats] == [(1, 1, 0, 0), (2, 4, 1, 2)]


def test_history_audit_counts_each_date_once_across_batches_and_restarts(
    store, stream, land
):
    undated_config = replace(stream, as_of=None)
    land(make_feed_row(2, "A", TUE), make_feed_row(2, "A", "9999-01-01"))
    with stop_at_commit(2):
        monitoring.stream_history_audit(store, undated_config).awaitTermination()
    land(make_feed_row(1, "A", MON), make_feed_row(3, "A", TUE))
    monitoring.stream_history_audit(store, undated_config).awaitTermination()
    assert collect_sorted_rows(monitoring.read_history_audit(store, SUNDAY)) == [
        ("A", MON, TUE, 2, False)
    ]


def test_revision_alerts_are_emitted_exactly_once_across_restarts(store, stream, land):
    def run():
        monitoring.stream_revision_alerts(store, stream).awaitTermination()

    land(make_feed_row(1, "A", MON, 1.0), make_feed_row(2, "A", MON, 1.0))
    run()
    land(
        make_feed_row(3, "A", MON, 3.0),
        make_feed_row(3, "A", MON, 3.0),
        make_feed_row(4, "A", MON, 1.0),
    )
    for _ in ("after the alerts", "after the last closes"):
        with stop_at_commit(1, published=True):
            run()
    run()
    assert collect_sorted_rows(store.table(REVISION_ALERTS).read()) == [
        ("A", MON, 3, 2, 1.0, 3.0),
        ("A", MON, 4, 3, 3.0, 1.0),
    ]


@pytest.mark.parametrize(
    ("start", "state_rows", "download"),
    [
        (stream_momentum_screen, 300 * 400, 1),
        (stream_latest_metrics, 300, 1),
        (monitoring.stream_revision_alerts, 300 * 400, 9),
    ],
)
def test_single_late_bar_reads_and_shuffles_small_fraction_of_state(
    store, stream, land, tmp_path, event_log_dir, start, state_rows, download
):
    if start is stream_momentum_screen:
        start = partial(start, output=str(tmp_path))
    tickers = [f"T{i:03d}" for i in range(300)]
    days = get_weekdays(400)
    seed_store(store, listings=map(listing, tickers))
    land(*(make_feed_row(5, ticker, day) for day in days for ticker in tickers))
    start(store, stream).awaitTermination()
    land(make_feed_row(download, "T150", days[0], 11.0))
    with stage_totals(store.spark, event_log_dir) as totals:
        start(store, stream).awaitTermination()
    assert 0 < totals["input.recordsRead"] < state_rows / 10
    assert totals["shuffle.write.recordsWritten"] < state_rows / 10
