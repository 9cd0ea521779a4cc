"""Streaming jobs that update the indicators, screen results and watchlist.

A late or revised bar can affect any window, so every ticker in a batch is recomputed from its
stored bars. Other tickers are left unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebell.config import ScreenRules, Windows
from closebell.operators.bars import lookup_keys
from closebell.operators.feed import newest_bars, filter_valid_rows
from closebell.operators.materialize import prepare_join_side
from closebell.operators.reports import build_watchlist
from closebell.operators.screen import run_momentum_screen
from closebell.operators.snapshots import (
    last_bar_exprs,
    build_latest_snapshot,
    merge_histories,
)
from closebell.schemas import LATEST_METRICS, SCREEN_RESULTS, SNAPSHOTS
from closebell.sources.exports import write_watchlist
from closebell.sources.store import Store
from closebell.streaming.bars import read_feed_stream, merge_batch
from closebell.streaming.runner import StreamConfig, run_table_maintenance


def stream_latest_metrics(
    store: Store, stream: StreamConfig, windows: Windows = Windows()
) -> StreamingQuery:
    """Maintain the indicators for each ticker's latest bar in the ``latest_metrics`` table.

    Each row also stores enough recent bars to fill the longest window. Bars are never deleted,
    so older ones cannot re-enter a window.
    """
    metrics_table = store.table(LATEST_METRICS)
    metrics_table.create()

    def process_batch(batch_df: DataFrame) -> None:
        valid_df = filter_valid_rows(batch_df, stream.today())
        batch_tickers = lookup_keys(
            prepare_join_side(valid_df.select("ticker").distinct())
        )
        histories_df = merge_histories(
            metrics_table.read(batch_tickers), newest_bars(valid_df), windows.longest
        )
        metrics_table.upsert(histories_df.selectExpr("*", *last_bar_exprs(windows)))
        run_table_maintenance(metrics_table)

    return stream.start(read_feed_stream(store, stream), process_batch)


def read_latest_metrics(store: Store) -> DataFrame:
    """Read each ticker's current indicators, as written by :func:`stream_latest_metrics`."""
    return store.table(LATEST_METRICS).read().drop("history")


def stream_momentum_screen(
    store: Store, stream: StreamConfig, output: str, screen: ScreenRules = ScreenRules()
) -> StreamingQuery:
    """Overwrite the ``screen_results`` table and the day's watchlist after every batch.

    The screen's lookback is unbounded, so each batch is merged into the bars table. After
    modifying those bars outside this stream or changing the windows, clear the ``snapshots``
    table to force a rebuild. An empty screen result also clears the watchlist.
    """
    store.create_tables()
    snapshots_table = store.table(SNAPSHOTS)
    results_table = store.table(SCREEN_RESULTS)
    snapshots_table.create()
    results_table.create()

    def process_batch(batch_df: DataFrame) -> None:
        as_of = stream.today()
        batch_tickers = merge_batch(store, batch_df, as_of)
        stale_tickers = None if snapshots_table.read().isEmpty() else batch_tickers
        snapshots_table.upsert(
            build_latest_snapshot(store.read_bars(stale_tickers), screen.windows)
        )
        results_df = run_momentum_screen(
            snapshots_table.read(), store.read_listings(), screen
        ).results
        write_watchlist(
            build_watchlist(results_table.replace(results_df).rows), output, as_of
        )
        run_table_maintenance(snapshots_table, results_table)

    return stream.start(read_feed_stream(store, stream), process_batch)
