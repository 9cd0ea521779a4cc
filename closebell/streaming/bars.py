"""Streaming jobs that ingest price downloads into the bars table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.config import LoadRules
from closebell.operators.bars import Tickers, lookup_keys
from closebell.operators.feed import (
    find_skewed_tickers,
    merge_bars,
    newest_bars,
    filter_valid_rows,
)
from closebell.operators.loading import replay_incremental_loads, get_high_water_marks
from closebell.operators.materialize import (
    JoinSide,
    prepare_join_side,
    estimate_broadcast_bytes,
)
from closebell.schemas import BAR_KEY
from closebell.session import estimate_sort_partitions
from closebell.sources.landing import read_price_feed
from closebell.sources.store import Store
from closebell.streaming.runner import StreamConfig, run_table_maintenance


def stream_refresh_bars(
    store: Store, stream: StreamConfig, backfill_days: int = LoadRules.backfill_days
) -> StreamingQuery:
    """Incrementally append bars dated after each listed ticker's high-water mark.

    Downloads must arrive complete and in order. Replaying a batch appends nothing, because the
    high-water marks already cover its bars.
    """
    store.create_tables()
    # Scan the store once, then advance the high-water marks from the rows each batch appends.
    bar_keys_df = store.read_bars().select(*BAR_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        nonlocal bar_keys_df
        rules, high_water_marks = LoadRules(
            stream.today(), backfill_days
        ), prepare_join_side(get_high_water_marks(bar_keys_df))
        valid_df = filter_valid_rows(batch_df, rules.as_of)
        bars_df = replay_incremental_loads(
            valid_df, store.read_listings(), high_water_marks, rules
        )
        result = store.append_bars(bars_df, high_water_marks.frame)
        bar_keys_df = result.rows.select(*BAR_KEY).union(high_water_marks.frame)
        run_table_maintenance(store.bars)

    return stream.start(read_feed_stream(store, stream), process_batch)


def stream_upsert_bars(store: Store, stream: StreamConfig) -> StreamingQuery:
    """Upsert each bar from its latest download, regardless of arrival order."""
    store.bars.create()
    return stream.start(
        read_feed_stream(store, stream),
        lambda batch_df: merge_batch(store, batch_df, stream.today()),
    )


def read_feed_stream(store: Store, stream: StreamConfig) -> DataFrame:
    """Read the raw price feed as a streaming DataFrame."""
    return read_price_feed(stream.reader(store.spark), stream.landing)


def merge_batch(store: Store, batch_df: DataFrame, as_of: date) -> Tickers:
    """Upsert a batch's latest bars, skipping those stored from the same or a newer download.

    A batch large enough to trigger compaction is merged in a single table rewrite instead.
    Return all tickers with valid bars in the batch, so that a replay gives the same result.
    """
    valid_df = filter_valid_rows(batch_df, as_of)
    max_bars_expr = "least(deliveries, datediff(last_date, first_date) + 1)"
    ticker_stats = prepare_join_side(
        valid_df.groupBy("ticker").agg(
            F.expr("count(*) AS deliveries"),
            F.expr("min(download_id) AS oldest"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        ),
        deliveries=F.sum("deliveries"),
        key_bytes=estimate_broadcast_bytes(
            valid_df.select(*BAR_KEY), copies=max_bars_expr
        ),
        oldest=F.min("oldest"),
        first_date=F.expr("string(min(first_date))"),
        last_date=F.expr("string(max(last_date))"),
    )
    tickers = lookup_keys(ticker_stats)
    if ticker_stats.rows and not store.bars.has_room_for(
        ticker_stats.metrics["key_bytes"]
    ):
        _merge_by_rewrite(store, valid_df, ticker_stats)
    else:
        _merge_by_upsert(store, valid_df, ticker_stats, tickers)
    run_table_maintenance(store.bars)
    return tickers


def _merge_by_rewrite(store: Store, df: DataFrame, ticker_stats: JoinSide) -> None:
    skewed_tickers = find_skewed_tickers(ticker_stats.frame)
    num_partitions = estimate_sort_partitions(
        store.spark, store.bars.read().count() + ticker_stats.metrics["deliveries"]
    )
    store.bars.replace(
        merge_bars(store.bars.read(), df, skewed_tickers, num_partitions)
    )


def _merge_by_upsert(
    store: Store, df: DataFrame, ticker_stats: JoinSide, tickers: Tickers
) -> None:
    date_bounds = (
        F.lit(ticker_stats.metrics[name]).cast("date")
        for name in ("first_date", "last_date")
    )
    # Parquet statistics let these filters skip the files and pages that the batch cannot affect.
    existing_df = (
        store.bars.read(tickers)
        .filter(
            (F.col("download_id") >= ticker_stats.metrics["oldest"])
            & F.col("date").between(*date_bounds)
        )
        .selectExpr(*(f"{name} AS stored_{name}" for name in (*BAR_KEY, "download_id")))
    )
    is_stale = "ticker = stored_ticker AND date = stored_date AND download_id <= stored_download_id"
    store.bars.upsert(newest_bars(df).join(existing_df, F.expr(is_stale), "left_anti"))
