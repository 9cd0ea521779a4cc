"""Streaming jobs that monitor price feed health, history completeness and price revisions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.config import AuditRules
from closebell.operators.bars import lookup_keys
from closebell.operators.feed import (
    download_totals,
    aggregate_hourly_totals,
    max_by_columns,
    find_revised_closes,
    filter_valid_rows,
)
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.operators.quality import is_incomplete
from closebell.schemas import (
    BAR_KEY,
    DOWNLOAD_TOTALS,
    FEED_HISTORIES,
    LAST_CLOSES,
    REVISION_ALERTS,
)
from closebell.sources.store import Store
from closebell.sources.table import Table
from closebell.streaming.bars import read_feed_stream
from closebell.streaming.runner import StreamConfig, run_table_maintenance


def stream_feed_monitor(store: Store, stream: StreamConfig) -> StreamingQuery:
    """Maintain counts of rows, failures and invalid keys per hour and download.

    Grouping by download allows an exact distinct count of downloads per hour.
    """
    totals_df = download_totals(read_feed_stream(store, stream))
    return _start_aggregate_upsert(totals_df, store.table(DOWNLOAD_TOTALS), stream)


def read_feed_monitor(store: Store) -> DataFrame:
    """Return hourly feed health metrics for the data :func:`stream_feed_monitor` has processed."""
    return aggregate_hourly_totals(store.table(DOWNLOAD_TOTALS).read())


def stream_history_audit(store: Store, stream: StreamConfig) -> StreamingQuery:
    """Track each ticker's first date, last date and distinct date count in the feed.

    State is one set of dates per ticker, so duplicate deliveries do not increase its size.
    """
    histories_df = (
        filter_valid_rows(
            read_feed_stream(store, stream), stream.as_of or F.current_date()
        )
        .groupBy("ticker")
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("bigint(size(collect_set(date))) AS record_count"),
        )
    )
    return _start_aggregate_upsert(histories_df, store.table(FEED_HISTORIES), stream)


def read_history_audit(
    store: Store, as_of: date, rules: AuditRules = AuditRules()
) -> DataFrame:
    """Read :func:`stream_history_audit` output and flag histories incomplete on ``as_of``."""
    return (
        store.table(FEED_HISTORIES)
        .read()
        .withColumn("flagged", is_incomplete(as_of, rules))
    )


def stream_revision_alerts(store: Store, stream: StreamConfig) -> StreamingQuery:
    """Append to ``revision_alerts`` whenever a bar is redelivered with a different close.

    Downloads must arrive complete and in order. The latest close of every bar is retained in a
    table indefinitely, because a stock split can revise bars of any age.
    """
    alerts_table = store.table(REVISION_ALERTS)
    last_closes_table = store.table(LAST_CLOSES)
    alerts_table.create()
    last_closes_table.create()

    def process_batch(batch_df: DataFrame) -> None:
        valid_df = filter_valid_rows(batch_df, stream.today()).filter(
            "close IS NOT NULL"
        )
        batch_closes = materialize(
            valid_df.select(*LAST_CLOSES.columns).distinct(),
            oldest=F.min("download_id"),
            first_date=F.expr("string(min(date))"),
        )
        tickers = lookup_keys(
            prepare_join_side(batch_closes.frame.select("ticker").distinct())
        )
        is_before_batch = F.col("download_id") < batch_closes.metrics["oldest"]
        in_date_range = F.col("date") >= F.lit(batch_closes.metrics["first_date"]).cast(
            "date"
        )
        # Commit alerts before closes, so a replay either finds them stored or can recompute them.
        previous_closes_df = last_closes_table.read(tickers).filter(
            is_before_batch & in_date_range
        )
        revisions_df = find_revised_closes(batch_closes, previous_closes_df)
        existing_alerts_df = alerts_table.read(tickers).filter(~is_before_batch)
        alerts_table.append(
            revisions_df.join(
                existing_alerts_df, list(REVISION_ALERTS.key), "left_anti"
            )
        )
        latest_close_exprs = max_by_columns("download_id", ["download_id", "close"])
        last_closes_table.upsert(
            batch_closes.frame.groupBy(*BAR_KEY).agg(*latest_close_exprs)
        )
        run_table_maintenance(alerts_table, last_closes_table)

    return stream.start(read_feed_stream(store, stream), process_batch)


def _start_aggregate_upsert(
    agg_df: DataFrame, table: Table, stream: StreamConfig
) -> StreamingQuery:
    """Sync a table with a streaming aggregation by upserting the updated groups."""
    table.create()

    def process_batch(updates_df: DataFrame) -> None:
        table.upsert(updates_df)
        run_table_maintenance(table)

    return stream.start(agg_df, process_batch, mode="update")
