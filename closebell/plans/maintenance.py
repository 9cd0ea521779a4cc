"""Jobs that audit, repair and compact the stored bars."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import AuditRules, LoadRules
from closebell.operators import loading, quality
from closebell.operators.bars import Tickers, ticker_frame
from closebell.operators.feed import newest_bars
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.plans.prices import read_usable_rows
from closebell.plans.result import JobResult, finish_job
from closebell.schemas import BAR_COLUMNS
from closebell.sources.exports import (
    INCOMPLETE_TICKERS_EXPORT,
    REBASED_TICKERS_EXPORT,
    write_ticker_list,
)
from closebell.sources.store import Store
from closebell.sources.table import Table


def audit_history(
    store: Store, output: str, as_of: date, audit: AuditRules = AuditRules()
) -> JobResult:
    """Find the tickers with too few bars for their age and write them as a repair list."""
    audit_result = _run_full_audit(store, output, as_of, audit)
    return JobResult(
        audit_result.rows.filter("flagged").drop("flagged", "last_date"),
        audit_result.report,
    )


def find_rebased_histories(
    store: Store, feed: str, output: str, as_of: date
) -> JobResult:
    """Find the tickers whose stored prices the provider has rebased, and write a repair list."""
    latest_feed_bars = newest_bars(read_usable_rows(store, feed, as_of))
    rebased = materialize(
        quality.rebased_histories(store.read_bars(), latest_feed_bars)
    )
    return finish_job(
        "find_rebased_histories",
        rebased.frame,
        flagged=rebased.rows,
        repair_list=write_ticker_list(rebased.frame, output, REBASED_TICKERS_EXPORT),
    )


def delete_ticker_bars(store: Store, tickers: Tickers) -> JobResult:
    """Delete all bars of one or more tickers, so that the next load backfills them.

    Returns the remaining bars. Tickers with no stored bars are ignored.
    """
    requested_tickers = materialize(ticker_frame(store.spark, tickers))
    has_matches = not store.read_bars(
        prepare_join_side(requested_tickers.frame).frame
    ).isEmpty()
    if has_matches:
        store.bars.drop_tickers(requested_tickers.frame)
        store.bars.tidy()
    return finish_job(
        "delete_ticker_bars",
        store.read_bars(),
        named=requested_tickers.rows,
        matched=has_matches,
    )


def clear_bars(store: Store) -> JobResult:
    """Truncate the bars and keep the listings. Returns each table's row count before and after."""
    bars = store.read_bars()
    listings = store.read_listings()
    cleared = store.bars.clear()
    row_counts = _compare_row_counts(
        store.bars, bars, cleared.rows.columns
    ).unionByName(
        _compare_row_counts(store.listings, listings, store.listings.stored_columns())
    )
    return finish_job("clear_bars", row_counts)


def repair_history(
    store: Store,
    feed: str,
    output: str,
    load: LoadRules,
    audit: AuditRules = AuditRules(),
) -> JobResult:
    """Audit, then delete the flagged tickers' bars and load all missing bars in a single commit.

    Returns all bars with their ``origin``: ``kept``, ``reloaded`` or ``appended``.
    """
    audit_result = _run_full_audit(store, output, load.as_of, audit)
    watermarks = audit_result.rows.select("ticker", "last_date", "flagged")
    due_tickers = loading.find_due_tickers(
        store.read_listings(), watermarks.filter("NOT flagged"), load
    )
    feed_rows = read_usable_rows(
        store, feed, load.as_of, loading.get_earliest_fetch_date(due_tickers, load)
    )
    missing_bars = loading.find_missing_bars(feed_rows, due_tickers)
    store.bars.drop_tickers(watermarks.filter("flagged"), then_append=missing_bars)
    store.bars.tidy()
    origin_expr = """CASE WHEN flagged THEN 'reloaded'
                     WHEN date <= last_date THEN 'kept'
                     ELSE 'appended' END"""
    bars = store.read_bars().join(prepare_join_side(watermarks).frame, "ticker", "left")
    return finish_job(
        "repair_history",
        bars.selectExpr(*BAR_COLUMNS, f"{origin_expr} AS origin"),
        **audit_result.report,
        **loading.count_due_tickers(due_tickers),
    )


def compact_bars(store: Store) -> JobResult:
    """Rewrite the bars clustered by ticker and sorted by date. Returns the compacted bars."""
    compacted = store.bars.compact()
    return finish_job(
        "compact_bars",
        store.read_bars(),
        bars=compacted.count,
        unused_folders=store.bars.unused_folders(),
    )


def _run_full_audit(
    store: Store, output: str, as_of: date, audit: AuditRules
) -> JobResult:
    audited = materialize(
        quality.audit_histories(store.read_bars(), as_of, audit),
        flagged=F.count_if("flagged"),
    )
    return finish_job(
        "audit_history",
        audited.frame,
        audited=audited.rows,
        flagged=audited.metrics["flagged"],
        repair_list=write_ticker_list(
            audited.frame.filter("flagged"), output, INCOMPLETE_TICKERS_EXPORT
        ),
    )


def _compare_row_counts(
    table: Table, previous_rows: DataFrame, columns: list[str]
) -> DataFrame:
    tagged_rows = previous_rows.selectExpr("TRUE AS is_old").union(
        table.read().selectExpr("FALSE")
    )
    return tagged_rows.select(
        F.lit(table.layout.name).alias("table_name"),
        F.expr("count_if(is_old) AS rows_before"),
        F.expr("count_if(NOT is_old) AS rows_after"),
        F.lit(",".join(columns)).alias("column_names"),
    )
