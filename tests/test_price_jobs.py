"""Tests for bar load, audit and repair jobs: store updates, idempotency and failure recovery."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebell.config import AuditRules, LoadRules
from closebell.operators.loading import (
    build_download_requests,
    build_fetch_plan,
    get_high_water_marks,
)
from closebell.plans import maintenance
from closebell.schemas import PRICE_FEED, PRICE_PANELS
from closebell.sources.landing import read_ticker_list
from tests.builders import (
    NAN,
    PLAIN_BARS,
    SUNDAY,
    make_arrow_table,
    make_bar,
    make_feed_row,
    history,
    listing,
    collect_sorted_rows,
    seed_store,
    stop_at_commit,
    read_text_export,
    get_weekdays,
    write_parquet,
)

MON, TUE, WED, THU, FRI = get_weekdays(5)
LOAD_RULES = LoadRules(SUNDAY)
STORED = [make_bar("CURRENT", FRI), make_bar("STALE", MON), make_bar("STALE", WED)]
LISTING_ROWS = [listing(ticker, "Energy") for ticker in ("CURRENT", "NEW", "STALE")]
APPENDED_BARS = [make_bar("NEW", date(2023, 6, 30)), make_bar("STALE", THU, 12.0)]


@pytest.fixture
def feed(store, tmp_path) -> str:
    seed_store(store, STORED, LISTING_ROWS)
    rows = [
        make_feed_row(1, "NEW", "2023-06-29"),
        make_feed_row(1, "NEW", "2023-06-30"),
        make_feed_row(1, "NEW", "2025-06-30"),
        make_feed_row(1, "NEW", "2025-02-30"),
        make_feed_row(1, None, FRI),
        make_feed_row(1, "UNLISTED", FRI),
        make_feed_row(1, "CURRENT", "2025-06-28"),
        make_feed_row(1, "STALE", TUE),
        make_feed_row(1, "STALE", WED, 7.0),
        make_feed_row(1, "STALE", THU, 11.0),
        make_feed_row(2, "STALE", THU, 12.0),
        make_feed_row(3, "STALE", THU, NAN),
    ]
    return write_parquet(tmp_path / "feed.parquet", PRICE_FEED, rows)


def read_stored_schemas(store) -> list[pa.Schema]:
    return [pq.read_schema(file) for file in Path(store.bars.path).rglob("*.parquet")]


@pytest.mark.parametrize(("day", "required"), [(5, 5), (6, 5), (7, 5), (8, 8)])
def test_weekends_roll_back_to_friday(day, required):
    assert LoadRules(date(2024, 1, day)).required_date == date(2024, 1, required)


def test_stale_tickers_in_same_batch_share_one_request(store):
    bars = [
        make_bar("A", MON),
        make_bar("B", WED),
        make_bar("D", THU),
        make_bar("E", FRI),
    ]
    seed_store(store, bars, map(listing, "ABCDE"))
    high_water_marks = get_high_water_marks(store.read_bars())
    fetch_plan = build_fetch_plan(
        store.read_listings(), high_water_marks, LOAD_RULES, batch_size=3
    )
    assert collect_sorted_rows(build_download_requests(fetch_plan)) == [
        (1, "new", date(2023, 6, 30), 1, "C"),
        (1, "stale", TUE, 2, "A,B"),
        (2, "stale", FRI, 1, "D"),
    ]


def test_audit_thresholds_are_exclusive_and_clean_audit_clears_repair_list(
    store, tmp_path
):
    cases = {"YOUNG": (60, 1), "SHORT": (61, 2), "ENOUGH": (61, 3), "ALSO": (400, 1)}
    bars = [
        make_bar(ticker, SUNDAY - timedelta(days=age_days - offset))
        for ticker, (age_days, bar_count) in cases.items()
        for offset in range(bar_count)
    ]
    seed_store(store, bars)
    report = maintenance.audit_history(
        store, str(tmp_path), SUNDAY, AuditRules(min_bars=3)
    ).report
    assert (report["audited"], report["flagged"]) == (4, 2)
    assert read_text_export(report["repair_list"]) == "ALSO\nSHORT\n"

    maintenance.audit_history(
        store, str(tmp_path), SUNDAY, AuditRules(min_age_days=400)
    )
    assert read_text_export(report["repair_list"]) == ""


def test_rebased_tickers_are_written_to_repair_list(store, tmp_path):
    seed_store(
        store, history("SPLIT", [20.0] * 20) + history("FEW", [10.0] + [20.0] * 19)
    )
    rows = [
        make_feed_row(1, ticker, day)
        for ticker in ("SPLIT", "FEW")
        for day in get_weekdays(20)
    ]
    feed_path = write_parquet(tmp_path / "feed.parquet", PRICE_FEED, rows)
    report = maintenance.find_rebased_histories(
        store, feed_path, str(tmp_path), SUNDAY
    ).report
    assert read_text_export(report["repair_list"]) == "SPLIT\n"


def test_delete_accepts_list_or_single_ticker_and_reports_matches(
    spark, store, feed, tmp_path
):
    path = tmp_path / "list.txt"

    def delete_tickers_in_file():
        return maintenance.delete_ticker_bars(
            store, read_ticker_list(spark, str(path))
        ).report

    assert delete_tickers_in_file() == {"named": 0, "matched": False}
    path.write_bytes(b" STALE\t\r\n\r\nSTALE\ncurrent\n")
    assert delete_tickers_in_file() == {"named": 2, "matched": True}
    assert delete_tickers_in_file() == {"named": 2, "matched": False}
    assert collect_sorted_rows(store.read_bars()) == [make_bar("CURRENT", FRI)]
    assert (
        collect_sorted_rows(maintenance.delete_ticker_bars(store, "CURRENT").rows) == []
    )


def test_clear_bars_preserves_schema_and_listings(store, feed):
    for bars_before in (3, 0):
        assert collect_sorted_rows(maintenance.clear_bars(store).rows) == [
            ("daily_bars", bars_before, 0, "ticker,date,open,high,low,close,volume"),
            ("listings", 3, 3, "ticker,exchange,asset_class,sector,industry"),
        ]
    assert read_stored_schemas(store) == [make_arrow_table(PLAIN_BARS, []).schema] * 2


def test_interrupted_compaction_leaves_table_unchanged(store, feed):
    with stop_at_commit(1):
        maintenance.compact_bars(store)
    assert (
        collect_sorted_rows(store.read_bars())
        == collect_sorted_rows(maintenance.compact_bars(store).rows)
        == STORED
    )


def test_repair_deletes_and_reloads_atomically(store, feed, tmp_path):
    def run_repair():
        return maintenance.repair_history(
            store, feed, str(tmp_path), LOAD_RULES, AuditRules(3, 5)
        )

    with stop_at_commit(1):
        run_repair()
    assert collect_sorted_rows(store.read_bars()) == STORED

    result = run_repair()
    assert read_text_export(result.report["repair_list"]) == "STALE\n"
    assert collect_sorted_rows(result.rows, "ticker", "date", "origin") == [
        ("CURRENT", FRI, "kept"),
        ("NEW", date(2023, 6, 30), "appended"),
        *(("STALE", day, "reloaded") for day in (TUE, WED, THU)),
    ]
    assert collect_sorted_rows(run_repair().rows.drop("origin")) == collect_sorted_rows(
        result.rows.drop("origin")
    )
