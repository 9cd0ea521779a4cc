"""Tests for screening rules, reports and exports, using synthetic market data."""

from datetime import date

import pytest

from closebell.config import ScreenRules, Windows
from closebell.operators.reports import build_watchlist, format_inspection
from closebell.operators.screen import run_momentum_screen, classify_screen_outcomes
from closebell.plans.screening import (
    export_watchlist,
    inspect_tickers,
    run_screen,
    screen_and_export,
)
from closebell.schemas import SNAPSHOTS, TableSchema
from tests.builders import (
    FRIDAY,
    PLAIN_LISTINGS,
    SUNDAY,
    frame,
    history,
    listing,
    collect_sorted_rows,
    seed_store,
    read_text_export,
)

PASSING_METRICS = {
    "date": FRIDAY,
    "close": 2.0,
    "ma200": 2.0,
    "avg_dollar_volume": 5e6,
    "adr_percent": 7.0,
}
RANKED_SCHEMA = TableSchema(
    "ranked",
    {
        "position": "bigint",
        "asset_class": "string",
        "exchange": "string",
        "ticker": "string",
    },
)
LEADERS = [
    (2, "Stock", "NASDAQ", "AAA"),
    (3, "Fund", "AMEX", "FFF"),
    (1, "Stock", "NYSE", "BBB"),
]


def make_snapshot(spark, **tickers: dict):
    """Build a snapshot with each ticker's metrics exactly at the filter thresholds unless overridden."""
    rows = [
        {"ticker": ticker, **PASSING_METRICS, **overrides}
        for ticker, overrides in tickers.items()
    ]
    return frame(
        spark,
        SNAPSHOTS,
        [[row.get(column) for column in SNAPSHOTS.columns] for row in rows],
    )


def test_screen_selects_tickers_meeting_any_interpolated_threshold(spark):
    tickers = {
        "A": {"gain_1m": 9.0, "gain_3m": 10.0},
        "B": {"gain_1m": 1.0, "gain_3m": 20.0},
        "C": {"gain_3m": 30.0},
        "D": {"gain_1m": 9.0, "gain_3m": 40.0},
        "E": {},
        "FALLING": {"gain_3m": 999.0, "ma200": 3.0},
    }
    listings_df = frame(spark, PLAIN_LISTINGS, map(listing, tickers))
    screen = run_momentum_screen(make_snapshot(spark, **tickers), listings_df)
    assert screen.thresholds == pytest.approx(
        {"threshold_1m": 9, "threshold_3m": 28, "threshold_6m": None}
    )
    assert collect_sorted_rows(screen.results, "position", "ticker") == [
        (1, "A"),
        (2, "D"),
        (3, "C"),
    ]
    assert (screen.excluded, screen.found) == (1, 3)


def test_outcome_reports_first_failing_stage_per_ticker(spark):
    tickers = {
        "no_listing": {},
        "price": {"close": 1.99, "adr_percent": None},
        "volume": {"avg_dollar_volume": None},
        "adr": {"adr_percent": 6.99},
        "sector": {},
        "industry": {},
        "trend": {"ma200": 2.01},
        "no_gain": {},
        "below_thresholds": {"gain_1m": 1.0},
        "selected": {"gain_1m": 5.0, "ma200": None},
    }
    profiles = {
        "sector": ("Energy", "Biotechnology"),
        "industry": (None, "Biotechnology"),
        "selected": ("energy", "biotechnology"),
    }
    listings = [
        listing(name, *profiles.get(name, ())) for name in [*tickers, "no_bars"][1:]
    ]
    outcomes_df = classify_screen_outcomes(
        make_snapshot(spark, **tickers),
        frame(spark, PLAIN_LISTINGS, listings),
        ScreenRules(excluded_sectors=("Energy",)),
    )
    assert collect_sorted_rows(outcomes_df) == [
        (name, name, 2.0 if name == "below_thresholds" else None)
        for name in sorted([*tickers, "no_bars"])
    ]


def test_screen_requires_21_bars_and_includes_stale_tickers(store):
    stale_date = date(2024, 3, 1)
    bars = [
        row for count in (19, 20, 21) for row in history(f"N{count}", [10.0] * count)
    ]
    bars += history("STOPPED", [10.0] * 30, last=stale_date)
    seed_store(store, bars, map(listing, ["N19", "N20", "N21", "STOPPED"]))
    leaders_df = run_screen(store).rows
    assert collect_sorted_rows(leaders_df, "ticker", "date") == [
        ("N21", FRIDAY),
        ("STOPPED", stale_date),
    ]


def test_watchlist_groups_by_asset_class_in_rank_order(spark):
    assert collect_sorted_rows(
        build_watchlist(frame(spark, RANKED_SCHEMA, LEADERS))
    ) == [("###Funds,AMEX:FFF,###Stocks,NYSE:BBB,NASDAQ:AAA", 3)]


def test_watchlist_with_over_a_million_tickers_exports_as_single_line(spark, tmp_path):
    leaders_df = spark.range(1, 1_000_003).selectExpr(
        "id AS position",
        "'Stock' AS asset_class",
        "'N' AS exchange",
        "string(id) AS ticker",
    )
    exported_df = export_watchlist(leaders_df, str(tmp_path), SUNDAY).rows
    assert collect_sorted_rows(exported_df, "ticker_count") == [(1_000_002,)]
    [line] = read_text_export(
        tmp_path / "scan_results" / "scan_results_2025-06-29"
    ).splitlines()
    assert line.count("###") == 1 and line.endswith(",N:1000000,N:1000001,N:1000002")


def test_rerun_overwrites_watchlist_and_empty_screen_skips_export(store, tmp_path):
    seed_store(
        store, history("A", [9.0] * 21) + history("B", [3.0] * 21), map(listing, "AB")
    )
    export_path = tmp_path / "scan_results" / "scan_results_2025-06-29"

    empty_result = screen_and_export(
        store, str(tmp_path), SUNDAY, ScreenRules(min_close=99)
    )
    assert empty_result.report["found"] == 0
    assert not export_path.parent.exists()
    screen_and_export(store, str(tmp_path), SUNDAY)
    assert read_text_export(export_path) == "###Stocks,NYSE:A,NYSE:B\n"
    screen_and_export(store, str(tmp_path), SUNDAY, ScreenRules(min_close=5))
    assert read_text_export(export_path) == "###Stocks,NYSE:A\n"


def test_inspection_applies_custom_rules(store):
    bars = history("A", [9.0, 3.0]) + history("SHORT", [9.0]) + history("OTHER", [9.0])
    seed_store(
        store, bars, [listing("A", "Energy"), listing("SHORT"), listing("EMPTY")]
    )
    windows = Windows(volume_bars=2)
    rules = ScreenRules(use_trend=False, excluded_sectors=("Energy",), windows=windows)

    inspection_df = inspect_tickers(
        store, ["A", "SHORT", "EMPTY", "UNKNOWN"], rules
    ).rows
    assert collect_sorted_rows(inspection_df, "ticker", "status") == [
        ("A", "ok"),
        ("EMPTY", "no_bars"),
        ("SHORT", "too_few_bars"),
        ("UNKNOWN", "no_listing"),
    ]
    report_df = format_inspection(inspection_df)
    assert collect_sorted_rows(
        report_df, "avg_dollar_volume", "ma200", "checks", "trend"
    ) == [
        ("$24,000,000", "N/A (Not enough data)", "PASS,PASS,FAIL,FAIL,PASS", "INACTIVE")
    ]
    assert collect_sorted_rows(inspect_tickers(store, "OTHER").rows, "status") == [
        ("no_listing",)
    ]


@pytest.mark.parametrize(
    ("rules", "values"),
    [
        (ScreenRules, {"quantile_3m": 1.1}),
        (ScreenRules, {"quantile_1m": float("nan")}),
        (ScreenRules, {"min_close": float("nan")}),
        (Windows, {"adr_bars": 0}),
    ],
)
def test_invalid_rules_raise_value_error(rules, values):
    with pytest.raises(ValueError):
        rules(**values)
