"""Test screen variants and history on small datasets with hand-computed expected results."""

import pytest
from pytest import approx

from closebell.operators.backtest import forward_returns
from closebell.queries import screening
from closebell.queries.dataset import read_market
from tests.builders import (
    NAN,
    make_bar,
    history,
    listing,
    collect_sorted_rows,
    get_weekdays,
)

DAYS = get_weekdays(25)


@pytest.fixture
def today(market):
    """Build a screening dataset. Inline comments give each candidate's 1, 3 and 6-month gains."""
    closes = {
        "A": [4.0] + [8.0] * 124 + [9.0],  # 12.5, 12.5, 125
        "B": [8.0] * 125 + [10.0],  # 25, 25, 25
        "C": [8.0] * 125 + [10.0],  # 25, 25, 25
        "D": [8.0] * 125 + [12.0],  # 50, 50, 50
        "E": [8.0] * 20 + [11.0],  # 37.5
        "F": [8.0] * 21,  # 0
        "BIO": [8.0] * 125 + [16.0],
        "FALL": [20.0] * 199 + [10.0],
        "PENNY": [1.5] * 21,
        "UNLISTED": [8.0] * 20 + [80.0],
    }
    sectors = {"A": "Tech", "B": "Tech", "C": "Energy", "E": "N/A", "F": ""}
    listing_rows = [
        listing(ticker, sectors.get(ticker))
        for ticker in [*"ABCDEF", "FALL", "PENNY", "NOBARS"]
    ]
    return market(
        daily_bars=[row for item in closes.items() for row in history(*item)],
        listings=[*listing_rows, listing("BIO", "Health", "Biotechnology")],
        screen_settings=[
            (1, 1, 5e6, 7.0, 2.0, 1.0, 1.0, 1.0, True, [], []),
            (2, 2, 4e7, 7.0, 2.0, 0.0, 0.0, 0.0, False, ["Health", None], []),
            (3, 1, NAN, 7.0, 2.0, 0.5, 0.5, 0.5, True, [], []),
        ],
    )


@pytest.fixture
def past(market):
    """Build a dataset with 1-month gains from day 20: UP 0, 100, 0, 0, 100; GAP 25, 25, no bar, 50, 50."""
    gap_bars = history("GAP", [8.0] * 20 + [10.0] * 3 + [12.0] * 2)
    del gap_bars[22]
    up_bars = history("UP", [8.0] * 21 + [16.0, 8.0, 8.0, 16.0])
    return market(
        daily_bars=gap_bars + up_bars, listings=[listing("GAP"), listing("UP")]
    )


def test_candidates_pass_every_criterion(today):
    assert collect_sorted_rows(
        screening.screen_candidates(*today), "ticker", "gain_1m", "gain_6m"
    ) == [
        ("A", 12.5, 125),
        ("B", 25, 25),
        ("D", 50, 50),
        ("E", 37.5, None),
        ("F", 0, None),
    ]


def test_thresholds_count_ties_and_interpolate(today):
    assert collect_sorted_rows(screening.gain_thresholds(*today)) == [
        ("1m", 0.5, 6, 25, 4),
        ("3m", 0.6, 4, 25, 3),
        ("6m", 0.6, 4, approx(45), 2),
    ]


def test_leaders_include_ties_at_threshold_ordered_by_ticker(today):
    leaders = screening.leaders_by_horizon(*today)
    assert collect_sorted_rows(
        leaders, "horizon", "position", "ticker", "horizons_led"
    ) == [
        *[("1m", 1, "D", 3), ("1m", 2, "E", 1), ("1m", 3, "B", 2), ("1m", 4, "C", 2)],
        *[("3m", 1, "D", 3), ("3m", 2, "B", 2), ("3m", 3, "C", 2)],
        *[("6m", 1, "A", 1), ("6m", 2, "D", 3)],
    ]


def test_funnel_counts_remaining_tickers_at_each_stage(today):
    assert collect_sorted_rows(screening.screen_funnel(*today)) == [
        (10, 9, 8, 7, 6, 5, 2)
    ]


def test_sector_leaders_use_per_sector_thresholds_and_group_placeholders_as_unknown(
    today,
):
    leaders = screening.sector_leaders(*today)
    assert collect_sorted_rows(
        leaders, "sector", "position", "ticker", "sector_candidates"
    ) == [
        ("Energy", 1, "C", 1),
        *[("Tech", 1, "B", 2), ("Tech", 2, "A", 2)],
        *[("Unknown", 1, "D", 3), ("Unknown", 2, "E", 3)],
    ]


def test_sweep_applies_each_setting_independently(today):
    sweep_df = screening.screen_settings_sweep(*today)
    assert collect_sorted_rows(
        sweep_df, "setting_id", "position", "ticker", "avg_dollar_volume"
    ) == [
        *[(1, 1, "BIO", 64e6), (1, 2, "A", 36e6)],
        *[(2, 1, "D", 40e6), (2, 2, "FALL", 60e6)],
    ]


def test_watchlist_changes_reports_week_over_week_diff(market):
    closes = {"OLD": [16.0] + [8.0] * 5, "NEW": [8.0] * 5 + [16.0], "BOTH": [12.0] * 6}
    bars = [
        row
        for ticker, recent in closes.items()
        for row in history(ticker, [8.0] * 20 + recent)
    ]
    dataset = market(daily_bars=bars, listings=map(listing, closes))
    assert collect_sorted_rows(screening.watchlist_changes(*dataset)) == [
        ("BOTH", "stayed", 2, 2, 50, 50),
        ("NEW", "entered", None, 1, None, 100),
        ("OLD", "left", 1, None, 100, None),
    ]


def test_screen_history_forward_fills_missing_day_without_lookahead(past):
    assert collect_sorted_rows(
        screening.screen_history(*past), "screen_date", "ticker", "date", "gain_1m"
    ) == [
        (DAYS[20], "GAP", DAYS[20], 25),
        (DAYS[21], "UP", DAYS[21], 100),
        (DAYS[22], "GAP", DAYS[21], 25),
        (DAYS[23], "GAP", DAYS[23], 50),
        (DAYS[24], "UP", DAYS[24], 100),
    ]


def test_streak_ends_when_ticker_leaves_watchlist(past):
    assert collect_sorted_rows(screening.leader_streaks(*past)) == [
        ("GAP", DAYS[20], DAYS[20], 1, 1, False),
        ("GAP", DAYS[22], DAYS[23], 2, 1, False),
        ("UP", DAYS[21], DAYS[21], 1, 1, False),
        ("UP", DAYS[24], DAYS[24], 1, 1, True),
    ]


def test_forward_return_horizon_counts_bars_per_ticker(past):
    returns = forward_returns(*read_market(*past), bars_ahead=2)
    assert collect_sorted_rows(
        returns, "screen_date", "cohort", "winners", "mean_return"
    ) == [
        # With 20 bars a ticker has an ADR but no gain yet, so it is an unselected candidate.
        (DAYS[19], "passed_over", 2, 62.5),
        *[(DAYS[20], "passed_over", 0, 0), (DAYS[20], "selected", 1, approx(20))],
        *[(DAYS[21], "passed_over", 1, approx(20)), (DAYS[21], "selected", 0, -50)],
        (DAYS[22], "passed_over", 1, 100),
    ]


def test_median_forward_return_averages_middle_values_of_even_cohort(market):
    last_closes = {"A": 4.0, "B": 8.0, "C": 10.0, "D": 24.0}
    bars = [
        row
        for ticker, close in last_closes.items()
        for row in history(ticker, [8.0] * 41 + [close])
    ]
    dataset = market(daily_bars=bars, listings=map(listing, last_closes))
    returns = screening.screen_forward_returns(*dataset)
    assert collect_sorted_rows(returns) == [
        (get_weekdays(23)[0], "passed_over", 4, 0, 0, 0),
        (get_weekdays(22)[0], "selected", 4, 2, 43.75, 12.5),
    ]


def test_backtest_compounds_next_day_returns(past):
    assert collect_sorted_rows(screening.screen_backtest(*past)) == [
        *((day, 0, 0, 1, 0, 0) for day in DAYS[1:20]),
        (DAYS[20], 0, 0, 1, 0, 1),
        (DAYS[21], 1, 0, 1, 0, 1),
        (DAYS[22], 1, -0.5, 0.5, 0.5, 1),
        (DAYS[23], 1, approx(0.2), approx(0.6), approx(0.4), 0),
        (DAYS[24], 1, 0, approx(0.6), approx(0.4), 1),
    ]


def test_backtest_treats_zero_close_as_missing_and_reports_partial_turnover(market):
    bars = [make_bar(ticker, day) for ticker in "AB" for day in DAYS[:21]]
    bars += [make_bar("A", DAYS[21], 0.0), make_bar("B", DAYS[21], 15.0)]
    actual = collect_sorted_rows(
        screening.screen_backtest(*market(daily_bars=bars, listings=map(listing, "AB")))
    )
    assert actual[-1] == (DAYS[21], 2, 0.25, 1.25, 0, 0.5)


def test_report_export_quotes_csv_fields_only_when_needed(market):
    bars = history("A", [8.0] * 20 + [10.0]) + history("B", [8.0] * 20 + [10.0])
    listing_rows = [listing("A", 'Say "when"\r\n', " padded "), listing("B", None, "")]
    shared_fields = '2025-06-27,$10.00,12.50%,"$40,000,000",25.00%,N/A,N/A'
    expected_lines = [
        "ticker,date,close,adr_percent,avg_dollar_volume,gain_1m,gain_3m,gain_6m,sector,industry",
        f'A,{shared_fields},"Say ""when""\r\n", padded ',
        f"B,{shared_fields},,",
    ]
    report_df = screening.screen_report_export(
        *market(daily_bars=bars, listings=listing_rows)
    )
    assert collect_sorted_rows(report_df) == [
        ("scan_report_2025-06-29", *line) for line in enumerate(expected_lines)
    ]
