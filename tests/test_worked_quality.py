"""Test feed and bar quality checks against hand-computed results. Invalid rows are synthetic."""

import json
from datetime import date

import numpy as np
from pytest import approx

from closebell.queries import listings, maintenance, prices
from tests.builders import (
    NAN,
    make_bar,
    make_feed_row,
    history,
    listing,
    response,
    collect_sorted_rows,
    get_weekdays,
)

MON, TUE, WED, THU, FRI = get_weekdays(5)


def test_each_directory_line_gets_first_matching_outcome(market):
    primary = {
        "Symbol|Security Name": "header",
        "A|x": "kept",
        "A|y": "duplicate",
        "a|x": "kept",
        "": "no_symbol",
        "A.B|x": "special_symbol",
        "File Creation Time: 1.2|": "trailer",
    }
    other = {
        "A|x|N": "duplicate",
        "B$|x|Z": "other_exchange",
        "C|x": "other_exchange",
        "C|x|P": "kept",
    }
    dataset = market(
        primary_directory=enumerate(primary, 9), other_directory=enumerate(other)
    )
    outcomes = [
        row[-1]
        for row in collect_sorted_rows(listings.directory_line_outcomes(*dataset))
    ]
    assert outcomes == [*other.values(), *primary.values()]


def test_key_check_validates_each_download_independently(market):
    feed = [
        *[
            make_feed_row(1, "A", TUE),
            make_feed_row(1, "NEW", MON),
            make_feed_row(1, None, MON, NAN),
        ],
        *[make_feed_row(2, "A", MON)] * 2,
        *[make_feed_row(3, "A", TUE)] * 2,
        *[make_feed_row(4, "A", "2025-02-30"), make_feed_row(4, None, TUE)],
    ]
    dataset = market(daily_bars=[make_bar("A", MON)], price_feed=feed)
    assert collect_sorted_rows(prices.append_key_check(*dataset)) == [
        (1, 3, 0, 2, 0, "accepted"),
        (2, 2, 0, 0, 0, "empty"),
        (3, 2, 0, 1, 1, "rejected"),
        (4, 2, 2, 0, 0, "rejected"),
    ]


def test_delivery_lag_uses_utc_date_of_first_delivery(market):
    # Download 0 is at 00:00 on Saturday, and each subsequent ID is one minute later.
    feed = [
        make_feed_row(-1, "A", THU),
        make_feed_row(5, "A", THU, 11.0),
        *[make_feed_row(0, "B", THU)] * 2,
    ]
    feed += [
        make_feed_row(1440, "C", THU),
        make_feed_row(1441, "C", THU),
        make_feed_row(1, "C", THU, NAN),
    ]
    assert collect_sorted_rows(prices.feed_delivery_lag(*market(price_feed=feed))) == [
        (THU, 3, 2, 2, 3, 2, 1)
    ]


def test_heavy_hitter_threshold_is_one_percent_of_non_null_ticker_rows(market):
    tickers = ["HEAVY"] * 3 + [None] * 50 + [f"T{i}" for i in range(297)]
    dataset = market(
        price_feed=[make_feed_row(1, ticker, MON, NAN) for ticker in tickers]
    )
    assert collect_sorted_rows(prices.heavy_feed_tickers(*dataset)) == [
        ("HEAVY", 3, 300)
    ]


def test_store_status_counts_pending_work_per_job(market):
    bars = [
        make_bar("CURRENT", FRI),
        make_bar("STALE", THU),
        make_bar("STALE", date(2025, 4, 29)),
        make_bar("X", MON),
    ]
    listing_rows = [listing("CURRENT", ""), listing("STALE", "Error"), listing("NEW")]
    dataset = market(
        daily_bars=bars, listings=[*listing_rows, ("F", "AMEX", "Fund", "N/A", None)]
    )
    assert collect_sorted_rows(maintenance.store_status(*dataset)) == [
        ("AMEX", "Fund", 1, 0, 0, 0, 1, 0, 0, 0),
        ("NYSE", "Stock", 3, 3, 2, 1, 1, 1, 1, 1),
    ]


def test_coverage_and_gaps_count_only_observed_trading_days(market):
    bars = [
        make_bar("A", MON),
        make_bar("A", FRI, NAN),
        make_bar("B", TUE),
        make_bar("B", THU),
    ]
    dataset = market(daily_bars=bars, listings=map(listing, "AC"))
    assert collect_sorted_rows(maintenance.history_coverage(*dataset)) == [
        ("A", True, 2, MON, FRI, 1, 2, 0),
        ("B", False, 2, TUE, THU, 0, 0, 1),
        ("C", True, 0, None, None, 0, None, None),
    ]
    assert collect_sorted_rows(maintenance.history_gaps(*dataset)) == [
        ("A", TUE, THU, 2)
    ]


def test_sanity_audit_reports_multiple_problems_per_bar(market):
    bars = [
        ("SOUND", MON, 1.0, 2.0, 1.0, 2.0, 0),
        ("OUT", MON, 3.0, 2.0, 1.0, NAN, 5),
        ("SWAPPED", MON, 0.0, 1.0, 2.0, 9.0, -1),
    ]
    assert collect_sorted_rows(
        maintenance.bar_sanity_audit(*market(daily_bars=bars)), "ticker", "problem"
    ) == [
        ("OUT", "missing_value"),
        ("OUT", "outside_range"),
        ("SWAPPED", "high_below_low"),
        ("SWAPPED", "negative_volume"),
        ("SWAPPED", "non_positive_price"),
    ]


def test_second_pass_detects_outlier_masked_by_larger_one(market):
    # The standard deviation is about 0.3 with both outliers, 0.05 without the larger, 0.01 with neither.
    closes = np.exp(np.cumsum([0.0, *[0.01, -0.01] * 50, 0.5, -3.0])).tolist()
    assert collect_sorted_rows(
        maintenance.return_outliers(*market(daily_bars=history("A", closes)))
    ) == [
        ("A", THU, approx(0.5), 2),
        ("A", FRI, approx(-3), 1),
    ]


def test_fund_sector_exposure_uses_latest_valid_holdings(market):
    valid = [("Oil", 1), ("Oil", 0.5), ("Café ", 2.5)]
    invalid = [
        ("Oil", "1"),
        ("Oil", True),
        ("Oil", 0),
        ("Oil", -1),
        ("", 1),
        (7, 1),
        (None, 1),
    ]
    holdings = [
        {"sector": sector, "weight": weight} for sector, weight in valid + invalid
    ]
    payload = json.dumps({"holdings": [*holdings, None, 3, holdings[:1]]})
    responses = [
        response(1, "F", '{"holdings": [{"sector": "Old", "weight": 1}]}'),
        *[response(2, "F", payload)] * 2,
        response(3, "F", '{"holdings": "[]"}'),
        response(4, "F", '{"holdings": []}', error="timed out"),
        *[response(5, "STOCK", payload), response(6, "EMPTIED", payload)],
        response(7, "EMPTIED", '{"holdings": []}'),
    ]
    funds = [(ticker, "AMEX", "Fund", None, None) for ticker in ("F", "EMPTIED")]
    dataset = market(listings=[*funds, listing("STOCK")], profile_responses=responses)
    assert collect_sorted_rows(listings.fund_sector_exposure(*dataset)) == [
        ("F", "Café ", 1, 2.5, 0.625),
        ("F", "Oil", 2, 1.5, 0.375),
    ]
