"""Test market-wide views on small datasets with hand-computed expected results."""

from datetime import timedelta

from pytest import approx

from closebell.queries import market as views
from tests.builders import (
    NAN,
    SUNDAY,
    make_bar,
    history,
    listing,
    collect_sorted_rows,
    get_weekdays,
)

MON, TUE, WED, THU, FRI = get_weekdays(5)


def make_gainer_bars(num_bars: int, **last_closes: float) -> list[tuple]:
    """Build ``num_bars`` bars per ticker, all closing at 8 except for the given last close."""
    flat_closes = [8.0] * (num_bars - 1)
    return [
        row
        for ticker, close in last_closes.items()
        for row in history(ticker, [*flat_closes, close])
    ]


def test_single_bar_and_20_bar_liquidity_flags_can_differ(market):
    bars = history("A", [1.0] * 19 + [6.0, 1.0, NAN])
    assert collect_sorted_rows(views.dollar_volume_20_bars(*market(daily_bars=bars)))[
        -4:
    ] == [
        ("A", TUE, 4e6, None, False, False),
        ("A", WED, 24e6, 5e6, True, True),
        ("A", THU, 4e6, 5e6, False, True),
        ("A", FRI, None, None, False, False),
    ]


def test_weekly_bars_end_on_sunday_and_ignore_nulls_per_column(market):
    next_monday = SUNDAY + timedelta(days=1)
    bars = [
        ("A", TUE, NAN, 9.0, 2.0, 3.0, 10),
        ("A", WED, 4.0, NAN, -1.0, 5.0, None),
        ("A", SUNDAY, 6.0, 7.0, None, None, 5),
        ("A", next_monday, None, None, None, None, None),
    ]
    assert collect_sorted_rows(views.weekly_bars(*market(daily_bars=bars))) == [
        ("A", MON, 4, 9, -1, 5, 15, 3),
        ("A", next_monday, None, None, None, None, None, 1),
    ]


def test_lookup_trims_tickers_and_does_not_require_listing(market):
    dataset = market(
        daily_bars=[make_bar(ticker, MON) for ticker in "ABC"],
        listings=[listing("A", "Tech")],
        repair_list=enumerate(["A", " A\t", "B\r", "c", "", "NOBARS"]),
    )
    assert collect_sorted_rows(views.lookup_ticker_bars(*dataset)) == [
        (*make_bar("A", MON), "NYSE", "Stock", "Tech", None),
        (*make_bar("B", MON), None, None, None, None),
    ]


def test_breadth_excludes_unlisted_tickers_and_counts_close_at_average_as_above(market):
    bars = make_gainer_bars(
        200, UP=9.0, FLAT=8.0, DOWN=7.0, UNLISTED=9.0
    ) + make_gainer_bars(2, YOUNG=9.0)
    dataset = market(
        daily_bars=bars, listings=map(listing, ["UP", "FLAT", "DOWN", "YOUNG"])
    )
    assert collect_sorted_rows(views.market_breadth(*dataset))[-2:] == [
        (THU, "NYSE", 4, 0, 0, None, 0, 0),
        (FRI, "NYSE", 4, 3, 2, approx(2 / 3), 2, 1),
    ]


def test_crossover_requires_moving_average_on_previous_bar(market):
    bars = history("A", [8.0] * 200 + [6.0, 6.0, 6.0, 16.0]) + make_gainer_bars(
        200, FIRST_SIDE=6.0
    )
    assert collect_sorted_rows(views.trend_crossovers(*market(daily_bars=bars))) == [
        ("A", TUE, "down", 6, approx(7.99), None),
        ("A", FRI, "up", 16, approx(8.01), 3),
    ]


def test_equal_gains_have_equal_relative_strength(market, any_size):
    bars = make_gainer_bars(126, A=8.0, B=10.0, C=10.0, D=16.0) + history(
        "ALONE", [8.0] * 126, last=THU
    )
    bars += make_gainer_bars(125, E=9.0)
    assert collect_sorted_rows(
        views.relative_strength_ranks(*market(daily_bars=bars))
    ) == [
        ("A", FRI, 0, 4, 0),
        ("ALONE", THU, 0, 1, 0),
        ("B", FRI, 25, 4, approx(1 / 3)),
        ("C", FRI, 25, 4, approx(1 / 3)),
        ("D", FRI, 100, 4, 1),
    ]


def test_each_known_industry_has_up_to_three_top_gainers(market):
    industries = {**dict.fromkeys("ABCD", "Chips"), "E": "chips", "F": "N/A"}
    dataset = market(
        daily_bars=make_gainer_bars(21, A=10.0, B=10.0, C=10.0, D=12.0, E=8.0, F=16.0),
        listings=[
            listing(ticker, None, industry) for ticker, industry in industries.items()
        ],
    )
    assert collect_sorted_rows(views.top_gainers_by_industry(*dataset)) == [
        *[
            (FRI, "Chips", 1, "D", 50),
            (FRI, "Chips", 2, "A", 25),
            (FRI, "Chips", 3, "B", 25),
        ],
        (FRI, "chips", 1, "E", 0),
    ]


def test_momentum_rolls_up_by_industry_sector_and_market(market):
    profiles = [
        ("A", "Tech", "Chips"),
        ("B", "Tech", "Chips"),
        ("C", "Tech", ""),
        ("D", "Error"),
    ]
    dataset = market(
        daily_bars=make_gainer_bars(63, A=8.0, B=16.0, C=16.0, D=10.0, UNLISTED=80.0),
        listings=[listing(*profile) for profile in profiles],
    )
    assert collect_sorted_rows(views.industry_momentum(*dataset)) == [
        ("industry", "Tech", "Chips", 2, 50, 50, 100, "B"),
        ("industry", "Tech", "Unknown", 1, 100, 100, 100, "C"),
        ("industry", "Unknown", "Unknown", 1, 25, 25, 25, "D"),
        ("market", "All", "All", 4, 56.25, 62.5, 100, "B"),
        ("sector", "Tech", "All", 3, approx(200 / 3), 100, 100, "B"),
        ("sector", "Unknown", "All", 1, 25, 25, 25, "D"),
    ]
