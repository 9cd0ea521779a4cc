"""Test stock split detection and adjustment, including price moves that only resemble splits."""

import numpy as np
import pytest

from closebell.operators.splits import adjust_for_splits, find_splits
from closebell.queries import maintenance, maintenance_sql, screening
from closebell.queries.common_sql import BARS
from tests import odd_market
from tests.builders import (
    PLAIN_BARS,
    make_feed_row,
    frame,
    history,
    listing,
    collect_sorted_rows,
    get_weekdays,
)
from tests.comparison import assert_same_rows, run_sql, fetch_sql_rows

DAYS = get_weekdays(12)
TRUE = history("A", [20 + 0.25 * i for i in range(12)])


def to_pre_split_bars(rows: list[tuple], factor: float) -> list[tuple]:
    """Return the bars as quoted before a ``factor``-for-1 split."""
    return [
        (*row[:2], *(p * factor for p in row[2:6]), round(row[6] / factor))
        for row in rows
    ]


@pytest.mark.parametrize(
    "redelivered_from", [0, 3], ids=["whole history", "last days only"]
)
def test_split_and_reverse_split_round_trip(spark, redelivered_from):
    stored_rows = (
        to_pre_split_bars(TRUE[:4], 0.25) + to_pre_split_bars(TRUE[4:8], 2.5) + TRUE[8:]
    )
    stored_df = frame(spark, PLAIN_BARS, stored_rows)
    feed_rows = (
        to_pre_split_bars(TRUE[:redelivered_from], 0.25) + TRUE[redelivered_from:]
    )
    latest_df = frame(
        spark, PLAIN_BARS, [row for row in feed_rows if row[1] not in DAYS[7:9]]
    )

    assert collect_sorted_rows(find_splits(stored_df, latest_df)) == [
        ("A", DAYS[4], 0.1),
        ("A", DAYS[8], 2.5),
    ]
    adjusted = collect_sorted_rows(adjust_for_splits(stored_df, latest_df))
    np.testing.assert_allclose(
        [row[2:7] for row in adjusted], [row[2:] for row in TRUE]
    )


def test_ignores_crashes_bad_ticks_and_splits_after_stored_history(spark):
    crash = history("CRASH", [20.0] * 3 + [10.0] * 3)
    stored = crash + history("TICK", [5.0, 5.0, 50.0, 5.0]) + to_pre_split_bars(TRUE, 2)
    latest = crash + history("TICK", [5.0] * 4) + TRUE
    assert find_splits(
        frame(spark, PLAIN_BARS, stored), frame(spark, PLAIN_BARS, latest)
    ).isEmpty()


def test_reverse_split_ticker_passes_only_unadjusted_screen(spark, tmp_path):
    flat = history("FLAT", [20.0] * 24)
    rising = history("RISING", [20.0 + i for i in range(24)])
    tables = {
        "daily_bars": to_pre_split_bars(flat[:12], 0.1) + flat[12:] + rising,
        "listings": [listing("FLAT"), listing("RISING")],
        "price_feed": [make_feed_row(1, "FLAT", day, 20.0) for day in get_weekdays(24)],
    }
    dataset_dir = odd_market.write(tmp_path, tables)
    assert collect_sorted_rows(
        screening.momentum_screen(spark, dataset_dir), "ticker"
    ) == [("FLAT",)]
    assert collect_sorted_rows(
        maintenance.split_adjusted_screen(spark, dataset_dir), "ticker"
    ) == [("RISING",)]


def test_split_adjustment_preserves_all_bars_and_is_reversible(spark, data_dir):
    price_exprs = [
        f"{name} * split_factor AS {name}" for name in ("open", "high", "low", "close")
    ]
    unadjusted_df = maintenance.split_adjusted_bars(spark, data_dir).selectExpr(
        "ticker", "date", *price_exprs
    )
    assert_same_rows(
        unadjusted_df, run_sql(f"SELECT * EXCLUDE (volume) FROM {BARS}", data_dir)
    )


def test_every_rebased_sample_history_matches_a_detected_split(spark, large_sample_dir):
    splits_df = maintenance.detected_splits(spark, large_sample_dir)
    ratios = dict(collect_sorted_rows(splits_df, "ticker", "split_ratio"))
    rebased = fetch_sql_rows(maintenance_sql.REBASED_HISTORIES, large_sample_dir)
    assert rebased
    for ticker, *_, median_ratio in rebased:
        assert ratios[ticker] == pytest.approx(median_ratio, rel=0.01)
