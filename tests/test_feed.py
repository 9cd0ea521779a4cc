"""Tests for conforming the price feed, with and without ticker skew."""

import pytest

from closebell.operators.feed import conform_feed
from closebell.schemas import PRICE_FEED
from closebell.session import MAX_GROUP_ROWS_KEY
from tests.builders import (
    FRIDAY,
    SUNDAY,
    make_bar,
    make_feed_row,
    frame,
    collect_sorted_rows,
    settings,
    stage_totals,
    get_weekdays,
)


@pytest.mark.parametrize("copies", [2, 2000])
def test_shuffles_bars_once_and_preaggregates_skewed_tickers(
    spark, event_log_dir, copies
):
    keys = [(ticker, day) for ticker in "ABCDE" for day in get_weekdays(200)]
    duplicates = [make_feed_row(i, "Z", FRIDAY, float(i)) for i in (2, 7, 3)] * copies
    feed_df = frame(
        spark, PRICE_FEED, [make_feed_row(1, *key) for key in keys] + duplicates
    )
    with settings(spark, {MAX_GROUP_ROWS_KEY: "500"}), stage_totals(
        spark, event_log_dir
    ) as metrics:
        rows = collect_sorted_rows(conform_feed(feed_df, SUNDAY))
    assert rows == [
        *((*make_bar(*key), 1, 1) for key in keys),
        (*make_bar("Z", FRIDAY, 7.0), 7, 3),
    ]
    assert metrics["shuffle.write.recordsWritten"] < 1.2 * len(keys)
