"""Incremental loading: find the bars missing from the store and the feed rows that supply them.

A ticker's *high-water mark* is the date of its last stored bar. A listed ticker is ``new`` if it
has none, ``stale`` if it precedes the required date, and otherwise ``current``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import LoadRules
from closebell.functions.dates import iso_date
from closebell.operators.bars import nan_to_null
from closebell.operators.feed import HAS_OPEN, newest_bars, max_by_columns
from closebell.operators.materialize import JoinSide, prepare_join_side
from closebell.operators.ordering import with_global_position
from closebell.schemas import BAR_KEY, BAR_VALUE_COLUMNS

REQUEST_BATCH_SIZE = 500

Deduplicator = Callable[[DataFrame], DataFrame]


def get_high_water_marks(bars: DataFrame) -> DataFrame:
    """Return each ticker's high-water mark as ``last_date``."""
    return bars.groupBy("ticker").agg(F.expr("max(date) AS last_date"))


def load_status(rules: LoadRules) -> Column:
    """Classify a ticker as ``new``, ``stale`` or ``current`` from its ``last_date`` column."""
    return F.expr(f"""CASE WHEN last_date IS NULL THEN 'new'
                 WHEN last_date < DATE '{rules.required_date}' THEN 'stale'
                 ELSE 'current' END""")


def build_fetch_plan(
    listings: DataFrame,
    high_water_marks: DataFrame,
    rules: LoadRules,
    batch_size: int = REQUEST_BATCH_SIZE,
) -> DataFrame:
    """Split the sorted tickers into request batches and assign each ticker a start date.

    Stale tickers in a batch share one request, so they all start the day after their earliest
    high-water mark.
    """
    numbered = with_global_position(listings.select("ticker"), ["ticker"]).frame
    min_last_date = (
        "min(IF(status = 'stale', last_date, NULL)) OVER (PARTITION BY batch_id)"
    )
    return (
        numbered.join(high_water_marks, "ticker", "left")
        .select(
            "ticker",
            "position",
            F.expr(f"(position - 1) DIV {batch_size} + 1 AS batch_id"),
            load_status(rules).alias("status"),
            "last_date",
        )
        .selectExpr(
            "*",
            f"""CASE status WHEN 'new' THEN DATE '{rules.backfill_start}'
                            WHEN 'stale' THEN date_add({min_last_date}, 1) END AS start_date""",
        )
    )


def build_download_requests(plan: DataFrame) -> DataFrame:
    """Group a plan from :func:`build_fetch_plan` into requests, at most two per batch."""
    return (
        plan.filter("status != 'current'")
        .groupBy("batch_id", "status", "start_date")
        .agg(
            F.expr("count(*) AS ticker_count"),
            F.expr("listagg(ticker, ',') WITHIN GROUP (ORDER BY ticker) AS tickers"),
        )
    )


def find_due_tickers(
    listings: DataFrame, high_water_marks: DataFrame, rules: LoadRules
) -> JoinSide:
    """Return the new and stale tickers, each with its first missing date."""
    due_tickers = _get_first_missing_dates(listings, high_water_marks, rules).filter(
        "status != 'current'"
    )
    return prepare_join_side(
        due_tickers,
        new_tickers=F.expr("count_if(status = 'new')"),
        stale_tickers=F.expr("count_if(status = 'stale')"),
        first_wanted=F.expr(f"string(min(greatest(first_missing, DATE '{date.min}')))"),
    )


def count_due_tickers(due_tickers: JoinSide) -> dict[str, int]:
    """Return the counts of new and stale tickers."""
    return {
        name: due_tickers.metrics[name] for name in ("new_tickers", "stale_tickers")
    }


def get_earliest_fetch_date(due_tickers: JoinSide, rules: LoadRules) -> date:
    """Return the earliest date any due ticker needs, or ``rules.as_of`` if none is due."""
    return date.fromisoformat(due_tickers.metrics["first_wanted"] or str(rules.as_of))


def find_missing_bars(
    feed_rows: DataFrame, due_tickers: JoinSide, deduplicate: Deduplicator = newest_bars
) -> DataFrame:
    """Return the feed bars that the due tickers are missing, with each ticker's ``status``.

    ``deduplicate`` keeps one row per ticker and date. If the due tickers can be broadcast, they
    filter the rows before that shuffle. Otherwise they are joined only after deduplication has
    removed the skew on ticker.
    """
    if due_tickers.is_broadcast:
        feed_rows = _filter_from_first_missing_date(feed_rows, due_tickers.frame).drop(
            "status"
        )
    return _filter_from_first_missing_date(deduplicate(feed_rows), due_tickers.frame)


def replay_incremental_loads(
    feed_rows: DataFrame,
    listings: DataFrame,
    high_water_marks: JoinSide,
    rules: LoadRules,
) -> DataFrame:
    """Return the bars that loading the downloads sequentially would append.

    Each download advances the ticker's high-water mark, so a bar is appended only from the first
    download that contains it, and only if no earlier download contained a later date.
    """
    if high_water_marks.is_broadcast:
        feed_rows = feed_rows.join(high_water_marks.frame, "ticker", "left").filter(
            "(date <= last_date) IS NOT TRUE"
        )
    first_missing_dates = _get_first_missing_dates(
        listings, high_water_marks.frame, rules
    )
    window_spec = "PARTITION BY ticker ORDER BY date DESC ROWS UNBOUNDED PRECEDING"
    return (
        _filter_from_first_missing_date(
            _deduplicate_keep_first(feed_rows), first_missing_dates
        )
        .selectExpr(
            "* EXCEPT (status)",
            f"min(download_id) OVER ({window_spec}) AS first_to_reach",
        )
        .filter("download_id = first_to_reach")
        .drop("first_to_reach")
    )


def revised_bars(latest_feed_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the feed bars to upsert: new keys (``inserted``) and changed values (``updated``)."""
    values_struct = f"struct({', '.join(BAR_VALUE_COLUMNS)})"
    stored = nan_to_null(bars).selectExpr(*BAR_KEY, f"{values_struct} AS stored")
    return (
        latest_feed_bars.join(stored, list(BAR_KEY), "left")
        .filter(f"stored IS DISTINCT FROM {values_struct}")
        .selectExpr(
            *latest_feed_bars.columns,
            "IF(stored IS NULL, 'inserted', 'updated') AS change_type",
        )
    )


def validate_downloads(feed: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Check whether each download, appended as is and on its own, keeps the store's keys valid.

    ``verdict`` is ``rejected`` for invalid or duplicate keys, ``empty`` if no bar is newer than
    its ticker's high-water mark, and otherwise ``accepted``.
    """
    flagged_rows = (
        feed.withColumn("date", iso_date("date"))
        .join(prepare_join_side(high_water_marks).frame, "ticker", "left")
        .selectExpr(
            "download_id",
            *BAR_KEY,
            f"{HAS_OPEN} AND (ticker IS NULL OR date IS NULL) AS is_bad",
            f"{HAS_OPEN} AND NOT is_bad AND (last_date IS NULL OR date > last_date) AS is_new",
        )
    )
    # Null out keys that are not new so partial aggregation combines their rows before the shuffle.
    key_counts = flagged_rows.groupBy(
        "download_id",
        "is_new",
        *(F.expr(f"IF(is_new, {name}, NULL)") for name in BAR_KEY),
    ).agg(F.expr("count(*) AS row_count"), F.expr("count_if(is_bad) AS bad_key_rows"))
    return (
        key_counts.groupBy("download_id")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(bad_key_rows) AS bad_key_rows"),
            F.expr("count_if(is_new) AS new_keys"),
            F.expr("count_if(is_new AND row_count > 1) AS repeated_keys"),
        )
        .selectExpr(
            "*",
            """CASE WHEN bad_key_rows > 0 OR repeated_keys > 0 THEN 'rejected'
                    WHEN new_keys = 0 THEN 'empty'
                    ELSE 'accepted' END AS verdict""",
        )
    )


def compare_reload(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ticker's bar count before a reload and summary statistics after it."""
    summary = after.groupBy("ticker").agg(
        F.expr("count(*) AS bars_after"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("avg(close) AS mean_close"),
        F.expr("try_sum(volume) AS total_volume"),
    )
    return (
        before.groupBy("ticker")
        .agg(F.expr("count(*) AS bars_before"))
        .join(summary, "ticker", "full")
        .fillna(0, ["bars_before", "bars_after"])
    )


def _get_first_missing_dates(
    listings: DataFrame, high_water_marks: DataFrame, rules: LoadRules
) -> DataFrame:
    return listings.join(high_water_marks, "ticker", "left").select(
        "ticker",
        load_status(rules).alias("status"),
        F.expr(
            f"coalesce(date_add(last_date, 1), DATE '{rules.backfill_start}') AS first_missing"
        ),
    )


def _filter_from_first_missing_date(
    feed_rows: DataFrame, first_missing_dates: DataFrame
) -> DataFrame:
    return (
        feed_rows.join(first_missing_dates, "ticker")
        .filter("date >= first_missing")
        .drop("first_missing")
    )


def _deduplicate_keep_first(feed_rows: DataFrame) -> DataFrame:
    # The bitwise complement reverses the order of the ids and cannot overflow.
    return feed_rows.groupBy(*BAR_KEY).agg(
        *max_by_columns("~download_id", [*BAR_VALUE_COLUMNS, "download_id"])
    )
