"""Validation, deduplication and delivery statistics for the raw price feed.

The feed can be heavily skewed towards one ticker or one bar. Skewed rows are always aggregated
first, so Spark's partial aggregation reduces them before the shuffle. Only tickers whose row counts
are known to be small go directly into a window function.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import iso_date, looks_like_iso_date, utc_day, utc_hour
from closebell.operators.bars import nan_to_null
from closebell.operators.materialize import Materialized, prepare_join_side, materialize
from closebell.operators.ordering import get_group_size_bound, with_previous
from closebell.schemas import BAR_KEY, BAR_VALUE_COLUMNS, BARS
from closebell.session import get_max_group_rows, estimate_sort_partitions

HAS_OPEN = "(nanvl(open, NULL) IS NOT NULL)"

# A HyperLogLog sketch with 2^14 buckets has a standard error of about 0.8%.
_SKETCH_BITS = 14


def has_invalid_key() -> Column:
    """Return a predicate matching raw rows that lack a ticker or a valid date."""
    return F.isnull("ticker") | F.isnull(iso_date("date"))


def filter_valid_rows(
    feed: DataFrame, as_of: date | Column, since: date = date.min
) -> DataFrame:
    """Return rows with a ticker, an open and a valid date from ``since`` to ``as_of``.

    The ``date`` column is cast to a date.
    """
    # Comparing as strings pushes the date range down to the scan and matches the pattern only once.
    in_date_range = F.col("date").between(str(since), F.lit(as_of).cast("string"))
    return (
        nan_to_null(feed.filter(looks_like_iso_date("date") & in_date_range))
        .withColumn("date", F.expr("try_cast(date AS DATE)"))
        .filter("ticker IS NOT NULL AND open IS NOT NULL AND date IS NOT NULL")
    )


def filter_rejected_rows(feed: DataFrame, as_of: date) -> DataFrame:
    """Return rows that fail validation, unchanged, each with the first ``reason`` that applies."""
    reason = (
        F.when(F.isnull("ticker"), "no_ticker")
        .when(F.isnull(iso_date("date")), "bad_date")
        .when(iso_date("date") > as_of, "future_date")
        .when(F.expr(f"NOT {HAS_OPEN}"), "no_open")
    )
    return feed.withColumn("reason", reason).filter("reason IS NOT NULL")


def max_by_columns(
    order_by: str, columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> list[Column]:
    """Build aggregates that take the values of the row with the highest ``order_by``, even if null.

    Tied rows must be duplicates. Using one aggregate per column rather than one over a struct
    lets Spark use hash aggregation instead of sort aggregation.
    """
    return [F.expr(f"max_by({column}, {order_by}) AS {column}") for column in columns]


def newest_bars(rows: DataFrame, *extra: Column) -> DataFrame:
    """Deduplicate valid rows by ticker and date, keeping the latest download."""
    return rows.groupBy(*BAR_KEY).agg(
        *max_by_columns("download_id"),
        F.expr("max(download_id) AS download_id"),
        *extra,
    )


def merge_bars(
    stored: DataFrame, rows: DataFrame, skewed_tickers: DataFrame, num_partitions: int
) -> DataFrame:
    """Upsert newer deliveries into the stored bars, range-partitioned by ticker.

    A single shuffle selects the latest download, replaces the stored bar and sorts by key.
    """
    regular_rows, skewed_rows = _split_by_skew(rows, skewed_tickers)
    updates = regular_rows.unionByName(newest_bars(skewed_rows)).withColumn(
        "is_stored", F.lit(False)
    )
    newest_first = "PARTITION BY ticker, date ORDER BY download_id DESC, is_stored DESC"
    is_latest = f"IF(is_stored, rank() OVER ({newest_first}), row_number() OVER ({newest_first})) = 1"
    return (
        stored.withColumn("is_stored", F.lit(True))
        .unionByName(updates)
        .repartitionByRange(num_partitions, "ticker")
        .withColumn("wins", F.expr(is_latest))
        .filter("wins")
        .select(*BARS.columns)
    )


def find_skewed_tickers(counts: DataFrame) -> DataFrame:
    """Return tickers with too many ``deliveries`` for one task to sort, prepared for joining."""
    skewed_tickers = counts.filter(
        F.col("deliveries") > get_max_group_rows(counts.sparkSession)
    )
    join_side = prepare_join_side(skewed_tickers.select("ticker"))
    return join_side.frame if join_side.rows else join_side.frame.limit(0)


def conform_feed(feed: DataFrame, as_of: date) -> DataFrame:
    """Return the latest version of every bar, with the number of downloads that delivered it.

    Most bars arrive once or twice, so partial aggregation would use memory for no benefit. They are
    shuffled once and sorted instead. Only the rows of skewed tickers are pre-aggregated.
    """
    counts = materialize(
        feed.groupBy("ticker").agg(F.expr("count(*) AS deliveries")),
        total=F.sum("deliveries"),
    )
    regular_rows, skewed_rows = _split_by_skew(
        filter_valid_rows(feed, as_of), find_skewed_tickers(counts.frame)
    )
    skewed_deliveries = skewed_rows.groupBy(*BAR_KEY, "download_id").agg(
        *(F.expr(f"any_value({column}) AS {column}") for column in BAR_VALUE_COLUMNS)
    )
    num_partitions = estimate_sort_partitions(
        feed.sparkSession, counts.metrics["total"] or 0
    )
    oldest_first = "PARTITION BY ticker, date ORDER BY download_id"
    return (
        regular_rows.repartition(num_partitions, "ticker")
        .selectExpr(
            "*",
            f"bigint(dense_rank() OVER ({oldest_first})) AS versions",
            f"lead(date) OVER ({oldest_first}) IS NULL AS is_newest",
        )
        .filter("is_newest")
        .drop("is_newest")
        .unionByName(newest_bars(skewed_deliveries, F.expr("count(*) AS versions")))
    )


def find_revised_closes(
    deliveries: Materialized, prior_deliveries: DataFrame
) -> DataFrame:
    """Return deliveries whose close differs from the previous delivery of the same bar.

    Both inputs have ``ticker``, ``date``, ``download_id`` and ``close``. ``deliveries`` must be
    deduplicated, and ``prior_deliveries`` holds the most recent earlier delivery of each bar.
    """
    delivered_keys = deliveries.frame.select(*BAR_KEY).distinct()
    lagged = with_previous(
        deliveries.frame.unionByName(
            prior_deliveries.join(delivered_keys, list(BAR_KEY), "left_semi")
        ),
        by=BAR_KEY,
        order=["download_id"],
        columns=["download_id", "close"],
        group_bound=get_group_size_bound(deliveries, BAR_KEY) + 1,
    )
    return lagged.filter("close != previous.close").selectExpr(
        *BAR_KEY,
        "download_id",
        "previous.download_id AS old_download_id",
        "previous.close AS old_close",
        "close AS new_close",
    )


def compute_delivery_lag(feed: DataFrame, as_of: date) -> DataFrame:
    """Compute first-arrival lag and counts of redelivered and revised bars per trading day."""
    bars = (
        filter_valid_rows(feed, as_of)
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("min(download_id) < max(download_id) AS redelivered"),
            F.expr("min(close) < max(close) AS revised"),
        )
    )
    return (
        bars.withColumn("lag_days", F.datediff(utc_day("first_seen"), "date"))
        .groupBy("date")
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("count_if(lag_days > 1) AS late_bars"),
            F.expr("avg(lag_days) AS mean_lag_days"),
            F.expr("max(lag_days) AS max_lag_days"),
            F.expr("count_if(redelivered) AS redelivered_bars"),
            F.expr("count_if(revised) AS revised_bars"),
        )
    )


def download_totals(feed: DataFrame) -> DataFrame:
    """Count total rows, missing opens and invalid keys per UTC hour and download."""
    return feed.groupBy(utc_hour("fetched_at").alias("hour_start"), "download_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if(NOT {HAS_OPEN}) AS empty_rows"),
        F.count_if(has_invalid_key()).alias("bad_key_rows"),
    )


def aggregate_hourly_totals(downloads: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`download_totals` by hour."""
    return downloads.groupBy("hour_start").agg(
        F.expr("count(*) AS downloads"),
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "empty_rows", "bad_key_rows")
        ),
    )


def estimate_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per UTC month of delivery, plus an ``all`` total row."""
    filter_clause = (
        f"FILTER (WHERE ticker IS NOT NULL AND date IS NOT NULL AND {HAS_OPEN})"
    )
    monthly = materialize(
        feed.groupBy(F.trunc(utc_day("fetched_at"), "MM").alias("month")).agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg(xxhash64(ticker), {_SKETCH_BITS}) {filter_clause} AS tickers"
            ),
            F.expr(
                f"hll_sketch_agg(xxhash64(ticker, date), {_SKETCH_BITS}) {filter_clause} AS bars"
            ),
        )
    ).frame.selectExpr("left(string(month), 7) AS period", "* EXCEPT (month)")
    overall = monthly.selectExpr(
        "'all' AS period",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(tickers) AS tickers",
        "hll_union_agg(bars) AS bars",
    )
    return monthly.unionByName(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("tickers", "bars")}
    )


def find_heavy_hitters(feed: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return tickers that account for at least ``min_percent`` of the feed's rows.

    Counts are partially aggregated before the shuffle, so exact counts are as cheap as a sketch.
    """
    counts = feed.filter("ticker IS NOT NULL").groupBy("ticker").count()
    total = counts.agg(F.sum("count")).scalar()
    return (
        counts.selectExpr("ticker", "count AS estimated_rows")
        .withColumn("total_rows", total)
        .filter(f"estimated_rows * 100 >= total_rows * {min_percent!r}")
    )


def _split_by_skew(
    rows: DataFrame, skewed_tickers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split valid rows into the bars of non-skewed tickers and those of ``skewed_tickers``."""
    bars = rows.select(*BARS.columns)
    return bars.join(skewed_tickers, "ticker", "left_anti"), bars.join(
        skewed_tickers, "ticker", "left_semi"
    )
