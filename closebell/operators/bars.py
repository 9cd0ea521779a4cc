"""Core transformations for daily bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import week_start
from closebell.operators.materialize import JoinSide, prepare_join_side, materialize
from closebell.operators.rolling import TICKER_WINDOW_SPEC
from closebell.schemas import BAR_COLUMNS, LISTING_VALUE_COLUMNS, PRICE_COLUMNS

# A single ticker, a sequence of tickers, or a DataFrame with a ``ticker`` column.
Tickers = str | Sequence[str] | DataFrame


def nan_to_null(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null. Spark orders NaN highest, so it would pass minimum checks."""
    price_columns = [column for column in PRICE_COLUMNS if column in bars.columns]
    return bars.withColumns(
        {column: F.expr(f"nanvl({column}, NULL)") for column in price_columns}
    )


def market_days(bars: DataFrame) -> DataFrame:
    """Build the trading calendar from the distinct dates in ``bars``.

    Columns: ``date``, ``day_no`` (from 0), ``last_day_no``, ``previous_day`` and ``next_day``.
    There is at most one row per calendar day regardless of ticker count, so it is broadcast.
    """
    days = (
        bars.select("date")
        .distinct()
        .agg(F.expr("sort_array(collect_list(date)) AS days"))
    )
    calendar = days.selectExpr("""inline(transform(days, (day, number) -> struct(
            day AS date,
            number AS day_no,
            size(days) - 1 AS last_day_no,
            get(days, number - 1) AS previous_day,
            get(days, number + 1) AS next_day)))""")
    return F.broadcast(materialize(calendar).frame)


def with_log_return(bars: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the previous bar; null unless both closes are positive."""
    return (
        nan_to_null(bars)
        .selectExpr("*", f"lag(close) OVER ({TICKER_WINDOW_SPEC}) AS _before")
        .selectExpr(
            "*",
            "IF(close > 0 AND _before > 0, ln(close / _before), NULL) AS log_return",
        )
        .drop("_before")
    )


def with_forward_growth(bars: DataFrame, bars_ahead: int) -> DataFrame:
    """Add ``growth``, the ratio of the close ``bars_ahead`` bars later to the current close.

    The ratio is null unless both closes are positive.
    """
    return (
        nan_to_null(bars)
        .selectExpr(
            "*", f"lead(close, {bars_ahead}) OVER ({TICKER_WINDOW_SPEC}) AS _later"
        )
        .selectExpr("*", "IF(close > 0 AND _later > 0, _later / close, NULL) AS growth")
        .drop("_later")
    )


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, the 1-based row number within each ticker, ordered by date."""
    return bars.selectExpr(
        "*", f"bigint(row_number() OVER ({TICKER_WINDOW_SPEC})) AS bar_no"
    )


def ticker_frame(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Return the given tickers as a deduplicated DataFrame."""
    if not isinstance(tickers, DataFrame):
        tickers = spark.createDataFrame(
            [(name,) for name in _names(tickers)], "ticker string"
        )
    return tickers.select("ticker").distinct()


def filter_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter rows to the given tickers. Literal ticker names are pushed down to the scan."""
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select("ticker"), "ticker", "left_semi")
    # A single SQL string of hex literals needs no escaping and avoids a JVM call per ticker.
    literals = ", ".join(
        f"string(X'{name.encode().hex()}')" for name in _names(tickers)
    )
    return df.filter(f"ticker IN ({literals})" if literals else "FALSE")


def lookup_keys(tickers: JoinSide, max_literals: int = 500) -> Tickers:
    """Collect distinct tickers for predicate pushdown, or return the DataFrame if too large."""
    if tickers.rows > max_literals:
        return tickers.frame
    return [row.ticker for row in tickers.frame.filter("ticker IS NOT NULL").collect()]


def lookup_bars(bars: DataFrame, listings: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the stored bars for the given tickers, with listing columns where available."""
    ticker_listings = prepare_join_side(tickers.join(listings, "ticker", "left"))
    return bars.join(ticker_listings.frame, "ticker").select(
        *BAR_COLUMNS, *LISTING_VALUE_COLUMNS
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into Monday-to-Sunday weeks, ignoring nulls per column."""
    return (
        nan_to_null(bars)
        .groupBy("ticker", week_start("date").alias("week_start"))
        .agg(
            F.expr("min_by(open, date) FILTER (WHERE open IS NOT NULL) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, date) FILTER (WHERE close IS NOT NULL) AS close"),
            F.expr("try_sum(volume) AS volume"),
            F.expr("count(*) AS bar_count"),
        )
    )


def _names(tickers: str | Sequence[str]) -> list[str]:
    return [tickers] if isinstance(tickers, str) else list(tickers)
