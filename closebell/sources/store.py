"""The data store: a directory containing the bars, listings and derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.bars import Tickers
from closebell.operators.loading import get_high_water_marks
from closebell.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BARS,
    LISTING_COLUMNS,
    LISTINGS,
    TableSchema,
)
from closebell.sources.table import Table, WriteResult


class KeyViolationError(ValueError):
    """Raised when an append would store a null or duplicate (ticker, date) key."""


class Store:
    """A collection of tables under ``root``.

    Any directory of plain Parquet tables, such as ``daily_bars.parquet``, can be opened as a store.
    A store with an ``origin`` overlays it: it inherits that data and writes changes separately.
    """

    def __init__(
        self, spark: SparkSession, root: str, origin: "Store | None" = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._origin = origin
        self.bars = self.table(BARS)
        self.listings = self.table(LISTINGS)

    def table(self, schema: TableSchema) -> Table:
        """Return the table defined by ``schema``."""
        origin = self._origin.table(schema) if self._origin else None
        return Table(self.spark, schema, f"{self.root}/{schema.name}", origin)

    def create_tables(self) -> None:
        """Create the bars and listings tables if they do not exist."""
        self.bars.create()
        self.listings.create()

    def read_bars(self, tickers: Tickers | None = None) -> DataFrame:
        """Read the ticker, date and OHLCV columns, optionally filtered to ``tickers``."""
        return self.bars.read(tickers).select(*BAR_COLUMNS)

    def read_listings(self, tickers: Tickers | None = None) -> DataFrame:
        """Read exchange, asset class, sector and industry, optionally filtered to ``tickers``."""
        return self.listings.read(tickers).select(*LISTING_COLUMNS)

    def append_bars(
        self, bars_df: DataFrame, high_water_marks: DataFrame | None = None
    ) -> WriteResult:
        """Append bars atomically, rejecting all if any key is null, duplicated or already stored.

        Pass the store's high-water marks, if already computed, to avoid a scan.
        """
        existing_df = self.read_bars()
        marks_df = (
            get_high_water_marks(existing_df)
            if high_water_marks is None
            else high_water_marks
        )
        return self.bars.append(
            bars_df, check=lambda df: _validate_keys(df, existing_df, marks_df)
        )


def _validate_keys(
    new_df: DataFrame, existing_df: DataFrame, high_water_marks: DataFrame
) -> None:
    invalid_count, overlap_count = (
        new_df.groupBy("ticker")
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("count(*) > count(DISTINCT date) AS bad_dates"),
        )
        .join(high_water_marks, "ticker", "left")
        .selectExpr(
            "count_if(ticker IS NULL OR bad_dates)", "count_if(first_date <= last_date)"
        )
        .first()
    )
    if invalid_count:
        raise KeyViolationError(
            f"{invalid_count} tickers have bars with a null or repeated key"
        )
    # Bars after their ticker's high-water mark cannot conflict, so normal loads skip the key join.
    if overlap_count and (
        conflict := existing_df.join(new_df, list(BAR_KEY), "left_semi").first()
    ):
        raise KeyViolationError(
            f"{conflict.ticker} already has a bar on {conflict.date}"
        )
