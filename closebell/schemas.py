"""Explicit schemas for all input and stored tables. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

from closebell.config import HORIZONS

BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS)

PROFILE_COLUMNS = ("sector", "industry")
LISTING_VALUE_COLUMNS = ("exchange", "asset_class", *PROFILE_COLUMNS)
LISTING_COLUMNS = ("ticker", *LISTING_VALUE_COLUMNS)

GAIN_COLUMNS = tuple(f"gain_{horizon}" for horizon in HORIZONS)
INDICATOR_COLUMNS = ("ma200", "avg_dollar_volume", "adr_percent", *GAIN_COLUMNS)
METRIC_COLUMNS = ("close", *INDICATOR_COLUMNS)


@dataclass(frozen=True)
class TableSchema:
    """A table's name, SQL column types and primary key.

    ``page_rows`` is the page size in rows, the smallest unit a key lookup can read from a file.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    page_rows: int = 1024

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.columns.items()
        )


_BAR_VALUE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, "double"), "volume": "bigint"}
_METRIC_TYPES = {"date": "date", **dict.fromkeys(METRIC_COLUMNS, "double")}

# Input tables.

PRICE_FEED = TableSchema(
    "price_feed",
    {
        "download_id": "bigint",
        "fetched_at": "timestamp",
        "ticker": "string",
        "date": "string",
        **_BAR_VALUE_TYPES,
    },
)
PRICE_PANELS = TableSchema(
    "price_panels",
    {
        "panel_id": "bigint",
        "date": "date",
        "tickers": "array<string>",
        **dict.fromkeys(BAR_VALUE_COLUMNS, "array<double>"),
    },
)
PROFILE_RESPONSES = TableSchema(
    "profile_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "ticker": "string",
        "info": "string",
        "error": "string",
    },
)
SCREEN_SETTINGS = TableSchema(
    "screen_settings",
    {
        "setting_id": "bigint",
        "volume_bars": "bigint",
        "min_dollar_volume": "double",
        "min_adr_percent": "double",
        "min_close": "double",
        "quantile_1m": "double",
        "quantile_3m": "double",
        "quantile_6m": "double",
        "use_trend": "boolean",
        "excluded_sectors": "array<string>",
        "excluded_industries": "array<string>",
    },
)
_TEXT_LINE_TYPES = {"line_no": "bigint", "line": "string"}
PRIMARY_DIRECTORY = TableSchema("primary_directory", _TEXT_LINE_TYPES)
OTHER_DIRECTORY = TableSchema("other_directory", _TEXT_LINE_TYPES)
REPAIR_LIST = TableSchema("repair_list", _TEXT_LINE_TYPES)

# Core tables. The last column records lineage: the source download or response ID, if known.

BARS = TableSchema(
    "daily_bars",
    {"ticker": "string", "date": "date", **_BAR_VALUE_TYPES, "download_id": "bigint"},
    key=BAR_KEY,
)
LISTINGS = TableSchema(
    "listings",
    {**dict.fromkeys(LISTING_COLUMNS, "string"), "response_id": "bigint"},
    key=("ticker",),
)

# Derived tables produced by batch and streaming jobs.

CONFORMED_FEED = TableSchema(
    "conformed_feed", {**BARS.columns, "versions": "bigint"}, key=BAR_KEY
)
FEED_QUARANTINE = TableSchema(
    "feed_quarantine", {**PRICE_FEED.columns, "reason": "string"}
)
PROFILE_QUARANTINE = TableSchema(
    "profile_quarantine", {"line": "string", "copies": "bigint"}, key=("line",)
)
SNAPSHOTS = TableSchema(
    "snapshots", {"ticker": "string", **_METRIC_TYPES}, key=("ticker",)
)
RECENT_BAR = TableSchema(
    "recent_bar",
    {
        "date": "date",
        "download_id": "bigint",
        **dict.fromkeys(
            ("close", "low", "dollar_volume", "daily_range_factor"), "double"
        ),
    },
)
LATEST_METRICS = TableSchema(
    "latest_metrics",
    {**SNAPSHOTS.columns, "history": f"array<struct<{RECENT_BAR.ddl}>>"},
    key=("ticker",),
    page_rows=8,
)
SCREEN_RESULTS = TableSchema(
    "screen_results",
    {
        "ticker": "string",
        "position": "bigint",
        **_METRIC_TYPES,
        **dict.fromkeys(LISTING_VALUE_COLUMNS, "string"),
    },
    key=("ticker",),
)
FEED_HISTORIES = TableSchema(
    "feed_histories",
    {
        "ticker": "string",
        "first_date": "date",
        "last_date": "date",
        "record_count": "bigint",
    },
    key=("ticker",),
)
DOWNLOAD_TOTALS = TableSchema(
    "download_totals",
    {
        "hour_start": "timestamp",
        "download_id": "bigint",
        "row_count": "bigint",
        "empty_rows": "bigint",
        "bad_key_rows": "bigint",
    },
    key=("download_id", "hour_start"),
)
LAST_CLOSES = TableSchema(
    "last_closes",
    {"ticker": "string", "date": "date", "download_id": "bigint", "close": "double"},
    key=BAR_KEY,
)
REVISION_ALERTS = TableSchema(
    "revision_alerts",
    {
        "ticker": "string",
        "date": "date",
        "download_id": "bigint",
        "old_download_id": "bigint",
        "old_close": "double",
        "new_close": "double",
    },
    key=(*BAR_KEY, "download_id"),
)
