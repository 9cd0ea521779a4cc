"""Text exports. Each is a directory of part files that preserve line order when sorted by name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Export names within the output directory.
WATCHLIST_FOLDER = "scan_results"
REPORT_PREFIX = "scan_report"
INCOMPLETE_TICKERS_EXPORT = "tickers_to_fix"
REBASED_TICKERS_EXPORT = "tickers_to_reload"

_RECORDS_PER_FILE = 100_000
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def get_watchlist_name(as_of: date) -> str:
    """Return the watchlist name for the given date."""
    return f"{WATCHLIST_FOLDER}_{as_of}"


def get_watchlist_path(output: str, as_of: date) -> str:
    """Return the watchlist path under the output directory for the given date."""
    return f"{output}/{WATCHLIST_FOLDER}/{get_watchlist_name(as_of)}"


def get_report_name(as_of: date) -> str:
    """Return the report name for the given date. Reports are stored next to their watchlists."""
    return f"{REPORT_PREFIX}_{as_of}"


def write_watchlist(watchlist: DataFrame, output: str, as_of: date) -> None:
    """Write a dated watchlist, overwriting any existing export for that date."""
    watchlist.select("watchlist").write.mode("overwrite").text(
        get_watchlist_path(output, as_of)
    )


def write_report(records: DataFrame, output: str, as_of: date) -> DataFrame:
    """Write CSV records ordered by ``position``, overwriting any existing report for that date.

    Returns each ``line`` as read back, with its ``file`` and index within that file (``place``).
    Records may contain embedded newlines, so files are kept small and read with ``wholetext``.
    """
    path = f"{output}/{WATCHLIST_FOLDER}/{get_report_name(as_of)}"
    writer = records.orderBy("position").select("line").write.mode("overwrite")
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(path)
    lines = F.posexplode(
        F.regexp_extract_all("value", F.lit(_CSV_RECORD_PATTERN))
    ).alias("place", "line")
    files = records.sparkSession.read.text(path, wholetext=True)
    return files.select(F.expr("_metadata.file_name AS file"), lines)


def write_ticker_list(tickers: DataFrame, output: str, name: str) -> str:
    """Write one ticker per line in ascending order and return the path.

    An empty list also overwrites the previous export, so a stale list cannot trigger deletes.
    """
    path = f"{output}/{name}"
    tickers.select("ticker").orderBy("ticker").write.mode("overwrite").text(path)
    return path
