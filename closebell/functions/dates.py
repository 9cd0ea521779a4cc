"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def looks_like_iso_date(text_col: str) -> Column:
    """Return whether a string column has the exact format YYYY-MM-DD, which sorts in date order."""
    return F.rlike(text_col, F.lit(_ISO_DATE))


def iso_date(text_col: str) -> Column:
    """Parse a string column as a strict YYYY-MM-DD date, returning null if it is invalid."""
    return F.when(
        looks_like_iso_date(text_col), F.expr(f"try_cast({text_col} AS DATE)")
    )


def age_days(date_col: str, as_of: date) -> Column:
    """Return the number of calendar days from a date column to ``as_of``."""
    return F.datediff(F.lit(as_of), date_col)


def week_start(date_col: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(floor(unix_seconds({timestamp_col}) / {_SECONDS_PER_DAY}))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = f"unix_seconds({timestamp_col})"
    return F.expr(
        f"timestamp_seconds({seconds} - pmod({seconds}, {_SECONDS_PER_HOUR}))"
    )
