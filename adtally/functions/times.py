"""Date and timestamp expressions that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run timestamp that named queries write to rows. Fixed so that reruns are deterministic.
DEFAULT_AS_OF = datetime(2025, 8, 1)

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def format_utc_timestamp(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp string in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp.isoformat(sep=" ")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(format_utc_timestamp(timestamp)).cast("timestamp_ntz")


def month_start(date_col: str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month").alias("month_start")


def floor_minutes(ts_col: str, minutes: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``minutes`` within the hour; 60 truncates to the hour."""
    minute = F.minute(ts_col) - F.minute(ts_col) % minutes
    return F.make_timestamp_ntz(
        F.year(ts_col), F.month(ts_col), F.day(ts_col), F.hour(ts_col), minute, F.lit(0)
    )


def millis_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed milliseconds between two ``timestamp_ntz`` columns, rounded down."""
    seconds = (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")
    return F.floor(seconds * 1000).cast("bigint")


def parse_report_date(date_col: str) -> Column:
    """Parse dates like ``2025-03-09`` or ``3/9/2025``, returning null for other formats and invalid dates."""
    text = F.col(date_col)
    normalized = F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_DAY_YEAR), F.regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    )
    return F.when(~normalized.startswith("0000"), normalized.try_cast("date"))
