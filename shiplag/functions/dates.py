"""Parsing of dates, which the feed and the warehouse store as ``M/D/YYYY H:MM`` strings.

The timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?):(\d\d)\z"


def parse_timestamp(column: str) -> Column:
    """Parse a string as ``timestamp_ntz``; null unless it is a valid time in the exact format."""
    text = F.col(column)
    iso = F.regexp_replace(text, DATE_PATTERN, "$3-$1-$2 $4:$5")
    return F.when(text.rlike(DATE_PATTERN), iso).try_cast("timestamp_ntz")


def to_year_month(column: str) -> Column:
    """Extract ``yyyy-MM`` from a date string; null if the date is invalid.

    Uses a substring because ``date_format`` depends on the session time zone.
    """
    return F.substring(parse_timestamp(column).cast("date").cast("string"), 1, 7)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=F.unix_seconds(timestamp)
    )
