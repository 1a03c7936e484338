"""Date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    rlike,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

# The feed's timestamp format, e.g. "Mon Feb 26 09:05:00 +0000 2024".
_FEED_DATE_PATTERN = (
    r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d "
    r"\d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4}\z"
)


def parse_created_at(created_at: Column | str = "created_at") -> Column:
    """Parse a feed timestamp, returning null for other formats and invalid dates."""
    without_weekday = substring(created_at, 5, 26)
    return when(
        rlike(created_at, lit(_FEED_DATE_PATTERN)),
        try_to_timestamp(without_weekday, lit("MMM dd HH:mm:ss Z yyyy")),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
