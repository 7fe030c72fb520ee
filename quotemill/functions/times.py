"""Date and ``timestamp_ntz`` helpers. None use the session time zone, so DST transitions do not affect them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    substring_index,
    to_date,
    unix_date,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if it is invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_time(ts: str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(col(ts).cast("string"), ".", 1)


def start_of_hour(ts: str) -> Column:
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def start_of_minute(ts: str) -> Column:
    return make_timestamp_ntz(
        year(ts), month(ts), day(ts), hour(ts), minute(ts), lit(0)
    )


def epoch_minutes(ts: str) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return unix_date(to_date(ts)).cast("bigint") * 1440 + hour(ts) * 60 + minute(ts)


def timestamp_ntz_literal(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal for ``timestamp``, defaulting to the current time."""
    return lit((timestamp or datetime.now()).isoformat()).cast("timestamp_ntz")
