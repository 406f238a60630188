"""Arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` use the session time zone, so their results shift
around daylight-saving transitions. These functions avoid that by using only intervals.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    length,
    lit,
    regexp_extract,
    replace,
    rpad,
    substr,
    trunc,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# A Monday midnight before all data, so bucket indices are non-negative and weeks start on Monday.
_TIME_BUCKET_ORIGIN = datetime(1, 1, 1)

# ISO-8601: a full date, optionally a time of day after T or a space, optionally Z or an offset.
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. A naive ``value`` is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return call_function("div", end - start, lit(unit))


def microseconds_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Convert microseconds to a fractional number of ``unit``."""
    return microseconds.cast("double") / (unit / MICROSECOND)


def time_bucket_index(timestamp: Column, unit: timedelta) -> Column:
    """Return the index of the second, hour, day or week bucket containing ``timestamp``."""
    return elapsed(timestamp_literal(_TIME_BUCKET_ORIGIN), timestamp, unit)


def time_bucket_start(bucket_index: Column, unit: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_literal(_TIME_BUCKET_ORIGIN) + lit(unit) * bucket_index


def truncate_time(timestamp: Column, unit: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its hour, day or week."""
    return time_bucket_start(time_bucket_index(timestamp, unit), unit)


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp_col), "month")


def parse_iso_time(text: Column) -> Column:
    """Parse ISO-8601 text as a UTC timestamp; return null for other formats or invalid dates.

    The regex is applied first because Spark's cast would also accept a bare year, and would
    assign today's date to a bare time of day.
    """
    local_text = regexp_extract(
        text, rf"\A({_LOCAL_TIME_PATTERN})(?:{_UTC_OFFSET_PATTERN})?\z", 1
    )
    # A failed cast throws and catches an exception internally, so skip non-matching strings.
    local_time = when(local_text != "", local_text.try_cast("timestamp_ntz"))
    offset = substr(text, length(local_text) + 1)
    hhmm = rpad(replace(offset, lit(":")), 5, "0").try_cast("int")
    offset_minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    is_utc = (local_text == text) | text.endswith("Z")
    return when(is_utc, local_time).otherwise(local_time - lit(MINUTE) * offset_minutes)
