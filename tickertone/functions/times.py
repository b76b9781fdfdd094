"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = rf"^{_ISO_DATE}[T ]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?(?:Z(?=Z?\z)|[+-]\d{{2}}:\d{{2}}(?=Z\z))"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Malformed or out-of-range values return null."""
    # The appended Z is only part of the match when the text has no time zone of its own.
    return regexp_extract(concat(text, lit("Z")), _ISO_TIME, 0).try_cast("timestamp")


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO string in UTC. Avoids ``date_format``, which applies the session time zone and DST."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def parse_day(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for any other input."""
    return regexp_extract(text, rf"^{_ISO_DATE}\z", 0).try_cast("date")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse only the leading date of ``text``, so that a trailing time or offset never shifts the day."""
    return regexp_extract(text, f"^{_ISO_DATE}", 0).try_cast("date")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def floor_time(timestamp: Column | str, minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its bucket, using a bucket size of ``minutes``."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / (60 * minutes)) * (60 * minutes)
    )


def add_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Add whole minutes to ``timestamp``. Unlike interval addition, this does not use the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + minutes * 60_000_000)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(
        seconds.between(-62_135_596_800, 253_402_300_799), timestamp_seconds(seconds)
    )


def is_in_date_range(date: Column, start: str | None, end: str | None) -> Column:
    """Check whether ``date`` is within an inclusive range of ISO dates. A bound of None leaves that side unbounded."""
    in_range = date.isNotNull()
    if start is not None:
        in_range &= date >= lit(start).cast("date")
    if end is not None:
        in_range &= date <= lit(end).cast("date")
    return in_range
