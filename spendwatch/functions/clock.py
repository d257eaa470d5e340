"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_replace,
    replace,
    rpad,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Patterns for an ISO-8601 extended-format datetime and its optional UTC offset.
_ISO_LOCAL = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_CANONICAL = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_ISO_OFFSET}\z"

# ISO-8601 basic format, which has no separators.
_ISO_BASIC = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def interval_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned interval that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_microseconds(interval))


def interval_start(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the interval with the given index."""
    return timestamp_micros(index * to_microseconds(interval))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_microseconds(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def gap_exceeds(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Check whether ``end`` is strictly more than ``max_gap`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > to_microseconds(max_gap)


def from_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp - expr(_NTZ_EPOCH)).cast("decimal(18,6)"))


def to_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return expr(_NTZ_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 datetime, assuming UTC if it has no offset. Invalid input returns null.

    A plain cast is too lenient: it accepts a bare year and applies the session time zone.
    """
    separated = regexp_replace(text, _ISO_BASIC, "$1-$2-$3T$4:$5:")
    extended = when(separated == text, text).otherwise(
        regexp_replace(separated, r":(?!\d)", "")
    )
    with_seconds = regexp_replace(
        translate(extended, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    canonical = (
        when(text.rlike(_ISO_CANONICAL), text)
        .when(extended.rlike(rf"{_ISO_LOCAL}\z"), concat(with_seconds, lit("Z")))
        .when(extended.rlike(rf"{_ISO_LOCAL}{_ISO_OFFSET}\z"), with_seconds)
    )
    return canonical.try_cast("timestamp")


def format_iso(timestamp: Column | str) -> Column:
    """Format as ISO-8601 in UTC, with six fractional digits, or none for whole seconds."""
    text = replace(to_timestamp_ntz(timestamp).cast("string"), lit(" "), lit("T"))
    padded = when(
        text.contains("."), rpad(text, len("yyyy-mm-ddThh:mm:ss.ffffff"), "0")
    )
    return concat(padded.otherwise(text), lit("+00:00"))
