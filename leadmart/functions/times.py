"""Timestamp parsing, formatting and UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    get,
    length,
    lit,
    lpad,
    pmod,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from leadmart.functions.numbers import truncated_quotient
from leadmart.functions.text import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
EPOCH_MILLIS = r"\A\d{1,14}\z"


def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset; return null if invalid."""
    text = as_column(text)
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = when(length(text) == 10, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    return when(text.rlike(ISO_TIME), concat(text, suffix).try_cast("timestamp"))


def parse_epoch_millis(text: ColumnOrName) -> Column:
    """Parse epoch milliseconds (up to 14 digits) as a timestamp; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(EPOCH_MILLIS), timestamp_millis(text.try_cast("bigint")))


def epoch_or_iso_time(text: ColumnOrName) -> Column:
    """Parse a CRM modification time in epoch milliseconds or ISO format; return null if invalid."""
    return coalesce(parse_epoch_millis(text), iso_time(text))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch_ntz)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / 3_600), 24).cast("int")


def weekday_name(weekday_index: Column) -> Column:
    """Return the full English name for a weekday index, where Monday is 0."""
    return get(lit(list(WEEKDAYS)), weekday_index)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC with microsecond precision, e.g. 2025-04-01T09:30:00.000000Z."""
    datetime_part = substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1)
    fraction = lpad(pmod(unix_micros(timestamp), 1_000_000).cast("string"), 6, "0")
    return concat(translate(datetime_part, " ", "T"), lit("."), fraction, lit("Z"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole hours from `start` to `end`, truncated toward zero."""
    return truncated_quotient(micros_between(start, end), MICROS_PER_HOUR)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole 24-hour periods from `start` to `end`, truncated toward zero."""
    return truncated_quotient(micros_between(start, end), MICROS_PER_DAY)


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the UTC calendar days from `start` to `end`; 26 hours can count as two days."""
    return datediff(utc_date(end), utc_date(start)).cast("bigint")


def age_in_days(timestamp: ColumnOrName, as_of: date | None = None) -> Column:
    """Return the calendar days from a timestamp's UTC date to `as_of` (default: today in UTC)."""
    return datediff(lit(as_of or utc_now().date()), utc_date(timestamp))


def timestamp_literal(moment: datetime | None) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC, not local time."""
    return timestamp_micros(lit(moment and to_micros(moment)).cast("bigint"))


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (moment.replace(tzinfo=moment.tzinfo or UTC) - EPOCH) // timedelta(
        microseconds=1
    )


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def utc_now() -> datetime:
    """Return the current UTC datetime."""
    return datetime.now(UTC)
