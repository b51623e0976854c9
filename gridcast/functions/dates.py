"""Date, age and duration expressions that return null on invalid input instead of raising an error."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = "yyyy-MM-dd"

_ISO_DATE_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, pattern: str = ISO_PATTERN) -> Column:
    """Parse a date strictly, returning null unless it is valid and matches `pattern` exactly."""
    if pattern != ISO_PATTERN:
        date = F.try_to_date(text, pattern)
        return F.when(F.date_format(date, pattern) == text, date)
    # A plain cast would also accept "1985", "1985-1-7", surrounding whitespace and a trailing time.
    return F.when(text.rlike(_ISO_DATE_REGEX), text.try_cast("date"))


def age_in_year(year: Column, birth_date: Column) -> Column:
    """Return the age reached during a calendar year, ignoring the month and day of birth."""
    return F.try_subtract(year, F.year(birth_date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, or null if `end` is null or precedes `start`."""
    return F.when(end >= start, (end - start).cast("decimal(24, 6)").cast("double"))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
