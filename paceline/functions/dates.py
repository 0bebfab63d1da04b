"""Date and time expressions that are independent of the session time zone.

Casting between a timestamp and a date or string uses the session time zone, so these
expressions use Unix epoch seconds instead.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# A four-digit year (0001 or later), followed by a one- or two-digit month and day.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column | str, time_zone: Column | str) -> Column:
    """Return the date of a timestamp in a time zone, accounting for daylight saving time."""
    if isinstance(time_zone, str) and time_zone == UTC:
        return utc_date(timestamp)
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def epoch_seconds(date_col: Column | str) -> Column:
    """Return the Unix epoch seconds at the start of a date in UTC."""
    return F.unix_date(date_col).cast("long") * SECONDS_PER_DAY


def midnight(date_col: Column | str, time_zone: str = UTC) -> Column:
    """Return the start-of-day timestamp for a date in a time zone."""
    utc_midnight = F.timestamp_seconds(epoch_seconds(date_col))
    return (
        utc_midnight
        if time_zone == UTC
        else F.to_utc_timestamp(utc_midnight, time_zone)
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(date_col: Column | str, first_weekday: Column | str) -> Column:
    """Return the latest ``first_weekday`` (an English day name) on or before a date."""
    return F.call_function("next_day", F.date_sub(date_col, 7), F.lit(first_weekday))


def parse_date(text: Column) -> Column:
    """Parse a date string, returning null unless the entire string is a valid date."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def format_timestamp_label(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as a 20-digit ``yyyyMMddHHmmssSSSSSS`` string."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%s%02d%02d%02d%06d",
        F.replace(utc_date(timestamp).cast("string"), F.lit("-")),
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
        F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND)),
    )


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)`` in a time zone. None means unbounded."""

    start: date | None
    end: date | None
    zone: str = UTC

    def holds(self, timestamp_col: str = "start_date") -> Column:
        """Return a predicate that checks whether a timestamp falls within the period.

        Converting the bounds rather than the column allows predicate pushdown to the Parquet scan.
        """
        timestamp = F.col(timestamp_col)
        in_period = timestamp.isNotNull()
        if self.start:
            in_period &= timestamp >= midnight(F.lit(self.start), self.zone)
        if self.end:
            in_period &= timestamp < midnight(F.lit(self.end), self.zone)
        return in_period
