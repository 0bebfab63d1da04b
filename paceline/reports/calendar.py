"""Reporting calendars and activity filters.

The dashboard and ad hoc reports compute the same metrics under different calendar rules. Each
report takes its rules as a ``Calendar``, so both variants share one implementation.
"""

from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import UTC, Period, local_date, week_start

RUN = "Run"
PACIFIC = "US/Pacific"
MONDAY = "Monday"
HISTORY_START = date(2020, 1, 1)
NOMINAL_YEAR_DAYS = 365

# Default grouping key for reports. With ``by=()`` the whole table is treated as one athlete.
PER_ATHLETE = ("athlete_id",)


@dataclass(frozen=True)
class Calendar:
    """A report's as-of date and day-count conventions.

    ``cutoff`` is the exclusive upper bound on activity dates; None also includes future dates.
    """

    today: date
    zone: str
    first_weekday: str
    cutoff: date | None
    days_elapsed: int
    days_remaining: int
    history_start: date = HISTORY_START

    @classmethod
    def dashboard(cls, today: date | None = None, zone: str = PACIFIC) -> "Calendar":
        """Create a local-time calendar with Monday week starts and activities through yesterday.

        Today counts as elapsed, and the year is always treated as 365 days.
        """
        today = today or datetime.now(ZoneInfo(zone)).date()
        days_elapsed = today.timetuple().tm_yday
        return cls(
            today, zone, MONDAY, today, days_elapsed, NOMINAL_YEAR_DAYS - days_elapsed
        )

    @classmethod
    def ad_hoc(cls, today: date | None = None) -> "Calendar":
        """Create a UTC calendar with Sunday week starts and no cutoff.

        Today counts as remaining, and leap days are included.
        """
        today = today or datetime.now(ZoneInfo(UTC)).date()
        days_elapsed = (today - date(today.year, 1, 1)).days
        return cls(
            today,
            UTC,
            "Sunday",
            None,
            days_elapsed,
            (date(today.year + 1, 1, 1) - today).days,
        )

    def since(self, start: date | None) -> Period:
        return Period(start, self.cutoff, self.zone)

    @property
    def this_year(self) -> Period:
        return self.since(date(self.today.year, 1, 1))

    @property
    def history(self) -> Period:
        return self.since(self.history_start)

    def week(self) -> Column:
        """Return the start date of the week containing ``day``, aliased as ``week``."""
        return week_start("day", self.first_weekday).alias("week")


def filter_to_period(
    activities: DataFrame, period: Period, activity_type: str | None = RUN
) -> DataFrame:
    """Filter to activities that start in the period and add their local start date as ``day``.

    ``activity_type`` must match exactly, including case and whitespace. None keeps all types.
    """
    if activity_type is not None:
        activities = activities.filter(F.col("activity_type") == activity_type)
    return activities.filter(period.holds()).withColumn(
        "day", local_date("start_date", period.zone)
    )
