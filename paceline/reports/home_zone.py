"""Weekly distance report using each athlete's own time zone and first day of the week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.dates import Period, local_date, week_start
from paceline.functions.distance import km
from paceline.operators.joins import lookup
from paceline.reports.calendar import RUN, Calendar

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# IANA names missing from Java's zone IDs, mapped to their equivalent zones.
ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "Etc/GMT",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def _get_supported_zones(spark: SparkSession) -> list[str]:
    """Return the supported IANA zone names. Raw offsets are excluded, though Spark accepts them."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(
        {name for name in zone_ids if not name.startswith("SystemV/")} | {*ZONE_ALIASES}
    )


def sanitize_settings(settings: DataFrame) -> DataFrame:
    """Replace settings that are not a valid time zone name or full weekday name with null."""
    quoted_zones = ", ".join(
        f"'{name}'" for name in _get_supported_zones(settings.sparkSession)
    )
    is_weekday = F.col("week_start").rlike(rf"(?i)\A(?:{'|'.join(WEEKDAYS)})\z")
    return settings.select(
        "athlete_id",
        F.when(F.expr(f"time_zone IN ({quoted_zones})"), F.col("time_zone")).alias(
            "time_zone"
        ),
        F.when(is_weekday, F.col("week_start")).alias("week_start"),
    )


def weekly_distance_by_home_zone(
    activities: DataFrame, settings: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return this year's weekly km. Missing or invalid settings fall back to the calendar's."""
    year = calendar.this_year
    margin = timedelta(days=1)
    # Every UTC offset is under a day, so the scan can skip rows more than a day outside the year,
    # and only rows within a day of either boundary need their local date checked.
    outer_period = Period(year.start - margin, year.end and year.end + margin)
    inner_period = Period(year.start + margin, year.end and year.end - margin)
    in_year = (F.col("day") >= year.start) & (F.col("day") < (year.end or date.max))
    runs = activities.filter((F.col("activity_type") == RUN) & outer_period.holds())
    runs = (
        lookup(runs, sanitize_settings(settings), "athlete_id")
        .fillna({"time_zone": calendar.zone, "week_start": calendar.first_weekday})
        .withColumn("zone", F.col("time_zone"))
        .replace(ZONE_ALIASES, subset="zone")
        .withColumn("day", local_date("start_date", F.col("zone")))
        .filter(inner_period.holds() | in_year)
    )
    week = week_start("day", F.col("week_start")).alias("week")
    return runs.groupBy("athlete_id", week, "time_zone").agg(
        km(F.sum("distance")).alias("weekly_distance")
    )
