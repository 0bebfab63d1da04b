"""Report dates and temporary warehouse helpers shared by the predefined queries."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from paceline.jobs.table import create_table
from paceline.reports.calendar import Calendar
from paceline.sources.scratch import Scratch
from paceline.sources.tables import read_table
from paceline.sources.warehouse import Warehouse

REPORT_DATE = date(2025, 7, 1)
REPORT_TIME = datetime.combine(REPORT_DATE, time(), timezone.utc)

DASHBOARD_CALENDAR = Calendar.dashboard(REPORT_DATE)
AD_HOC_CALENDAR = Calendar.ad_hoc(REPORT_DATE)


def read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse that lasts until the application ends."""
    return Warehouse(spark, Scratch(spark).path)


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with the activities in ``data_dir``."""
    warehouse = create_empty_warehouse(spark)
    create_table(warehouse, read_activities(spark, data_dir))
    return warehouse
