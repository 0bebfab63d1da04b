"""Maintain a copy of the table partitioned by UTC start year, with partition-level merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.jobs.table import merge_into
from paceline.sources.partitioning import YEAR, Partitioning
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Warehouse

YEARLY_TABLE = "activities_by_year"
BY_START_YEAR = Partitioning("start_year", "start_date", YEAR)


def split_by_year(warehouse: Warehouse, activities: DataFrame) -> None:
    """Overwrite the yearly table. Activities with a null start date go to partition 0."""
    with warehouse.update() as draft:
        draft.replace(YEARLY_TABLE, activities, BY_START_YEAR, like=activities)


def merge_by_year(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Upsert activities with unique ids and return per-year statistics from before and after."""
    with warehouse.update() as draft, Scratch(warehouse.spark) as scratch:
        before = draft.read(YEARLY_TABLE)
        affected_years = merge_into(
            draft, scratch.hold(source), YEARLY_TABLE
        ).stored.partitions

    year = BY_START_YEAR.label(before)
    counts_before = before.groupBy(year).agg(F.count("*").alias("rows_before"))
    stats_after = (
        draft.read(YEARLY_TABLE)
        .groupBy(year)
        .agg(
            F.count("*").alias("rows_after"), F.sum("distance").alias("distance_after")
        )
    )
    return (
        counts_before.join(stats_after, BY_START_YEAR.name, "full")
        .fillna(0, ["rows_before", "rows_after"])
        .withColumn("touched", F.col(BY_START_YEAR.name).isin(affected_years))
    )
