"""Date-based partitioning of datasets."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from itertools import accumulate
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampType

from paceline.functions.dates import Period, utc_date
from paceline.operators.sizes import (
    has_small_input,
    count_if_oversized,
    compute_partition_count,
)

# A partition label is the date as yyyyMMdd (e.g. 20250701), floor-divided by one of these units.
DAY, MONTH, YEAR = 1, 100, 10_000

# Holds the id of the task that a row is assigned to.
TASK_COLUMN = "_task"

# Partition size estimate: a DataFrame that is cheap to count, or row counts by partition label.
SizeHint = DataFrame | dict[int, int]


@dataclass(frozen=True)
class Partitioning:
    """Partitions rows into ``<name>=<label>`` directories by a column's UTC day, month or year.

    The column may hold timestamps, dates or integer years. Nulls get the label 0.
    """

    name: str
    column: str
    unit: int

    def label(self, df: DataFrame) -> Column:
        date_col = F.col(self.column)
        data_type = df.schema[self.column].dataType
        if isinstance(data_type, TimestampType):
            date_col = utc_date(date_col)
        elif isinstance(data_type, IntegerType):
            date_col = F.make_date(date_col, F.lit(1), F.lit(1))
        date_key = (
            F.year(date_col) * YEAR + F.month(date_col) * MONTH + F.dayofmonth(date_col)
        )
        return F.coalesce(F.floor(date_key / self.unit).cast("int"), F.lit(0)).alias(
            self.name
        )

    def label_of(self, day: date) -> int:
        return (day.year * YEAR + day.month * MONTH + day.day) // self.unit

    def overlaps(self, label: int, period: Period) -> bool:
        """Return whether the partition's time range overlaps the period."""

        def local_midnight_to_utc(day: date) -> datetime:
            local_midnight = datetime.combine(day, time(), ZoneInfo(period.zone))
            return local_midnight.astimezone(timezone.utc)

        before_start = period.start and label < self.label_of(
            local_midnight_to_utc(period.start)
        )
        after_end = period.end and label > self.label_of(
            local_midnight_to_utc(period.end) - timedelta.resolution
        )
        return not (before_start or after_end)

    def sizes(self, df: DataFrame) -> dict[int, int]:
        """Return the row count for each partition label."""
        return dict(sorted(df.groupBy(self.label(df)).count().collect()))

    def dealt(
        self, labelled_df: DataFrame, like: SizeHint, *keys: Column | str
    ) -> DataFrame:
        """Repartition labelled rows into tasks of bounded row count, adding ``TASK_COLUMN``.

        Each partition gets a contiguous range of row offsets, sized according to ``like``, and
        the total range is split evenly across tasks. Rows with the same partition label and
        ``keys`` go to the same task.
        """
        sizes = (like if isinstance(like, dict) else self.sizes(like)) or {0: 1}
        *starts, total_rows = accumulate(sizes.values(), initial=0)
        num_tasks = compute_partition_count(labelled_df.sparkSession, total_rows)
        entries = (
            f"{label}, array({start}L, {sizes[label]}L)"
            for label, start in zip(sizes, starts)
        )
        hinted_range = F.try_element_at(
            F.expr(f"map({', '.join(entries)})"), F.col(self.name)
        )
        offset_range = F.coalesce(hinted_range, F.lit([0, total_rows]))
        row_offset = offset_range[0] + F.pmod(F.xxhash64(*keys), offset_range[1])
        task_id = (row_offset / total_rows * num_tasks).cast("int")
        return labelled_df.withColumn(TASK_COLUMN, task_id).repartitionById(
            num_tasks, TASK_COLUMN
        )

    def arranged(self, df: DataFrame, like: SizeHint | None = None) -> DataFrame:
        """Add the partition column, balance rows across tasks and sort within each task.

        Large partitions are split across tasks. ``df`` is evaluated only once, so it cannot be
        counted and tasks are sized by bytes, unless ``like`` estimates the rows per partition.
        Rows already repartitioned by ``dealt`` keep their task assignment.
        """
        labelled_df = df.withColumn(self.name, self.label(df))
        if TASK_COLUMN in df.columns:
            balanced_df = labelled_df
        elif like is None or _fits_single_task(like):
            balanced_df = labelled_df.hint("rebalance", self.name)
        else:
            id_columns = [name for name, dtype in df.dtypes[1:] if dtype == "bigint"]
            # Salt with the input partition id: it spreads exact duplicates and is stable on retry.
            keys = df.columns[0], *id_columns, self.column, F.spark_partition_id()
            balanced_df = self.dealt(labelled_df, like, *keys)
        return balanced_df.drop(TASK_COLUMN).sortWithinPartitions(
            self.name, self.column
        )


def _fits_single_task(like: SizeHint) -> bool:
    return (
        not isinstance(like, dict)
        and has_small_input(like)
        and not count_if_oversized(like)
    )


BY_FETCH_DAY = Partitioning("fetched_on", "fetched_at", DAY)
BY_FETCH_MONTH = Partitioning("fetch_month", "fetched_at", MONTH)
BY_REQUEST_MONTH = Partitioning("request_month", "requested_at", MONTH)
BY_WEEK_MONTH = Partitioning("week_month", "week", MONTH)
