"""Running aggregates over groups of any size.

A window function sends a whole group to one task, so oversized groups are first range-partitioned
into evenly sized slices. The window is evaluated per slice, and the result is combined with the
aggregate of the preceding slices. Other groups use a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paceline.operators.skew import (
    find_hot_keys,
    get_shuffle_partitions,
    split_by_hot_keys,
)
from paceline.sources.scratch import hold

_SLICE_COLUMN = "_slice"


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


# Each aggregate function, paired with a combiner for two nullable partial results.
_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys``, and uniquely ordered in each group by ``order``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect hot keys and range-partition their groups into slices.

        If ``df`` is an aggregate, pass its input as ``sized_by``, which is cheaper to count.
        """
        hot_keys = find_hot_keys(df if sized_by is None else sized_by, keys)
        if hot_keys is None:
            return cls(df, keys, order)
        hot_rows, other_rows = split_by_hot_keys(df, hot_keys)
        partitioned_df = hot_rows.repartitionByRange(
            get_shuffle_partitions(df), *keys, *order
        )
        # Range boundaries differ between evaluations, so materialise the slice ids once.
        sliced_df = hold(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        return cls(
            other_rows.withColumn(_SLICE_COLUMN, F.lit(-1)).unionByName(sliced_df),
            keys,
            order,
        )

    def with_earlier(
        self, output_col: str, aggregate: str, value: Column
    ) -> "OrderedGroups":
        """Add the sum, min or max of ``value`` over the preceding rows in each row's group."""
        agg_fn, combine_fn = _AGGREGATES[aggregate]
        if _SLICE_COLUMN not in self.rows.columns:
            running_agg = agg_fn(value).over(
                _preceding_rows_window(self.keys, self.order)
            )
            return replace(self, rows=self.rows.withColumn(output_col, running_agg))

        slice_keys = [*self.keys, _SLICE_COLUMN]
        # Safe to broadcast: one row per slice plus one per hot key, at most two per shuffle task.
        slice_prefix_df = (
            self.rows.filter(F.col(_SLICE_COLUMN) >= 0)
            .groupBy(*slice_keys)
            .agg(agg_fn(value).alias("_carried"))
            .withColumn(
                "_carried",
                agg_fn("_carried").over(
                    _preceding_rows_window(self.keys, [_SLICE_COLUMN])
                ),
            )
        )
        result_df = (
            self.rows.withColumn(
                output_col,
                agg_fn(value).over(_preceding_rows_window(slice_keys, self.order)),
            )
            .join(F.broadcast(hold(slice_prefix_df)), slice_keys, "left")
            .withColumn(output_col, combine_fn(F.col(output_col), F.col("_carried")))
        )
        return replace(self, rows=result_df.drop("_carried"))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def compute_median_bounds(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``low`` and ``high`` median of a non-null column.

    No group has to fit in memory. Every row contributes weight +2 at its value and -1 at a null
    that sorts first. The cumulative weight thus starts at minus the group's size, and reaches or
    leaves zero exactly at the middle values.
    """

    def with_weight(value: Column, weight: int) -> Column:
        return F.struct(value.alias("value"), F.lit(weight).alias("weight"))

    weights_df = (
        df.select(
            *keys,
            F.inline(
                F.array(with_weight(F.col(column), 2), with_weight(F.lit(None), -1))
            )
        )
        .groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    groups = OrderedGroups.of(weights_df, keys, ["value"], sized_by=df)
    return (
        groups.with_earlier("balance", "sum", F.col("weight"))
        .rows.filter("balance <= 0 AND balance + weight >= 0")
        .groupBy(*keys)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
