"""Incremental distance aggregates that support retracting runs.

Each total holds the exact sum in ``metres``, the run count in ``runs`` and the count of non-null
distances in ``measured``. The ``runs`` count identifies groups that have become empty, while
``measured`` distinguishes an unknown distance from zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_COLUMNS = ("runs", "measured", "metres")


def _to_signed_deltas(runs_df: DataFrame, keys: Sequence[str], sign: int) -> DataFrame:
    metres = F.coalesce("distance", F.lit(0))
    return runs_df.select(
        *keys,
        F.lit(sign).alias("runs"),
        F.when(F.col("distance").isNotNull(), sign).otherwise(0).alias("measured"),
        (metres if sign > 0 else -metres).alias("metres"),
    )


def _sum_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))


def compute_totals(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate runs into totals by ``keys``. Requires a ``distance`` column."""
    return _sum_totals(_to_signed_deltas(runs_df, keys, 1), keys)


def compute_deltas(
    removed_df: DataFrame, added_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the net delta per key from removed and added runs, omitting unchanged totals."""
    deltas_df = _to_signed_deltas(removed_df, keys, -1).unionByName(
        _to_signed_deltas(added_df, keys, 1)
    )
    return _sum_totals(deltas_df, keys).filter(
        "runs != 0 OR measured != 0 OR metres != 0"
    )


def apply_deltas(
    totals_df: DataFrame,
    deltas_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply the output of ``compute_deltas`` to existing totals and drop groups with no runs left.

    If ``num_partitions`` is set, repartition by all but the last key, so totals that differ only
    in that key share a partition.
    """
    combined_df = totals_df.select(*keys, *TOTAL_COLUMNS).unionByName(deltas_df)
    if num_partitions:
        combined_df = combined_df.repartition(num_partitions, *keys[:-1])
    return _sum_totals(combined_df, keys).filter("runs > 0")


def metres_or_null() -> Column:
    """Return the total metres, or null if no run in the group has a distance."""
    return F.when(F.col("measured") > 0, F.col("metres"))
