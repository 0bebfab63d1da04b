"""Skew-aware many-to-one joins in which no task receives all the rows of a hot key.

Adaptive query execution (AQE) also splits skewed partitions, but it is not enough here. It measures
compressed bytes, which understate large numbers of identical rows, and it skips a join if either
side has just been aggregated on the join key.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from paceline.operators.sizes import (
    has_small_input,
    is_broadcastable,
    count_if_oversized,
    repartition_by_row_count,
    get_rows_per_task,
    compute_join_partition_count,
)
from paceline.operators.skew import find_hot_keys, split_by_hot_keys


class SkewAwareJoiner:
    """Wraps a DataFrame for one or more joins on the same keys, detecting hot keys at most once."""

    def __init__(self, rows: DataFrame, keys: str | Sequence[str]):
        self.rows = rows
        self.keys = [keys] if isinstance(keys, str) else list(keys)

    @cached_property
    def _hot(self) -> DataFrame | None:
        # Input small enough to broadcast cannot overload a single task.
        return (
            None if has_small_input(self.rows) else find_hot_keys(self.rows, self.keys)
        )

    def lookup(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to a lookup table with at most one row per key.

        A small table is broadcast, which makes skew harmless. Otherwise hot keys use a broadcast
        join against their few matching table rows, and the remaining keys use a shuffle join.
        """
        if self._can_broadcast(table):
            return self.rows.join(table, self.keys, how)
        if self._hot is None:
            return self.rows.join(self._shuffled(table), self.keys, how)
        hot_rows, other_rows = split_by_hot_keys(self.rows, self._hot)
        hot_table, _ = split_by_hot_keys(table, self._hot)
        hot_joined_df = hot_rows.join(hot_table.hint("broadcast"), self.keys, how)
        return other_rows.join(self._shuffled(table), self.keys, how).union(
            hot_joined_df
        )

    def thinned(self, reduce_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``reduce_fn`` to hot-key rows only, so the result is safe to shuffle by key."""
        if self._hot is None:
            return self.rows
        hot_rows, other_rows = split_by_hot_keys(self.rows, self._hot)
        return other_rows.unionByName(reduce_fn(hot_rows))

    def _can_broadcast(self, table: DataFrame) -> bool:
        return is_broadcastable(table)

    def _shuffled(self, table: DataFrame) -> DataFrame:
        return table


class SizeAwareJoiner(SkewAwareJoiner):
    """Joiner for materialised data that scales join and aggregation parallelism with row count.

    Both sides are counted first. A shuffled hash join then builds on the lookup table, avoiding a
    sort. For unusually wide rows, pass ``count`` to override the row count that sizes aggregations.
    """

    def __init__(
        self, rows: DataFrame, keys: str | Sequence[str], count: int | None = None
    ):
        super().__init__(rows, keys)
        self._count = count

    @cached_property
    def _oversize(self) -> int:
        if self._count is None:
            return count_if_oversized(self.rows)
        return (
            self._count
            if self._count > get_rows_per_task(self.rows.sparkSession)
            else 0
        )

    @cached_property
    def _hot(self) -> DataFrame | None:
        is_small = has_small_input(self.rows) and not self._oversize
        return None if is_small else find_hot_keys(self.rows, self.keys)

    def per_key(self, reduce_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``reduce_fn``, which must group by the keys or a superset of them.

        Spark would sort or hash a task's whole input, however many rows its files decompress to, so
        oversized input is repartitioned first: round-robin for hot keys and by key for the rest.
        """
        if not self._oversize or self._hot is None:
            return reduce_fn(
                repartition_by_row_count(self.rows, self._oversize, *self.keys)
            )
        hot_rows, other_rows = split_by_hot_keys(self.rows, self._hot)
        other_reduced_df = reduce_fn(
            repartition_by_row_count(other_rows, self._oversize, *self.keys)
        )
        return other_reduced_df.unionByName(
            reduce_fn(repartition_by_row_count(hot_rows, self._oversize))
        )

    def distinct_keys(self) -> DataFrame:
        return self.per_key(lambda df: df.select(*self.keys).distinct())

    def _can_broadcast(self, table: DataFrame) -> bool:
        return is_broadcastable(table) and not count_if_oversized(table)

    def _shuffled(self, table: DataFrame) -> DataFrame:
        # Spark matches an explicit partition count on the other side and does not coalesce it.
        return table.repartition(
            compute_join_partition_count(self.rows, table), *self.keys
        ).hint("shuffle_hash")


def prepare_join_side(rows: DataFrame, row_count: int, join_key: str) -> DataFrame:
    """Repartition unskewed rows by ``join_key`` if a join of ``row_count`` rows exceeds one task."""
    if row_count <= get_rows_per_task(rows.sparkSession):
        return rows
    # Without the hint, Spark broadcasts millions of rows as long as they compress well.
    return repartition_by_row_count(rows, row_count, join_key).hint("merge")


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with at most one row per key.

    When both are large, hot key detection scans ``rows`` once more, so it should be cheap to read.
    """
    return SkewAwareJoiner(rows, keys).lookup(table, how)
