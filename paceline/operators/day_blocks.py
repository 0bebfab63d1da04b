"""Rewrite date range joins as equi-joins on a block key.

The calendar is divided into aligned blocks of a few fixed lengths. A range is the disjoint union
of at most a few hundred blocks, even if it spans millennia, and a day falls in one block of each
length. A range contains a day if and only if they share a block, and they never share more than
one. Ranges can therefore be aggregated by block before the join, which avoids pairing each day
with every range of its athlete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.joins import lookup

# Block lengths in days. Each divides the next.
BLOCK_LENGTHS = (1, 32, 1024, 32_768)

# Days from 0001-01-01 to 1970-01-01.
_EPOCH_OFFSET_DAYS = 719_162


def _day_number(day: Column | str) -> Column:
    return F.unix_date(day) + _EPOCH_OFFSET_DAYS


def _block_key(index: Column, level: int) -> Column:
    return index * len(BLOCK_LENGTHS) + level


def _block_keys(first: Column, stop: Column, level: int) -> Column:
    keys = F.sequence(
        _block_key(first, level), _block_key(stop - 1, level), F.lit(len(BLOCK_LENGTHS))
    )
    return F.when(first < stop, keys).otherwise(F.array())


def blocks_containing(day: Column | str) -> Column:
    """Return an array of keys for the blocks that contain ``day``."""
    day_number = _day_number(day)
    return F.array(
        *(
            _block_key(F.floor(day_number / length), level)
            for level, length in enumerate(BLOCK_LENGTHS)
        )
    )


def blocks_covering(start: Column | str, end: Column | str) -> Column:
    """Return an array of keys for the largest blocks that exactly cover ``[start, end)``."""
    start_day = _day_number(start)
    end_day = _day_number(end)
    bounds = [
        (F.ceil(start_day / length), F.floor(end_day / length))
        for length in BLOCK_LENGTHS
    ]
    top_level = len(BLOCK_LENGTHS) - 1
    key_arrays = [_block_keys(*bounds[top_level], top_level)]
    for level in range(top_level):
        (first, stop), (parent_first, parent_stop) = bounds[level], bounds[level + 1]
        ratio = BLOCK_LENGTHS[level + 1] // BLOCK_LENGTHS[level]
        left_stop = F.least(parent_first * ratio, stop)
        key_arrays.append(_block_keys(first, left_stop, level))
        key_arrays.append(
            _block_keys(F.greatest(parent_stop * ratio, left_stop), stop, level)
        )
    return F.concat(*key_arrays)


def max_over_covering_ranges(
    days: DataFrame, ranges: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return each distinct row of ``days`` with the maximum ``value_col`` of its matching ranges.

    A range matches if it has the same ``key`` and ``[first_day, end_day)`` contains ``day``.
    Unmatched rows are dropped.
    """
    block_max_df = (
        ranges.withColumn("block", F.explode(blocks_covering("first_day", "end_day")))
        .groupBy(key, "block")
        .agg(F.max(value_col).alias(value_col))
    )
    day_blocks_df = days.withColumn("block", F.explode(blocks_containing("day")))
    matched_df = lookup(day_blocks_df, block_max_df, [key, "block"], "inner")
    return matched_df.groupBy(*days.columns).agg(F.max(value_col).alias(value_col))
