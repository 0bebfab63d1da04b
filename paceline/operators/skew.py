"""Utilities for detecting hot keys and isolating their rows to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Row count threshold above which a key is considered hot.
HOT_KEY_SETTING = "spark.paceline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Row counts are estimated by sampling; a key at the threshold yields about this many sampled rows.
_SAMPLED_ROWS = 100

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the top N hot keys, where N is the shuffle partition count, or None if none are found.

    Any key outside the top N has fewer rows than the average partition.
    The detected keys only affect partitioning, never query results.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    candidates_df = counts_df.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_keys_df = candidates_df.limit(get_shuffle_partitions(df)).select(*keys)
    json_keys = [
        key
        for (key,) in hot_keys_df.select(
            F.to_json(F.struct("*"), _TIMESTAMP_OPTIONS)
        ).collect()
    ]
    if not json_keys:
        return None
    # Embed the keys as a literal so every task sees the same values and no cleanup is needed.
    keys_array = F.from_json(
        F.lit(f"[{','.join(json_keys)}]"),
        ArrayType(hot_keys_df.schema),
        _TIMESTAMP_OPTIONS,
    )
    return spark.range(1, numPartitions=1).select(F.inline(keys_array))


def split_by_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (hot-key rows, other rows) without a shuffle. Key matching is null-safe."""
    join_condition = [
        df[key].eqNullSafe(hot_keys_df[key]) for key in hot_keys_df.columns
    ]
    return tuple(
        df.join(F.broadcast(hot_keys_df), join_condition, how)
        for how in ("left_semi", "left_anti")
    )
