"""DataFrame size estimation and partition sizing.

Byte sizes come from ``EXPLAIN COST`` statistics, which require no data scan.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate row limit for a task that sorts or hashes materialised data.
TASK_ROWS_SETTING = "spark.paceline.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000

# Maximum number of splits per full partition, used to keep every core busy.
_SPLITS = 10

# Bytes of text that use about as much task memory as one typical row.
_ROW_BYTES = 200

_SIZE_PATTERN = re.compile(r"(?i)(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)")
_PLAN_NODE_PATTERN = re.compile(
    r"^[ :+-]*(\w+).*Statistics\(sizeInBytes=([^,)]+)", re.MULTILINE
)


def _parse_bytes(text: str) -> float:
    number, prefix = _SIZE_PATTERN.match(text).groups()
    return float(number) * 1024 ** " kmgtpe".index(prefix.lower() or " ")


def _get_plan_node_sizes(df: DataFrame) -> list[tuple[str, float]]:
    """Return each node of the optimised plan with its estimated output size, root first."""
    # Add a no-op filter: Spark drops the temp view afterwards, which would otherwise uncache df.
    view = df.filter("true")
    [(plan,)] = df.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {view}", view=view
    ).collect()
    return [
        (node, _parse_bytes(size)) for node, size in _PLAN_NODE_PATTERN.findall(plan)
    ] or [("Relation", math.inf)]


def _get_broadcast_threshold(df: DataFrame) -> float:
    return _parse_bytes(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _get_plan_node_sizes(df)[0][1] <= _get_broadcast_threshold(df)


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total stored size of the source relations that ``df`` reads."""
    return sum(
        size
        for node, size in _get_plan_node_sizes(df)
        if re.search("Relation|Range|RDD", node)
    )


def has_small_input(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions to use for ``row_count`` rows.

    Spark sizes partitions by compressed bytes, and ids and decimals compress so well that one task
    can end up with tens of millions of rows.
    """
    full_partitions = row_count / get_rows_per_task(spark)
    return math.ceil(
        max(
            1,
            full_partitions,
            min(full_partitions * _SPLITS, spark.sparkContext.defaultParallelism),
        )
    )


def count_if_oversized(df: DataFrame) -> int:
    """Return the row count of a materialised DataFrame if it exceeds the per-task limit, else 0.

    Only duplicates compress to under a byte per row, so the count is skipped when the input size
    in bytes is within the row limit.
    """
    limit = get_rows_per_task(df.sparkSession)
    row_count = df.count() if estimate_input_bytes(df) > limit else 0
    return row_count if row_count > limit else 0


def count_weighted_by_text(df: DataFrame, text_col: str) -> int:
    """Return an effective row count that accounts for the memory used by a long text column."""
    row_count, text_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(text_col))
    ).first()
    return row_count + (text_bytes or 0) // _ROW_BYTES


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``row_count`` rows, unless one suffices."""
    spark = df.sparkSession
    return (
        df.repartition(compute_partition_count(spark, row_count), *keys)
        if row_count > get_rows_per_task(spark)
        else df
    )


def compute_join_partition_count(left_df: DataFrame, right_df: DataFrame) -> int:
    """Return a join's partition count. Both sides are counted, so they should be materialised."""
    return compute_partition_count(
        left_df.sparkSession, left_df.select().union(right_df.select()).count()
    )
